"""Distributed lookup tables with 64-bit keys and integer values, for data that may not fit on one machine.

Each task requests each distinct key only once, which avoids hot keys. Entries, requests and responses are shuffled as
short sorted lists. Lists are stored as byte planes (every entry's first byte, then every second byte, and so on),
which compresses well. Shards are range-partitioned by key, so the high bits of the keys must be uniformly distributed.
Adjacent keys in a list then share a prefix, and each key is XOR-delta encoded against the previous one. High-order
bytes that are zero in all values are omitted, and a trailing byte stores the entry width in bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linkdrift.llm.arrays import (
    gather,
    lengths_to_offsets,
    release_memory,
    search_sorted,
    argsort_int64,
)
from linkdrift.session import get_shuffle_partitions
from linkdrift.sources.scratch import SavedBinaryRows, release_shuffles

# `shard` is the destination of an entry list and `sender` is its source.
ENTRY_LIST_SCHEMA = "shard long, sender long, entries binary"
ENTRIES_PER_LIST = 512

# Number of entry lists to encode or decode at a time.
LISTS_PER_BATCH = 128

# Task startup can cost more than processing a shard, so each task handles several shards once all cores are busy.
SHARDS_PER_TASK = 5

# An index bucket holds about one entry, so this many linear probes resolve nearly all lookups.
STEPS_BEFORE_SEARCH = 4

# Sender ID for a table's own lists or rows, so that they sort before all requests and responses.
_TABLE_SENDER_ID = -1


class Entries(NamedTuple):
    """Sorted unique 64-bit `keys` and their 64-bit `values`."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, values: np.ndarray) -> "Entries":
        """Sum values by key."""
        if (keys[1:] > keys[:-1]).all():
            return cls(keys, values)
        if (keys[1:] < keys[:-1]).any():
            order = argsort_int64(keys)
            keys = gather(keys, order)
            values = gather(values, order)
        last_indices = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        return cls(
            gather(keys, last_indices),
            np.diff(gather(values.cumsum(), last_indices), prepend=0),
        )

    @classmethod
    def merged(cls, chunks: Iterable["Entries"]) -> "Entries":
        """Sum chunks by key. The buffer is compacted periodically, so keys repeated across chunks use little memory."""
        buffer = [np.empty((2, 0), np.int64)]
        remaining_capacity = 1 << 20
        for chunk in chunks:
            buffer.append(chunk)
            if (remaining_capacity := remaining_capacity - len(chunk.keys)) < 0:
                buffer = [cls.summed(*map(np.concatenate, zip(*buffer)))]
                remaining_capacity = max(1 << 20, len(buffer[0].keys))
        return cls.summed(*map(np.concatenate, zip(*buffer)))

    @classmethod
    def unpacked(cls, encoded_lists: Iterable[pa.Scalar]) -> "Entries":
        """Decode entry lists and sum their values by key. The lists may overlap and be in any order."""
        return cls.merged(
            cls(*_unpack_entries(batch))
            for batch in batched(
                map(_decode_byte_planes, encoded_lists), LISTS_PER_BATCH
            )
        )

    @classmethod
    def answered(cls, responses: pa.Table) -> "Entries":
        """Decode the lookup responses for one sender. Shards have disjoint keys, so the lists only need sorting."""
        entry_lists = sorted(
            map(_decode_byte_planes, responses["entries"]), key=_first_key
        )
        entries = np.empty(
            (2, sum(planes.shape[1] for planes in entry_lists)), np.int64
        )
        start = 0
        for chunk in map(_unpack_entries, batched(entry_lists, LISTS_PER_BATCH)):
            entries[:, start : start + chunk.shape[1]] = chunk
            start += chunk.shape[1]
        return cls(*entries)

    @property
    def totals(self) -> np.ndarray:
        """The exclusive prefix sums of the values, followed by the grand total."""
        return lengths_to_offsets(self.values)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the sorted `keys`, returning 0 for missing keys."""
        if not len(self.keys):
            return np.zeros_like(keys)
        indices = search_sorted(self.keys, keys)
        return (self.keys.take(indices, mode="clip") == keys) * self.values.take(
            indices, mode="clip"
        )

    def among(self, keys: np.ndarray) -> "Entries":
        """Look up the sorted unique `keys` and return the entries with nonzero values."""
        values = self.get(keys)
        return Entries(keys[values != 0], values[values != 0])

    def packed(
        self, shard_ids: int | np.ndarray, sender: int
    ) -> Iterator[pa.RecordBatch]:
        """Encode the entries as batches of entry lists, given a single destination shard or one per entry."""
        shard_ids = np.broadcast_to(shard_ids, self.keys.shape)
        for start in range(0, len(shard_ids), LISTS_PER_BATCH * ENTRIES_PER_LIST):
            chunk = slice(start, start + LISTS_PER_BATCH * ENTRIES_PER_LIST)
            keys = self.keys[chunk]
            target_shards = shard_ids[chunk]
            list_starts = np.union1d(
                np.arange(0, len(keys), ENTRIES_PER_LIST),
                np.flatnonzero(np.diff(target_shards)) + 1,
            )
            deltas, values = (keys ^ np.roll(keys, 1)).astype(
                "<i8", copy=False
            ), self.values[chunk].astype("<u8")
            deltas[list_starts], width = (
                keys[list_starts],
                8 + (int(values.max()).bit_length() + 7) // 8,
            )
            planes = np.stack(
                [
                    array.view(np.uint8)[i::8]
                    for array in (deltas, values)
                    for i in range(8)
                ][:width]
            )
            bounds = pairwise([*list_starts.tolist(), len(keys)])
            encoded_lists = [
                planes[:, first:stop].copy().tobytes() + width.to_bytes()
                for first, stop in bounds
            ]
            routing_columns = {
                "shard": target_shards[list_starts].astype(np.int64),
                "sender": np.full(len(encoded_lists), sender),
            }
            yield pa.record_batch(
                {**routing_columns, "entries": pa.array(encoded_lists, pa.binary())}
            )

    def dealt(self, num_shards: int, sender: int) -> Iterator[pa.RecordBatch]:
        """Range-partition and encode the entries. Keys with the same high 32 bits go to the same shard."""
        return self.packed(
            _range_partition_ids(self.keys, num_shards).astype(
                np.min_scalar_type(num_shards)
            ),
            sender,
        )


class Indexed(NamedTuple):
    """Entries indexed for unsorted lookups. `starts` holds the offset of each equal-width bucket of the key space."""

    keys: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, entries: Entries) -> "Indexed":
        num_buckets = 1 << len(entries.keys).bit_length()
        bucket_sizes = np.bincount(
            _range_partition_ids(entries.keys, num_buckets), minlength=num_buckets
        ).astype(np.int32)
        return cls(
            *entries,
            np.minimum(
                bucket_sizes.cumsum(dtype=np.int32) - bucket_sizes,
                len(entries.keys) - 1,
            ),
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up `keys`, returning 0 for missing keys. Only keys unresolved by linear probing use binary search."""
        stored_keys = self.keys
        if not len(stored_keys):
            return np.zeros_like(keys)
        lookup_keys = np.minimum(keys, stored_keys[-1])
        indices = gather(
            self.starts, _range_partition_ids(lookup_keys, len(self.starts))
        ).astype(np.intp)
        unresolved = np.flatnonzero(gather(stored_keys, indices) < lookup_keys)
        for _ in range(STEPS_BEFORE_SEARCH):
            indices[unresolved] = next_indices = gather(indices, unresolved) + 1
            unresolved = unresolved.compress(
                gather(stored_keys, next_indices) < gather(lookup_keys, unresolved)
            )
        indices[unresolved] = stored_keys.searchsorted(lookup_keys[unresolved])
        return (gather(stored_keys, indices) == keys) * gather(self.values, indices)


class RunningTotals(NamedTuple):
    """The `keys` and prefix sums (`totals`) of `Entries`, which are sufficient for range-sum queries."""

    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, chunks: Iterable[Entries]) -> "RunningTotals":
        """Concatenate chunks given in ascending key order. Arrays are resized in place to avoid a second copy."""
        keys = np.zeros(0, np.int64)
        totals = np.zeros(1, np.int64)
        for chunk in chunks:
            start = len(keys)
            keys.resize(start + len(chunk.keys), refcheck=False)
            totals.resize(len(keys) + 1, refcheck=False)
            keys[start:], totals[start:] = chunk.keys, totals[start] + chunk.totals
        return cls(keys, totals)


@dataclass(frozen=True)
class KeyedTable:
    lists: DataFrame
    shards: int

    @classmethod
    def add_up(cls, entries_df: DataFrame, num_shards: int) -> "KeyedTable":
        """Sum entries by key and materialize the table. The entries must be assigned to `num_shards` shards."""
        saved = SavedBinaryRows(
            map_shard_sums(
                entries_df,
                num_shards,
                lambda shard, sums: sums.packed(shard, _TABLE_SENDER_ID),
                ENTRY_LIST_SCHEMA,
            )
        )
        release_shuffles(entries_df.sparkSession)
        return cls(saved.rows, num_shards)

    def answers(
        self,
        requests_df: DataFrame,
        lookup_fn: Callable[[Entries, np.ndarray], Entries],
    ) -> DataFrame:
        """Apply `lookup_fn` to each shard and the keys a sender requested from it, routing results to that sender."""

        def serve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_cache = {}
            for (shard, sender), entries in _gathered(batches, "shard", "sender"):
                if sender == _TABLE_SENDER_ID:
                    shard_cache = {shard: entries}
                elif shard in shard_cache:
                    yield from lookup_fn(shard_cache[shard], entries.keys).packed(
                        sender, shard
                    )

        return _repartition_and_sort(
            self.lists.unionByName(requests_df), self.shards, SHARDS_PER_TASK
        ).mapInArrow(serve_requests, ENTRY_LIST_SCHEMA)


def map_shard_sums(
    entries_df: DataFrame,
    num_shards: int,
    map_fn: Callable[[int, Entries], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Sum each shard's entries by key, then apply `map_fn` to the shard ID and the sums."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard,), entries in _gathered(batches, "shard"):
            yield from map_fn(shard, entries)

    return _repartition_and_sort(entries_df, num_shards, SHARDS_PER_TASK).mapInArrow(
        aggregate_partition, schema
    )


def map_with_lookup_results(
    df: DataFrame,
    responses_df: DataFrame,
    num_shards: int,
    map_fn: Callable[[pa.Table, RunningTotals], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to the rows of each `shard` in `df` and all lookup responses for that shard.

    Responses are much larger than the rows, so they are decoded as a stream. A cogroup would also buffer them encoded.
    """
    columns = df.columns

    def process_shard(runs: Iterator[tuple[int, int, pa.RecordBatch]]) -> pa.Table:
        sender_tables = (
            pa.Table.from_batches(run[2] for run in sender_runs)
            for _, sender_runs in groupby(runs, lambda run: run[1])
        )
        shard_rows = next(sender_tables).select(columns).combine_chunks()
        lookup_totals = RunningTotals.of(
            Entries.answered(responses) for responses in sender_tables
        )
        release_memory()
        return map_fn(shard_rows, lookup_totals)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_iter_sender_runs(batches), lambda run: run[0]):
            yield from process_shard(runs).to_batches(
                LISTS_PER_BATCH * ENTRIES_PER_LIST
            )
            release_memory()

    combined_df = df.withColumn("sender", lit(_TABLE_SENDER_ID)).unionByName(
        responses_df, allowMissingColumns=True
    )
    return _repartition_and_sort(combined_df, num_shards).mapInArrow(
        process_partition, schema
    )


def _iter_sender_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield (shard, sender, rows) for each run of consecutive rows in a batch with the same shard and sender."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        sender_ids = batch["sender"].to_numpy()
        starts = np.flatnonzero(
            np.diff(shard_ids, prepend=-1) | np.diff(sender_ids, prepend=0)
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield shard_ids[start], sender_ids[start], batch[start:stop]


def _range_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each key to one of `num_partitions` equal-width ranges of the int64 key space."""
    return ((keys >> 32) + 2**31) * num_partitions >> 32


def _decode_byte_planes(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_py()
    return np.frombuffer(data, np.uint8, len(data) - 1).reshape(data[-1], -1)


def _first_key(planes: np.ndarray) -> int:
    return int.from_bytes(planes[:8, 0].tobytes(), "little", signed=True)


def _unpack_entries(planes: tuple[np.ndarray, ...]) -> np.ndarray:
    """Return the concatenated keys and values of entry lists, given the `_decode_byte_planes` output for each."""
    sizes = np.array([list_planes.shape[1] for list_planes in planes])
    offsets = lengths_to_offsets(sizes)
    combined_planes = np.zeros((max(map(len, planes)), offsets[-1]), np.uint8)
    entries = np.zeros((2, offsets[-1]), "<i8")
    for list_planes, (start, stop) in zip(planes, pairwise(offsets.tolist())):
        combined_planes[: len(list_planes), start:stop] = list_planes
    for byte_index, plane in enumerate(combined_planes):
        entries[byte_index // 8].view(np.uint8)[byte_index % 8 :: 8] = plane
    entries[0, offsets[1:-1]] ^= np.bitwise_xor.reduceat(entries[0], offsets[:-1])[:-1]
    np.bitwise_xor.accumulate(entries[0], out=entries[0])
    return entries


def _repartition_and_sort(
    df: DataFrame, num_shards: int, shards_per_task: int = 1
) -> DataFrame:
    spark = df.sparkSession
    num_partitions = min(
        num_shards,
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, num_shards // shards_per_task),
    )
    return df.repartitionById(
        num_partitions, df["shard"].cast("int")
    ).sortWithinPartitions("shard", "sender")


def _gathered(
    batches: Iterator[pa.RecordBatch], *group_columns: str
) -> Iterator[tuple[tuple, Entries]]:
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["entries"], *(batch[name].to_pylist() for name in group_columns)
        )
    )
    for group_key, group_rows in groupby(rows, lambda row: row[1:]):
        yield group_key, Entries.unpacked(row[0] for row in group_rows)
    release_memory()
