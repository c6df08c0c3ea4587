"""Rank each word's frequent successors, so a language model can encode a word by its rank instead of its spelling.

A word is identified by a 24-bit hash, and a pair of adjacent words (a bigram) by the two hashes concatenated. All
pairs in all texts are counted. Most occur only once, so tasks shuffle them as sorted lists rather than single rows.
Pairs that reach MIN_OCCURRENCES are ranked. Frequent pairs are broadcast, and rare ones are joined to the texts that
contain them. A bitmap of the rare keys (a single-hash Bloom filter) avoids most lookups for unranked pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
)

from linkdrift.llm.arrays import Words, gather, release_memory, sorted_distinct
from linkdrift.llm.keyed_table import (
    ENTRY_LIST_SCHEMA,
    Entries,
    Indexed,
    KeyedTable,
    map_shard_sums,
)
from linkdrift.llm.shards import collect_most_frequent, compute_num_shards
from linkdrift.llm.token_chunks import (
    Chunk,
    read_chunks,
    read_hashes,
    save_chunks,
    split_chunks,
    split_tokens,
    word_hashes,
)
from linkdrift.sources.scratch import Saved, materialize, release_shuffles

__all__ = ["MIN_OCCURRENCES", "Ranks", "Successors", "preceding", "split_tokens"]

# Minimum number of occurrences for a pair to be ranked.
MIN_OCCURRENCES = 3

# Number of 16-byte entries in the broadcast and in each shard of the rare table. Neither affects results.
MAX_BROADCAST_ENTRIES = 4_000_000
SHARD_ENTRIES = 1_000_000

# Bitmap size. A denser bitmap has more false positives, which cost extra lookups but do not affect results.
BITMAP_BITS_PER_ENTRY = 16
MAX_BITMAP_BITS = 1 << 28

# Bytes of text whose pair counts a task aggregates at a time.
MIN_SHARD_BYTES = 4 * 1024 * 1024
MAX_SHARD_BYTES = 16 * 1024 * 1024

# Keys per lookup batch, kept small so that their entries stay in the CPU cache.
LOOKUP_BATCH_SIZE = 8192

type Work = Callable[[Chunk, Ranks], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Successors:
    """The 1-based rank of each pair among those with the same first word, and the length of each successor list.

    `rare` holds any `entries` that do not fit in the broadcast. Each of them sets a bit in the `marks` bitmap.
    """

    entries: Saved
    frequent: Broadcast
    rare: KeyedTable | None
    marks: Broadcast | None

    @classmethod
    def learn(cls, texts: DataFrame) -> "Successors":
        """Count word pairs in the non-null `text` column and rank those that reach MIN_OCCURRENCES."""
        chunks = save_chunks(texts.select("text"), [])
        successors = cls.learn_from_chunks(chunks)
        chunks.discard()
        return successors

    @classmethod
    def learn_from_chunks(cls, chunks: Saved) -> "Successors":
        """Count and rank word pairs in texts already tokenized by `save_chunks`."""
        shards = compute_num_shards(
            chunks.rows.sparkSession,
            chunks.metrics["size"] or 0,
            MIN_SHARD_BYTES,
            MAX_SHARD_BYTES,
        )
        partial_counts = chunks.rows.select("shard", "hashes", "codes").mapInArrow(
            partial(_count_pairs, shards), ENTRY_LIST_SCHEMA
        )
        return cls.of(
            Saved(
                _rank_successors(
                    map_shard_sums(
                        partial_counts,
                        shards,
                        _filter_repeated_pairs,
                        "pair long, count long",
                    )
                )
            )
        )

    @classmethod
    def of(cls, entries: Saved) -> "Successors":
        """Build lookups from each pair or list `key` to its positive `value`. `count` is the lookup frequency."""
        entries_df = entries.rows.select("key", "value", "count")
        spark = entries.rows.sparkSession
        frequent = collect_most_frequent(
            entries_df, col("count"), MAX_BROADCAST_ENTRIES
        )
        rare = None
        marks = None
        if num_rare := entries.count - len(frequent):
            rare_df = entries_df.filter(
                col("count") < pc.min(frequent["count"]).as_py()
                if len(frequent)
                else lit(True)
            )
            shards = compute_num_shards(
                spark, num_rare, SHARD_ENTRIES // 10, SHARD_ENTRIES
            )
            rare = KeyedTable.add_up(
                rare_df.mapInArrow(
                    partial(_partition_entries, shards), ENTRY_LIST_SCHEMA
                ),
                shards,
            )
            marks = spark.sparkContext.broadcast(
                _build_bitmap(
                    rare, min(BITMAP_BITS_PER_ENTRY * num_rare, MAX_BITMAP_BITS)
                )
            )
        return cls(
            entries,
            spark.sparkContext.broadcast(
                tuple(Indexed.of(_downcast_values(_to_entries(frequent))))
            ),
            rare,
            marks,
        )

    def map_texts[T](
        self,
        texts: DataFrame,
        func: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
        save: Callable[[DataFrame], T] = materialize,
    ) -> T:
        """Apply `func` to each batch of rows and the pair ranks for its `text` column, then `save` the result."""
        return self.map_tokens(
            texts,
            texts.columns,
            lambda chunk, ranks: func(chunk.rows, ranks),
            schema,
            save,
        )

    def map_tokens[T](
        self,
        texts: DataFrame,
        carried: list[str],
        func: Work,
        schema: str,
        save: Callable[[DataFrame], T],
    ) -> T:
        """Apply `func` to each chunk of `text` (with `carried` columns) and its pair ranks, then `save` the result."""
        if self.rare is None:
            return save(
                self._map_in_place(
                    texts, partial(split_chunks, carried=carried), func, schema
                )
            )
        chunks = save_chunks(texts, carried)
        result = save(self.map_chunks(chunks, func, schema))
        chunks.discard()
        release_shuffles(texts.sparkSession)
        return result

    def map_chunks(self, chunks: Saved, func: Work, schema: str) -> DataFrame:
        """Apply `func` to each saved chunk and its pair ranks."""
        frequent = self.frequent

        def process_shard(packed_chunks: pa.Table, responses: pa.Table) -> pa.Table:
            ranks = Ranks(
                [Indexed(*frequent.value), Indexed.of(Entries.answered(responses))]
            )
            shard_chunks = read_chunks(packed_chunks.to_batches())
            return pa.Table.from_batches(
                batch for chunk in shard_chunks for batch in func(chunk, ranks)
            )

        if self.rare is None:
            return self._map_in_place(chunks.rows, read_chunks, func, schema)
        hashes_df = chunks.rows.select("shard", "hashes", "codes")
        requests = hashes_df.mapInArrow(
            partial(_build_lookup_requests, self.marks, self.rare.shards),
            ENTRY_LIST_SCHEMA,
        )
        responses = self.rare.answers(requests, Entries.among)
        return (
            chunks.rows.groupBy("shard")
            .cogroup(responses.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )

    def _map_in_place(
        self,
        df: DataFrame,
        chunk_reader: Callable[..., Iterator[Chunk]],
        func: Work,
        schema: str,
    ) -> DataFrame:
        frequent = self.frequent

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_reader(batches):
                yield from func(chunk, Ranks([Indexed(*frequent.value)]))
            release_memory()

        return df.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class Ranks:
    """A task-local lookup of `Successors` entries, split into `parts` with disjoint keys."""

    parts: list[Indexed]

    def of(self, tokens: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per token, the previous token's hash and successor count, and its own rank (0 if unranked)."""
        hashes = word_hashes(tokens.distinct)
        prev_codes = preceding(tokens)
        successor_counts, ranks = self.of_words(tokens, hashes)
        return hashes[prev_codes], successor_counts[prev_codes], ranks

    def of_words(self, tokens: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each distinct token's successor count and each token's rank (0 if unranked)."""
        return tuple(map(self._get, _keys(tokens.codes, hashes)))

    def _get(self, keys: np.ndarray) -> np.ndarray:
        values = np.zeros_like(keys)
        for part in self.parts:
            missing = np.flatnonzero(values == 0)
            for indices in np.split(
                missing, range(LOOKUP_BATCH_SIZE, len(missing), LOOKUP_BATCH_SIZE)
            ):
                values[indices] = part.get(gather(keys, indices))
        return values


def preceding(tokens: Words) -> np.ndarray:
    """Return each token's preceding code. Texts end with a boundary, so rolling also puts one before each text."""
    return np.roll(tokens.codes, 1)


def _keys(codes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the successor list key of each distinct token and the key of the pair ending at each token.

    List keys are odd, so they never collide with pair keys.
    """
    token_hashes = gather(hashes, codes)
    return hashes << 32 | 1, _xor_fold(np.roll(token_hashes, 1) << 32 | token_hashes)


def _xor_fold(pairs: np.ndarray) -> np.ndarray:
    """Convert pairs to keys, or back. Mixing both words into the upper half avoids shard skew from common words."""
    return pairs ^ pairs << 32


def _rank_successors(pair_counts: DataFrame) -> DataFrame:
    """Build the `key` and `value` of each entry, with its `first` word's hash and successor count (`listed`).

    The entry for a successor list has `rank` 0 and the `count` of its most frequent pair.
    """
    pair = col("pair")
    first_hash = shiftrightunsigned("pair", 32)
    rank_window = Window.partitionBy(first_hash).orderBy(desc("count"), pair)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = pair_counts.withColumns(
        {
            "place": row_number().over(rank_window),
            "listed": count("*").over(full_window),
        }
    )
    ranks = (
        when(col("place") == 1, lit([0, 1]))
        .otherwise(array("place"))
        .cast("array<long>")
    )
    is_list = col("rank") == 0
    key = when(is_list, shiftleft(first_hash, 32) + 1).otherwise(
        pair.bitwiseXOR(shiftleft(pair, 32))
    )
    value = when(is_list, col("listed")).otherwise(col("rank"))
    entries = ranked.withColumn("rank", explode(ranks))
    return entries.select(
        key.alias("key"),
        value.alias("value"),
        "count",
        first_hash.alias("first"),
        "listed",
        "rank",
    )


def _to_entries(table: pa.Table | pa.RecordBatch) -> Entries:
    return Entries.summed(table["key"].to_numpy(), table["value"].to_numpy())


def _downcast_values(entries: Entries) -> Entries:
    """Downcast the values to int32 if they all fit."""
    int32_values = entries.values.astype(np.int32)
    return (
        entries._replace(values=int32_values)
        if np.array_equal(int32_values, entries.values)
        else entries
    )


def _partition_entries(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _to_entries(batch).dealt(shards, 0)


def _bitmap_positions(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Return each key's bit position. The upper bits select the byte, so a shard's keys map to a contiguous range."""
    return ((keys >> 32) + 2**31 | keys >> 8 & 0xFF) * (num_bits // 8) >> 32 << 3 | (
        keys >> 16 ^ keys >> 40
    ) & 7


def _build_bitmap(table: KeyedTable, num_bits: int) -> np.ndarray:
    """Build a bitmap of `num_bits` bits, setting the bit of every key in `table`."""

    def build_shard_bitmap(_: int, entries: Entries) -> Iterator[pa.RecordBatch]:
        positions = _bitmap_positions(entries.keys, num_bits)
        start = positions.min() // 8
        bits = np.zeros(positions.max() - 8 * start + 1, bool)
        bits[positions - 8 * start] = True
        yield pa.record_batch(
            {"start": [start], "bits": [np.packbits(bits, bitorder="little").tobytes()]}
        )

    bitmap = np.zeros(num_bits // 8, np.uint8)
    for start, bits in map_shard_sums(
        table.lists, table.shards, build_shard_bitmap, "start long, bits binary"
    ).collect():
        bitmap[start : start + len(bits)] |= np.frombuffer(bits, np.uint8)
    return bitmap


def _build_lookup_requests(
    marks: Broadcast, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield lookup requests for each chunk's distinct keys, skipping those the rare-key bitmap rules out."""
    for source_shard, hashes, codes in read_hashes(batches):
        keys = sorted_distinct(np.concatenate(_keys(codes, hashes)))
        positions = _bitmap_positions(keys, 8 * len(marks.value))
        candidates = keys.compress(
            gather(marks.value, positions >> 3) >> (positions.astype(np.uint8) & 7) & 1
            == 1
        )
        yield from Entries(candidates, np.zeros_like(candidates)).dealt(
            shards, source_shard
        )


def _count_pairs(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, hashes, codes in read_hashes(batches):
        yield from Entries(
            *np.unique(_keys(codes, hashes)[1], return_counts=True)
        ).dealt(shards, 0)


def _filter_repeated_pairs(_: int, counts: Entries) -> Iterator[pa.RecordBatch]:
    is_repeated = counts.values >= MIN_OCCURRENCES
    yield pa.record_batch(
        {
            "pair": _xor_fold(counts.keys[is_repeated]),
            "count": counts.values[is_repeated],
        }
    )
