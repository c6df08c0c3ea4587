"""Packing documents into training sequences by best-fit decreasing.

A document is split only if it is longer than a sequence: into full context windows and one remainder. Pieces
are then placed longest first, each in the open window that it fills most tightly (Ding et al., "Fewer
truncations improve language modeling", 2024). Documents are hash-partitioned by id into shards of bounded size
that are tokenized and packed independently, so texts are shuffled once and token ids are never shuffled.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkdrift.llm.arrays import (
    binary_array,
    iter_chunks,
    lengths_to_offsets,
    indices_within_runs,
    release_memory,
)
from linkdrift.llm.documents import document_id, sanitize_text
from linkdrift.llm.shards import (
    group_by_shard,
    compute_num_shards,
    hash_shard_id,
    size_aware_join,
)
from linkdrift.llm.tokenizing import encode_batches
from linkdrift.sources.scratch import Saved

# Bytes of text per shard: large enough to fill its windows, small enough to hold its token ids in memory.
MIN_SHARD_BYTES = 8 * 1024 * 1024
MAX_SHARD_BYTES = 16 * 1024 * 1024

# Per-row overhead added to the text size, so that empty texts are also spread across shards.
ROW_BYTES = 64
ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, copy long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Partially filled windows, indexed by a segment tree with one leaf per possible amount of free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, window: int, free_space: int) -> None:
        if free_space:
            self._windows.setdefault(free_space, []).append(window)
            self._mark(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` and return it with its free space, or None if no window fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        window = self._windows[free_space].pop()
        if not self._windows[free_space]:
            self._mark(free_space, 0)
        return window, free_space

    def _mark(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = value
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window and its offset in that window. Pieces of equal length are placed in input order."""
    windows = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    for piece in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece])
        window, free_space = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows += window == num_windows
        open_windows.add(window, free_space - length)
        windows[piece], offsets[piece] = window, capacity - free_space
    return windows, offsets


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per document piece.

    A document's token ids are those of its text, without special tokens added, followed by `eos_id`. Returns
    `doc_id`, `copy`, `start` and `length` within those ids, the piece's `ids` as little-endian unsigned
    32-bit values, `doc_tokens`, `sequence_id` (unique, but not consecutive) and `offset`.

    A null or empty text encodes to just `eos_id`. Every row is packed, even with a null or duplicate id; `copy`
    is 0 for a unique id and otherwise distinguishes its rows. Other columns are ignored, and empty input
    produces empty output. `tokenizer_path` is a `tokenizers` JSON file that is read only on the driver.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[0]
        or 0
    )
    num_shards = compute_num_shards(
        spark, total_bytes, MIN_SHARD_BYTES, MAX_SHARD_BYTES
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pieces = _tokenize_and_split(shard, tokenizer_broadcast.value, capacity, eos_id)
        release_memory()
        # Row order is nondeterministic, so sort to break ties between pieces of equal length consistently.
        order = pc.sort_indices(
            pieces, [(name, "ascending") for name in ("doc_id", "copy", "start")]
        ).to_numpy()
        windows, offsets = np.empty((2, len(pieces)), np.int64)
        windows[order], offsets[order] = best_fit_decreasing(
            pieces["length"].to_numpy()[order], capacity
        )
        sequence_ids = (shard["shard"][0].as_py() << 32) + windows
        return pieces.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    texts = _with_copy_index(docs.select(document_id(), sanitize_text().alias("text")))
    sharded = texts.withColumn("shard", hash_shard_id(num_shards, "doc_id", "copy"))
    return group_by_shard(sharded, num_shards).applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, `boundaries` (piece start offsets) and token `ids`.

    The ids are padded to `capacity`, unless the length is a power of two: such sequences are batched unpadded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_size = (
        when(bit_count("length") == 1, col("length")).otherwise(capacity) * ID_BYTES
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("boundaries"),
        rpad(
            ids, padded_size.cast("int"), lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )


def _with_copy_index(texts: DataFrame) -> DataFrame:
    """Add `copy`, a salt that spreads rows with the same id, such as the epochs of a mixture, across shards."""
    key = xxhash64("doc_id").alias("key")
    duplicate_keys = Saved(
        texts.groupBy(key).count().filter(col("count") > 1).select("key")
    )
    default_copy = lit(0).cast("long").alias("copy")
    if not duplicate_keys.count:
        return texts.select("*", default_copy)
    unique_docs, duplicate_docs = (
        size_aware_join(texts.select("*", key), duplicate_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    numbered = (
        duplicate_docs.groupBy("doc_id", "text")
        .count()
        .withColumn("n", explode(sequence(lit(1), "count")))
    )
    return unique_docs.select("doc_id", "text", default_copy).union(
        numbered.select("doc_id", "text", xxhash64("text", "n"))
    )


def _tokenize_and_split(
    shard: pa.Table, tokenizer_json: str, capacity: int, eos_id: int
) -> pa.Table:
    """Tokenize a shard and split every document into full windows and a remainder."""
    batches = [
        batch[chunk]
        for batch in shard.to_batches()
        for chunk in iter_chunks(batch["text"])
    ]
    tables = []
    for docs, (ids, offsets) in zip(
        batches, encode_batches(tokenizer_json, [docs["text"] for docs in batches])
    ):
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        starts = capacity * indices_within_runs(piece_counts)
        lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)
        columns = {
            "doc_id": docs["doc_id"].take(doc_indices),
            "copy": docs["copy"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": binary_array(
                np.insert(ids, offsets[1:], eos_id),
                ID_BYTES * lengths_to_offsets(lengths),
            ),
            "doc_tokens": doc_tokens[doc_indices],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)
