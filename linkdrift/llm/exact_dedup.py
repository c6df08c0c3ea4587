"""Exact deduplication using a minimal perfect hash over the digests of previously seen texts.

Texts are duplicates if they are identical after removing ASCII whitespace. The longest document in each
group is canonical (the `winner`), with ties broken by smallest id. Texts are read once and never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    struct,
    unhex,
)

from linkdrift.llm.arrays import get_binary_buffers
from linkdrift.llm.documents import WHITE_SPACE, document_id, sanitize_text
from linkdrift.llm.perfect_hash import build_levels, find_slots
from linkdrift.llm.shards import (
    group_by_shard,
    compute_num_shards,
    hash_shard_id,
    size_aware_join,
    realias_columns,
)
from linkdrift.operators.skew import lookup_join
from linkdrift.sources.scratch import Saved, materialize

MIN_SHARD_DIGESTS = 2_000
MAX_SHARD_DIGESTS = 500_000

_ENTRY_TYPE = (
    "struct<digest: binary, winner: struct<shortness: long, doc_id: long>, size: long>"
)
_INDEX_SCHEMA = f"shard int, levels array<binary>, slots array<{_ENTRY_TYPE}>"
_PROBE_RESULT_SCHEMA = f"doc_id long, digest binary, n_chars long, indexed boolean, shard int, slot long, entry {_ENTRY_TYPE}"


@dataclass(frozen=True)
class DigestIndex:
    """Index of a corpus's distinct texts, with one row per shard holding a perfect hash and its slots.

    A slot holds a text's full SHA-256 digest, its canonical document and its occurrence count. Shard size is
    bounded, so the number of shards grows with the corpus.
    """

    table: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame) -> "DigestIndex":
        return cls._from_entries(_to_index_entries(_compute_fingerprints(docs)))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "DigestIndex":
        index_df = spark.read.parquet(path)
        return cls(
            index_df.drop("shards"), index_df.agg(F.max("shards")).first()[0] or 1
        )

    def write(self, path: str) -> None:
        """Store the index in a folder that does not exist yet."""
        self.table.withColumn("shards", lit(self.shards)).write.parquet(path)

    def extended(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index that also covers `docs`, without rereading previously indexed texts."""
        return self._from_entries(
            self.table.select(inline("slots")).unionByName(
                _to_index_entries(_compute_fingerprints(docs))
            )
        )

    @classmethod
    def _from_entries(cls, entries: DataFrame) -> "DigestIndex":
        merged_entries = Saved(_merge_entries(entries, "digest"))
        num_shards = compute_num_shards(
            entries.sparkSession,
            merged_entries.count,
            MIN_SHARD_DIGESTS,
            MAX_SHARD_DIGESTS,
        )
        sharded = merged_entries.rows.select(
            hash_shard_id(num_shards, "digest").alias("shard"),
            struct("*").alias("entry"),
        )
        table = materialize(
            group_by_shard(sharded, num_shards).applyInArrow(
                _build_shard, _INDEX_SCHEMA
            )
        )
        merged_entries.discard()
        return cls(table, num_shards)

    def _locate(self, fingerprints: Saved) -> DataFrame:
        """Add each row's `shard`, `slot` and `entry`; the last two are null if its digest is not in the index.

        To handle skew, such as a hot digest, probes are salted and heavily probed shards are replicated across tasks.
        """
        probes = fingerprints.rows.withColumn(
            "shard", hash_shard_id(self.shards, "digest")
        )
        probes_per_task = min(
            MAX_SHARD_DIGESTS,
            max(MIN_SHARD_DIGESTS, 2 * fingerprints.count // self.shards),
        )
        replica_counts = Saved(
            probes.groupBy("shard").agg(
                ceil(count("*") / probes_per_task).cast("int").alias("copies")
            )
        )
        salted_probes = size_aware_join(probes, replica_counts, ["shard"]).withColumn(
            "copy", hash_shard_id(col("copies"), "doc_id")
        )
        replicated_index = size_aware_join(
            self.table, replica_counts, ["shard"]
        ).withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        probe_groups, index_groups = (
            realias_columns(df).groupBy("shard", "copy")
            for df in (salted_probes, replicated_index)
        )
        return probe_groups.cogroup(index_groups).applyInArrow(
            _probe_index, _PROBE_RESULT_SCHEMA
        )


def find_exact_duplicates(
    docs: DataFrame, historical: Column | None = None
) -> DataFrame:
    """Find groups of exact duplicates across a corpus.

    The `historical` rows are indexed, by default those in the lower half of the id range, and then all
    rows are looked up. The result does not depend on this split.

    Returns `doc_id`, `keep_id` (the canonical document's id), `group_size`, `kept` and `digest` for every row
    with a non-null id. Null, empty and blank texts are treated as equal. Duplicate rows are each counted and
    returned; they share an id, so they share `kept`. Texts are hashed in full regardless of length. Other
    columns are ignored regardless of name, and empty input gives empty output.
    """
    if historical is None:
        min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        historical = (
            lit(True) if min_id is None else col("doc_id") <= (min_id + max_id) // 2
        )
    fingerprints = Saved(_compute_fingerprints(docs, historical))
    return _resolve_duplicates(
        fingerprints,
        DigestIndex._from_entries(
            _to_index_entries(fingerprints.rows.filter("indexed"))
        ),
    )


def find_incremental_duplicates(docs: DataFrame, history: DigestIndex) -> DataFrame:
    """Return the `find_exact_duplicates` rows for new `docs`, as if the input included the documents in `history`."""
    return _resolve_duplicates(Saved(_compute_fingerprints(docs)), history)


def _resolve_duplicates(fingerprints: Saved, index: DigestIndex) -> DataFrame:
    probe_results = materialize(index._locate(fingerprints))

    # Duplicates of an indexed text use the slot's canonical document, unless a new one ranks higher by length, then id.
    matched = probe_results.filter(col("slot").isNotNull())
    new_duplicates = _merge_entries(
        _to_index_entries(matched.filter(~col("indexed")), "shard", "slot"),
        "shard",
        "slot",
    )
    existing_groups = lookup_join(
        matched, new_duplicates, ["shard", "slot"], "left"
    ).select(
        "doc_id",
        "digest",
        least("entry.winner", "winner").alias("winner"),
        (col("entry.size") + coalesce("size", lit(0))).alias("size"),
    )

    unmatched = probe_results.filter(col("slot").isNull())
    new_groups = lookup_join(
        unmatched.select("doc_id", "digest"),
        _merge_entries(_to_index_entries(unmatched), "digest"),
        ["digest"],
    )
    return existing_groups.unionByName(new_groups).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("doc_id") == col("winner.doc_id")).alias("kept"),
        "digest",
    )


def _compute_fingerprints(docs: DataFrame, indexed: Column | bool = False) -> DataFrame:
    normalized_text = regexp_replace(sanitize_text(), f"[{WHITE_SPACE}]+", "")
    return docs.filter(col("doc_id").isNotNull()).select(
        document_id(),
        unhex(sha2(normalized_text, 256)).alias("digest"),
        length(sanitize_text()).cast("long").alias("n_chars"),
        lit(indexed).eqNullSafe(True).alias("indexed"),
    )


def _to_index_entries(fingerprints: DataFrame, *carried: str) -> DataFrame:
    """Convert each fingerprint to an index entry of size 1. The minimum `winner` struct is the canonical document."""
    sort_key = struct((-col("n_chars")).alias("shortness"), "doc_id")
    return fingerprints.select(
        "digest", sort_key.alias("winner"), lit(1).cast("long").alias("size"), *carried
    )


def _merge_entries(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.min("winner").alias("winner"), F.sum("size").alias("size")
    )


def _digest_words(digests: pa.Array) -> np.ndarray:
    return get_binary_buffers(digests)[0].view("<u8").reshape(-1, 4)


def _build_shard(rows: pa.Table) -> pa.Table:
    entries = rows["entry"].combine_chunks()
    digests = _digest_words(entries.field("digest"))
    levels = build_levels(digests)
    slots = pa.ListArray.from_arrays(
        [0, len(entries)], entries.take(np.argsort(find_slots(levels, digests)))
    )
    return pa.table({"shard": rows["shard"][:1], "levels": [levels], "slots": slots})


def _probe_index(probes: pa.Table, index: pa.Table) -> pa.Table:
    """Look up `probes` in a shard. A perfect hash also maps unknown digests to slots, so all 32 bytes must match."""
    entries = index["slots"].combine_chunks().flatten()
    slots = pa.nulls(len(probes), pa.int64())
    if len(entries) and len(probes):
        digests = _digest_words(probes["digest"].combine_chunks())
        candidate_slots = find_slots(index["levels"][0].as_py(), digests)
        slots = pa.array(
            candidate_slots,
            mask=(
                _digest_words(entries.field("digest"))[candidate_slots] != digests
            ).any(axis=1),
        )
    probe_rows = probes.select(["doc_id", "digest", "n_chars", "indexed", "shard"])
    return probe_rows.append_column("slot", slots).append_column(
        "entry", entries.take(slots)
    )
