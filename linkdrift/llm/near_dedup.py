"""Groups of near duplicates: MinHash bands propose pairs, odd sketches sift them, and full sets confirm them.

A bucket is never expanded into all its pairs:

1. Documents with identical shingle sets are represented by one of them.
2. Every member of a bucket is compared with the bucket's most central member, and the links are merged into
   groups. That settles even a huge group of copies in linear time.
3. Where a bucket still spans several groups, those outside its largest one are compared with the other groups'
   members. This happens on sketches, in tiles of bounded size, and only the pairs that pass go on.
4. If that would take many tiles, as when texts share a long passage and differ otherwise, members first leave
   the bucket if too many of their shingles are theirs alone for any link to be possible.

Pairs within one group cannot change the result, so it equals that of checking every pair of every bucket.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from linkdrift.graph.components import connected_components
from linkdrift.llm.arrays import list_array
from linkdrift.llm.documents import document_id, deduplicate_by_id, sanitize_text
from linkdrift.llm.minhash import SKETCH_SCHEMA, MinHashScheme, sketch_distances
from linkdrift.llm.shards import (
    group_by_shard,
    compute_num_shards,
    hash_shard_id,
    size_aware_join,
    use_small_batches,
)
from linkdrift.operators.ranking import first_per_group
from linkdrift.operators.skew import lookup_join
from linkdrift.sources.scratch import Saved, materialize

TILE_SIDE = 256

# Bytes of text per shard. A task holds the shard's shingle sets in memory while it verifies candidates.
MIN_SHARD_BYTES = 1024 * 1024
MAX_SHARD_BYTES = 16 * 1024 * 1024

_CANDIDATE_SCHEMA = "guest long, shard int, hosts array<long>"
_LINK_SCHEMA = "tail long, head long"


def find_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    A-Z are lower-cased and words are split on ASCII whitespace. A text shorter than the shingle size has one
    shingle. A null, empty or blank text has none and matches nothing. Rows with a null id are dropped, and
    duplicate ids keep the longest text. Texts are never truncated. Other columns are ignored, whatever their
    names, and empty input produces empty output.
    """
    use_small_batches(docs.sparkSession)
    texts = deduplicate_by_id(docs.select(document_id(), "text")).withColumn(
        "text", sanitize_text().cast("binary")
    )
    sketches = materialize(texts.mapInArrow(scheme.sketch, SKETCH_SCHEMA))
    representatives = materialize(
        first_per_group(sketches.filter(col("n_shingles") > 0), ["digest"], ["doc_id"])
    )
    search = _LinkSearch(scheme, _suspects(representatives, scheme), texts)

    initial_components = _label_components(search.links_to_leaders())
    component_merges = _label_components(search.links_between(initial_components))
    labelled = _with_component_labels(
        representatives.select("doc_id", "digest"), initial_components
    )
    merged = _with_component_labels(
        labelled.select(col("label").alias("doc_id"), "digest"), component_merges
    ).select("digest", "label")
    component = coalesce("label", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "n_shingles", "digest"), merged, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).alias("kept"),
    )


def _suspects(sketches: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return the candidate documents: those that share enough LSH bands with others.

    Each row has the sketch, the shared `buckets`, and the sum of those buckets' sizes as `company`.
    """
    entries = sketches.select("doc_id", explode("bands").alias("bucket"))
    members = size_aware_join(
        entries,
        Saved(entries.groupBy("bucket").count().filter(col("count") > 1)),
        ["bucket"],
    )
    shared_buckets = members.groupBy("doc_id").agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
    )
    candidates = shared_buckets.filter(F.size("buckets") >= scheme.min_shared_bands())
    return materialize(
        candidates.join(sketches.select("doc_id", "n_shingles", "sketch"), "doc_id")
    )


def _label_components(links: DataFrame) -> Saved:
    """Return every linked `doc_id` with the smallest id in its connected component as `label`."""
    edges = materialize(links)
    nodes = edges.select(explode(array("tail", "head")).alias("node")).distinct()
    members = materialize(connected_components(nodes, edges))
    labels = members.groupBy("component").agg(F.min("node").alias("label"))
    return Saved(
        lookup_join(members, labels, ["component"]).select(
            col("node").alias("doc_id"), "label"
        )
    )


def _with_component_labels(df: DataFrame, components: Saved) -> DataFrame:
    return size_aware_join(df, components, ["doc_id"], "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("bucket", explode("buckets")).drop("buckets")


def _plan_bucket_tiles(members: DataFrame) -> Saved:
    """Return multi-component buckets with their `largest` component and the `rows` and `columns` of their tile grid."""
    component_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("count"), F.min("n_shingles").alias("fewest")
    )
    grids = component_stats.groupBy("bucket").agg(
        ceil(F.sum("count") / TILE_SIDE).cast("int").alias("columns"),
        ceil((F.sum("count") - F.max("count")) / TILE_SIDE).cast("int").alias("rows"),
        F.max(struct("count", "label")).label.alias("largest"),
        F.min("fewest").alias("fewest"),
    )
    return Saved(grids.filter(col("rows") > 0), crowded=count_if(col("rows") > 1))


class _LinkSearch:
    """Finds near-duplicate links among candidate documents, shuffling only the candidates' texts.

    Texts are hash-partitioned into shards. Each pair has a probe side (`guest`) and a build side (`hosts`).
    The probe text is sent to the build side's shard once, however many candidates it has there.
    """

    def __init__(self, scheme: MinHashScheme, candidates: DataFrame, texts: DataFrame):
        self._scheme, self._suspects = scheme, candidates
        most_central = F.max(struct("company", "doc_id")).doc_id.alias("leader")
        buckets = (
            _explode_buckets(candidates)
            .groupBy("bucket")
            .agg(most_central, count("*").alias("size"))
        )
        self._leaders = Saved(buckets.filter(col("size") > 1))
        candidate_texts = size_aware_join(
            texts, Saved(candidates.select("doc_id")), ["doc_id"], "left_semi"
        )
        saved = Saved(candidate_texts, size=F.sum(length("text")))
        self._texts = saved.rows
        self._shards = compute_num_shards(
            texts.sparkSession,
            saved.metrics["size"] or 0,
            MIN_SHARD_BYTES,
            MAX_SHARD_BYTES,
        )
        self._home = hash_shard_id(self._shards, "doc_id").alias("shard")

    def links_to_leaders(self) -> DataFrame:
        """Return verified links (`tail`, `head`) between documents and their bucket leaders."""
        members = (
            self._followers(self._suspects)
            .select("doc_id", "sketch", col("leader").alias("guest"))
            .distinct()
        )
        leaders = self._suspects.select(
            col("doc_id").alias("guest"), col("sketch").alias("other")
        )
        differing_bits = zip_with(
            "sketch", "other", lambda left, right: bit_count(left.bitwiseXOR(right))
        )
        distance = aggregate(differing_bits, lit(0), lambda acc, bits: acc + bits)
        close_pairs = lookup_join(members, leaders, ["guest"]).filter(
            distance <= self._scheme.max_sketch_distance()
        )
        candidates = close_pairs.groupBy("guest", self._home).agg(
            collect_list("doc_id").alias("hosts")
        )
        return self._confirm(candidates, self._texts.withColumn("label", col("doc_id")))

    def links_between(self, components: Saved) -> DataFrame:
        """Return verified links between different `components` that share a bucket, as labels `tail` and `head`."""
        members = self._followers(
            _with_component_labels(self._suspects, components)
        ).filter(col("size") > 2)
        if (grids := _plan_bucket_tiles(members)).metrics["crowded"]:
            members = self._without_hopeless(
                size_aware_join(members, grids, ["bucket"])
            ).select(members.columns)
            grids = _plan_bucket_tiles(members)
        unresolved = size_aware_join(members, grids, ["bucket"])

        def assign_tiles(
            is_probe: bool, hashed_axis: str, replicated_axis: str
        ) -> Column:
            """Replicate a probe document across one row of tiles, or a build document across one column."""

            def make_assignment(index: Column) -> Column:
                coordinates = {
                    hashed_axis: hash_shard_id(col(hashed_axis), "doc_id"),
                    replicated_axis: index,
                }
                tile = array(coordinates["rows"], coordinates["columns"])
                return struct(tile.alias("tile"), lit(is_probe).alias("is_guest"))

            return transform(
                sequence(lit(0), col(replicated_axis) - 1), make_assignment
            )

        build_tiles = assign_tiles(False, "columns", "rows")
        probe_tiles = assign_tiles(True, "rows", "columns")
        assignments = when(col("label") == col("largest"), build_tiles).otherwise(
            concat(build_tiles, probe_tiles)
        )
        member = struct("doc_id", "label", "n_shingles", "sketch", self._home).alias(
            "member"
        )
        replicated = unresolved.select("bucket", "largest", member, inline(assignments))
        tiles = replicated.groupBy("bucket", "largest", "tile").agg(
            collect_list(when(col("is_guest"), col("member"))).alias("guests"),
            collect_list(when(~col("is_guest"), col("member"))).alias("hosts"),
        )
        candidates = tiles.mapInArrow(
            partial(
                _filter_candidates, self._scheme, self._scheme.max_sketch_distance()
            ),
            _CANDIDATE_SCHEMA,
        )
        build_ids = array_distinct(flatten(collect_list("hosts"))).alias("hosts")
        return self._confirm(
            candidates.groupBy("guest", "shard").agg(build_ids),
            _with_component_labels(self._texts, components),
        )

    def _followers(self, candidates: DataFrame) -> DataFrame:
        return size_aware_join(
            _explode_buckets(candidates), self._leaders, ["bucket"]
        ).filter(col("doc_id") != col("leader"))

    def _without_hopeless(self, members: DataFrame) -> DataFrame:
        """Prune members of oversized buckets that cannot reach the threshold even against the smallest member.

        A shingle that occurs only once among all members of such buckets cannot be in any pairwise intersection.
        """
        is_oversized = col("rows") > 1
        threshold_percent = self._scheme.percent
        member_texts = size_aware_join(
            self._texts,
            Saved(members.filter(is_oversized).select("doc_id").distinct()),
            ["doc_id"],
        )
        shingles = member_texts.mapInArrow(
            self._scheme.shingle_rows, "doc_id long, shingle long"
        )
        doc_frequencies = shingles.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        unique_counts = Saved(
            doc_frequencies.filter(col("holders") == 1)
            .groupBy("doc_id")
            .agg(count("*").alias("private"))
        )
        size = col("n_shingles")
        max_overlap = size - coalesce("private", lit(0))
        can_match = 100 * max_overlap >= threshold_percent * greatest(
            size, size + col("fewest") - max_overlap
        )
        return size_aware_join(members, unique_counts, ["doc_id"], "left").filter(
            ~is_oversized | can_match
        )

    def _confirm(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        probe_texts = candidates.join(
            texts.withColumnRenamed("doc_id", "guest"), "guest"
        )
        cogrouped = group_by_shard(probe_texts, self._shards).cogroup(
            group_by_shard(texts.select("*", self._home), self._shards)
        )
        scheme = self._scheme
        return cogrouped.applyInArrow(
            lambda probe, build: _verify_candidates(scheme, probe, build), _LINK_SCHEMA
        )


class _TileMembers:
    """The member lists of a batch of tiles, flattened into NumPy arrays."""

    def __init__(self, lists: pa.ListArray, sketch_words: int):
        members = lists.flatten()
        self.bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self.ids = members.field("doc_id").to_numpy()
        self.labels = members.field("label").to_numpy()
        self.sizes = members.field("n_shingles").to_numpy()
        self.shards = members.field("shard").to_numpy()
        self.sketches = (
            members.field("sketch").flatten().to_numpy().reshape(-1, sketch_words)
        )

    def of(self, tile: int) -> slice:
        return slice(self.bounds[tile], self.bounds[tile + 1])


def _filter_candidates(
    scheme: MinHashScheme, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's cross-component pairs that pass the size and sketch filters, grouped by probe id and shard."""
    for batch in batches:
        probe, build = (
            _TileMembers(batch[side], scheme.sketch_words)
            for side in ("guests", "hosts")
        )
        pairs, num_buffered = [], 0
        for tile, largest_label in enumerate(batch["largest"].to_pylist()):
            rows, columns = probe.of(tile), build.of(tile)
            # Pairs outside the largest component appear twice with the sides swapped, so keep only one ordering.
            is_candidate = (build.labels[columns] == largest_label) | (
                probe.labels[rows, None] < build.labels[columns]
            )
            sizes = probe.sizes[rows, None], build.sizes[columns]
            is_candidate &= 100 * np.minimum(*sizes) >= scheme.percent * np.maximum(
                *sizes
            )
            is_candidate &= (
                sketch_distances(probe.sketches[rows], build.sketches[columns])
                <= max_distance
            )
            row, column = np.nonzero(is_candidate)
            pairs.append(
                np.stack(
                    [
                        build.ids[columns][column],
                        build.shards[columns][column],
                        probe.ids[rows][row],
                    ]
                )
            )
            num_buffered += len(row)
            if num_buffered >= TILE_SIDE**2 or tile == len(batch) - 1:
                yield _build_candidate_batch(np.hstack(pairs))
                pairs, num_buffered = [], 0


def _build_candidate_batch(pairs: np.ndarray) -> pa.RecordBatch:
    build_ids, shards, probe_ids = pairs[:, np.lexsort(pairs)]
    is_first = np.ones(len(build_ids), bool)
    is_first[1:] = (probe_ids[1:] != probe_ids[:-1]) | (shards[1:] != shards[:-1])
    build_id_lists = list_array(
        np.ascontiguousarray(build_ids), np.cumsum(is_first) - 1, int(is_first.sum())
    )
    return pa.record_batch(
        {
            "guest": probe_ids[is_first],
            "shard": shards[is_first].astype(np.int32),
            "hosts": build_id_lists,
        }
    )


def _verify_candidates(
    scheme: MinHashScheme, probe: pa.Table, build: pa.Table
) -> pa.Table:
    index_by_id = {
        doc_id: index for index, doc_id in enumerate(build["doc_id"].to_pylist())
    }
    labels = build["label"].to_pylist()
    texts = build["text"]
    shingles_at = cache(lambda index: scheme.shingles(texts[index].as_py()))
    links = set()
    for label, text, candidate_ids in zip(
        probe["label"].to_pylist(), probe["text"], probe["hosts"]
    ):
        shingles = scheme.shingles(text.as_py())
        for index in map(index_by_id.get, candidate_ids.values.to_numpy().tolist()):
            if (label, labels[index]) not in links and scheme.links(
                shingles, shingles_at(index)
            ):
                links.add((label, labels[index]))
    edges = np.array(sorted(links), np.int64).reshape(-1, 2)
    return pa.table({"tail": edges[:, 0], "head": edges[:, 1]})
