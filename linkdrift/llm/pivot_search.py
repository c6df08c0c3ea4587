"""Exact maximum inner product search, pruned with a table of distances to pivots.

By the triangle inequality, a query q and a vector x are at least |d(q, p) - d(x, p)| apart for every pivot
p. As q.x = (|q|^2 + |x|^2 - d(q, x)^2) / 2, the greatest of these lower bounds gives an upper bound on the score.
Candidates are scored by descending upper bound until none is left that could reach the top k (Mico, Oncina and
Vidal, "A new version of the nearest-neighbour approximating and eliminating search algorithm", 1994).

Each task processes one block of queries and one block of the table. Clustered data is pruned heavily; on
uniform high-dimensional data the bounds are loose, and the search stays exact but degrades to a full scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from linkdrift.llm.arrays import indices_within_runs
from linkdrift.llm.shards import group_by_shard, compute_num_shards, hash_shard_id
from linkdrift.operators.ranking import top_n_per_group
from linkdrift.sources.scratch import Saved

MIN_BLOCK_VECTORS = 2_048
MAX_BLOCK_VECTORS = 16_384
MAX_BLOCK_COMPONENTS = 4_000_000

# Upper bounds are raised by this fraction of the squared lengths involved, far more than any rounding error.
ROUNDING_TOLERANCE = 1e-9

_INT64 = np.iinfo(np.int64)
_PIVOT_TABLE_SCHEMA = "vec_id long, vector array<long>, distances array<double>"
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` to the integer `vector` floor(scale * x), returned with its `vec_id`.

    Rows are dropped if their id or embedding is null, or if any component is null or not finite.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(values, lambda value: floor(value * scale)).alias("vector"),
    )


@dataclass(frozen=True)
class PivotTable:
    """An index of corpus vectors and their distances to the `pivots`, materialized in shared storage."""

    pivots: np.ndarray
    entries: Saved

    @classmethod
    def build(
        cls, vectors: DataFrame, pivot_count: int = 32, sample_size: int = 1024
    ) -> "PivotTable":
        """Index all rows of `vec_id` and integer `vector`.

        Pivots are chosen from `sample_size` vectors by farthest-point sampling. They affect speed, never the result.
        """
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(sample_size)
            .select("vector")
            .toArrow()
        )
        pivots = _sample_farthest_points(
            _to_padded_matrix(sample["vector"]).astype(float), pivot_count
        )
        return cls(
            pivots,
            Saved(_with_pivot_distances(vectors, pivots), width=F.max(size("vector"))),
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` vectors for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

        A query never matches its own id, and gets fewer rows if there are fewer candidates. Ties go to the
        smaller id. Short vectors are zero-padded, and scores are clamped to the int64 range. Duplicate rows
        in the table are separate candidates; queries are deduplicated. Other columns are ignored, and the
        result is empty if either side is empty.
        """
        saved_queries = Saved(
            _with_pivot_distances(
                queries.select("vec_id", "vector").distinct(), self.pivots
            )
        )
        max_block_size = max(
            1,
            min(
                MAX_BLOCK_VECTORS,
                MAX_BLOCK_COMPONENTS // (self.entries.metrics["width"] or 1),
            ),
        )
        num_columns = compute_num_shards(
            queries.sparkSession, self.entries.count, MIN_BLOCK_VECTORS, max_block_size
        )
        num_tiles = num_columns * max(
            1, math.ceil(saved_queries.count / max_block_size)
        )
        row_start = hash_shard_id(num_tiles // num_columns, "vec_id") * num_columns
        tiled_queries = saved_queries.rows.withColumn(
            "shard", explode(sequence(row_start, row_start + num_columns - 1))
        )
        tiled_entries = self.entries.rows.withColumn(
            "shard",
            explode(
                sequence(
                    hash_shard_id(num_columns, "vec_id"),
                    lit(num_tiles - 1),
                    lit(num_columns),
                )
            ),
        )
        cogrouped = group_by_shard(tiled_queries, num_tiles).cogroup(
            group_by_shard(tiled_entries, num_tiles)
        )
        hits = cogrouped.applyInArrow(
            lambda query_block, entries: _search_tile(query_block, entries, k),
            _HIT_SCHEMA,
        )
        top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return top_hits.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )


class Block:
    """The partition of a pivot table that one task searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._squares = np.square(vectors, dtype=float).sum(axis=1)
        self._longest = self._squares.max(initial=0)
        self._magnitude = self._longest + distances.max(initial=0) ** 2

    def best(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids and scores, excluding `query_id`, and the number of vectors scored."""
        squared_norm = np.square(query, dtype=float).sum()
        min_distances = np.zeros(len(self._ids))
        for vector_distances, query_distance in zip(self._by_pivot, distances):
            np.maximum(
                min_distances,
                np.abs(vector_distances - query_distance),
                out=min_distances,
            )
        tolerance = ROUNDING_TOLERANCE * (
            self._magnitude + squared_norm + distances.max(initial=0) ** 2
        )
        upper_bounds = np.maximum(
            (squared_norm + self._squares - min_distances**2) / 2 + tolerance,
            _INT64.min,
        )
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]

        # Fall back to arbitrary-precision Python integers if a product could overflow int64.
        safe_query = (
            query if squared_norm * self._longest < 2.0**124 else query.astype(object)
        )
        ids = self._ids[:0]
        scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or upper_bounds[order[num_scored]] >= scores[-1]
        ):
            batch = order[num_scored : num_scored + max(4 * k, num_scored // 2)]
            products = np.clip(
                self._vectors[batch] @ safe_query, _INT64.min, _INT64.max
            ).astype(np.int64)
            is_candidate = products >= (scores[-1] if len(ids) == k else _INT64.min)
            ids = np.append(ids, self._ids[batch[is_candidate]])
            scores = np.append(scores, products[is_candidate])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            num_scored = num_scored + len(batch)
        return ids, scores, num_scored


def _search_tile(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    width = max(
        _max_list_length(queries["vector"]), _max_list_length(entries["vector"])
    )

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            table["vec_id"].to_numpy(),
            _to_padded_matrix(table["vector"], width),
            _to_padded_matrix(table["distances"]),
        )

    block = Block(*to_arrays(entries))
    hits = [np.empty((3, 0), np.int64)]
    for query_id, query, distances in zip(*to_arrays(queries)):
        ids, scores, _ = block.best(query_id, query, distances, k)
        hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
            distances = np.empty((len(points), len(pivots)))
            for index, pivot in enumerate(
                np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
            ):
                distances[:, index] = np.linalg.norm(points - pivot, axis=1)
            offsets = len(pivots) * np.arange(len(points) + 1, dtype=np.int32)
            yield batch.append_column(
                "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
            )

    return vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).mapInArrow(append_distances, _PIVOT_TABLE_SCHEMA)


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to `count` points, each as far as possible from those already selected."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < count and min_distances.any():
        selected.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return points[selected]


def _max_list_length(lists: pa.Array) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def _to_padded_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros(
        (len(lists), max(min_width, _max_list_length(lists))), values.dtype
    )
    matrix[np.repeat(np.arange(len(lists)), lengths), indices_within_runs(lengths)] = (
        values
    )
    return matrix
