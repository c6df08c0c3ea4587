"""An edge list optimized for iterative message passing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from linkdrift.operators.outdatedness import resolve_links
from linkdrift.operators.skew import HotKeys
from linkdrift.sources.scratch import Saved

# Bounds on edges per task: enough to justify the task overhead, few enough to sort in memory.
MIN_TASK_EDGES = 25_000
MAX_TASK_EDGES = 4_000_000


def page_nodes(pages: DataFrame) -> DataFrame:
    return pages.select(col("page_id").alias("node"))


def link_edges(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link graph as an edge list of `tail` (source) and `head` (target) page ids."""
    return resolve_links(pages, links).select(
        col("source_id").alias("tail"), col("target_id").alias("head")
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"tail": col("head"), "head": col("tail")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and emit each edge in both directions, in a single pass over `edges`."""
    forward = struct("tail", "head")
    backward = struct(col("head").alias("tail"), col("tail").alias("head"))
    attribute_cols = [name for name in edges.columns if name not in ("tail", "head")]
    return edges.filter(col("tail") != col("head")).select(
        inline(array(forward, backward)), *attribute_cols
    )


class Network:
    """Edges that are salted, partitioned and sorted by `tail` once, so each iteration shuffles only its messages.

    The cache is backed by a saved table, from which lost partitions are recomputed. Use as a context manager.
    """

    def __init__(self, edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES):
        self._saved = Saved(edges)
        self._max_task_edges = max_task_edges
        self.edges = self._saved.rows
        self.hot = HotKeys(self.edges, ["tail"])
        self._keys = ["tail", "salt"] if self.hot else ["tail"]
        salted = self.hot.deal(self.edges, ["tail"]) if self.hot else self.edges
        self._placed = (
            salted.repartition(self.task_count(), *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )
        # Materialize the cache so Spark knows its partitioning. Otherwise the first iteration may reshuffle all edges.
        self._placed.count()

    def __enter__(self) -> "Network":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._placed.unpersist()
        self._saved.discard()

    def send(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Return one message per edge, with the tail's `values`, the edge attributes and the head as `node`.

        `values` must have one row per `node`. With a left join, edges whose tail has no match carry nulls.
        """
        values = values.withColumnRenamed("node", "tail")
        values = self.hot.copy(values, ["tail"]) if self.hot else values
        return (
            self._placed.join(values, self._keys, how)
            .drop(*self._keys)
            .withColumnRenamed("head", "node")
        )

    def task_count(self) -> int:
        edge_count = self._saved.count
        cores = self.edges.sparkSession.sparkContext.defaultParallelism
        return max(
            1,
            min(cores, math.ceil(edge_count / MIN_TASK_EDGES)),
            math.ceil(edge_count / self._max_task_edges),
        )
