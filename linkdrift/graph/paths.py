"""Shortest-path and reachability queries over the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from linkdrift.frames import union_all
from linkdrift.functions.times import seconds_between
from linkdrift.graph.network import Network, reverse_edges
from linkdrift.operators.keys import anti_join
from linkdrift.operators.skew import lookup_join
from linkdrift.sources.scratch import Saved, materialize

# Number of BFS levels to expand before pruning edges into visited nodes.
LEVELS_PER_BATCH = 8


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` with its distance (`depth`) and nearest `start_id` (smallest on ties).

    Runs a multi-source BFS in which only the frontier sends messages. The first batch of levels visits
    nearly all of a wiki, so the few remaining long chains are traversed on a much smaller graph.
    """
    frontier = Saved(
        sources.select("node", lit(0).alias("depth"), col("node").alias("start_id"))
    )
    results = [frontier.rows]
    while True:
        with Network(edges) as network:
            levels = _expand_frontier(network, frontier)
            batch = union_all(level.rows for level in levels)
            if not levels[-1].count:
                return union_all([*results, batch])
            results.append(materialize(batch))
            visited = (
                results[-1].unionByName(frontier.rows).select(col("node").alias("head"))
            )
            edges, frontier = (
                materialize(lookup_join(network.edges, visited, ["head"], "left_anti")),
                levels[-1],
            )


def find_oldest_reachable(
    pages: DataFrame, edges: DataFrame, max_hops: int = 3
) -> DataFrame:
    """For each page, return the oldest page within `max_hops` edges, if it is older than the page itself.

    Each page propagates only its best candidate to the pages linking to it, so paths are never enumerated.
    """
    initial_best = struct(
        col("page_touched").alias("touched"),
        col("page_id").alias("oldest_id"),
        lit(0).alias("hops"),
    )
    propagated_best = col("best").withField("hops", col("best.hops") + 1)
    state = Saved(
        pages.select(col("page_id").alias("node"), initial_best.alias("best"))
    )
    with Network(reverse_edges(edges)) as network:
        for _ in range(max_hops):
            candidates = network.send(
                state.rows.withColumn("best", propagated_best)
            ).unionByName(state.rows)
            state = state.replace(
                candidates.groupBy("node").agg(F.min("best").alias("best"))
            )
    oldest = state.rows.select(col("node").alias("page_id"), "best.*").join(
        pages, "page_id"
    )
    deep_behind = seconds_between("touched", "page_touched")
    return oldest.filter(deep_behind > 0).select(
        "page_id", "oldest_id", "hops", deep_behind.alias("deep_behind")
    )


def _expand_frontier(network: Network, frontier: Saved) -> list[Saved]:
    """Return the next batch of BFS levels after `frontier`. The last level is empty if the search is complete."""
    levels = [frontier]
    for _ in range(LEVELS_PER_BATCH):
        messages_by_node = network.send(levels[-1].rows).groupBy("node")
        candidates = messages_by_node.agg(
            (F.min("depth") + 1).alias("depth"), F.min("start_id").alias("start_id")
        )
        levels.append(
            Saved(
                anti_join(
                    candidates, union_all(level.rows for level in levels), ["node"]
                )
            )
        )
        if not levels[-1].count:
            break
    return levels[1:]
