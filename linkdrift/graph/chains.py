"""Aggregate over each node's descendants in a DAG without enumerating every (node, ancestor) pair.

The graph is decomposed into chains, in which each node is a child of the previous one. An item that reaches a node
also reaches that node's ancestors in the chain, so it is enough to track the deepest reachable node per chain and
compute running aggregates along the chains (Jagadish, "A compression technique to materialize transitive
closure", 1990). A path of any length needs only one row per node.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, floor, lit

from linkdrift.operators.ranking import first_per_group
from linkdrift.operators.skew import grid_join, lookup_join
from linkdrift.sources.scratch import Saved, materialize, materialize_if_large

# Long chains are aggregated in segments of this many nodes, so no single task processes an entire chain.
SEGMENT_NODES = 4096


class ChainDecomposition:
    """Chain decomposition of a DAG, given its distinct `nodes` (`node`) and `edges` (`above`, `node`)."""

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        edges = materialize(edges)
        self.places = _compute_chain_positions(nodes, edges)
        child_positions = lookup_join(edges, self.places, ["node"])
        edge_positions = lookup_join(
            child_positions,
            self.places.toDF("above", "to_chain", "to_depth"),
            ["above"],
        )
        self.hops = _transitive_closure(
            edge_positions.filter(col("chain") != col("to_chain")).drop("node", "above")
        )

    def deposits(self, items: DataFrame) -> DataFrame:
        """Return one contribution per `item` and reachable `chain`, at the maximum `depth` the item reaches there.

        An item may appear at more than one `node`. Other columns must be constant per item and are passed through.
        """
        value_cols = [name for name in items.columns if name not in ("item", "node")]

        def keep_max_depth(df: DataFrame) -> DataFrame:
            return df.groupBy("item", *value_cols, "chain").agg(
                F.max("depth").alias("depth")
            )

        direct = materialize_if_large(
            keep_max_depth(lookup_join(items, self.places, ["node"]))
        )
        indirect = grid_join(
            direct, self.hops.withColumnRenamed("depth", "start"), ["chain"]
        ).filter("start <= depth")
        return keep_max_depth(
            direct.union(indirect.select("item", *value_cols, "to_chain", "to_depth"))
        ).drop("item")

    def totals(
        self, contributions: DataFrame, **agg_funcs: Callable[[str], Column]
    ) -> DataFrame:
        """For each `node` with a contribution, aggregate the named columns over rows at or below it in its chain."""

        def cumulative_agg(
            df: DataFrame, partition_cols: list[str], order_col: str
        ) -> DataFrame:
            grouped = df.groupBy(*partition_cols, order_col).agg(
                *(fn(name).alias(name) for name, fn in agg_funcs.items())
            )
            window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
            return grouped.withColumns(
                {name: fn(name).over(window) for name, fn in agg_funcs.items()}
            )

        segmented = materialize(
            contributions.withColumn("segment", floor(col("depth") / SEGMENT_NODES))
        )
        # Carry the aggregate of all deeper segments into each segment as an extra row just past its last node.
        carryover = cumulative_agg(segmented, ["chain"], "segment").withColumns(
            {"depth": col("segment") * SEGMENT_NODES, "segment": col("segment") - 1}
        )
        cumulative = cumulative_agg(
            segmented.unionByName(carryover.filter("segment >= 0")),
            ["chain", "segment"],
            "depth",
        )
        node_totals = cumulative.filter(
            col("depth") < (col("segment") + 1) * SEGMENT_NODES
        )
        return node_totals.join(self.places, ["chain", "depth"]).select(
            "node", *agg_funcs
        )


def _compute_chain_positions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Use pointer jumping to find the chain root (`chain`) of each `node` and its `depth` below that root.

    Each chain continues through the child with the most children, so leaves do not split a long path.
    """
    child_counts = edges.groupBy(col("above").alias("node")).count()
    chain_edges = first_per_group(
        lookup_join(edges, child_counts, ["node"], "left"),
        ["above"],
        [desc("count"), "node"],
    )
    parents = nodes.join(
        chain_edges.groupBy("node").agg(F.min("above").alias("above")), "node", "left"
    )
    initial = parents.select(
        "node", coalesce("above", "node"), col("above").isNotNull().cast("long")
    )
    state = Saved(initial.toDF("node", "chain", "depth"), deepest=F.max("depth"))
    jump_size = 1
    while state.metrics["deepest"] == jump_size:
        joined = lookup_join(
            state.rows, state.rows.toDF("chain", "top", "rest"), ["chain"]
        )
        updated = joined.select(
            "node",
            col("top").alias("chain"),
            (col("depth") + col("rest")).alias("depth"),
        )
        state = state.replace(updated, deepest=F.max("depth"))
        jump_size = 2 * jump_size
    return state.rows


def _transitive_closure(hops: DataFrame) -> DataFrame:
    """Compute the transitive closure of cross-chain hops, keeping only those that end deeper than any starting higher.

    A hop means that the node at `depth` in `chain`, and every node below it, can reach `to_depth` in `to_chain`.
    """
    new_count = count_if("is_new")
    state = Saved(
        _prune_dominated_hops(hops.withColumn("is_new", lit(True))), fresh=new_count
    )
    while state.metrics["fresh"]:
        first_hop = state.rows.toDF("chain", "depth", "via", "arrival", "is_new")
        second_hop = state.rows.toDF(
            "via", "departure", "to_chain", "to_depth", "also_new"
        )
        paths = grid_join(first_hop, second_hop, ["via"]).filter(
            "departure <= arrival AND chain <> to_chain"
        )
        new_hops = paths.filter("is_new OR also_new").select(
            "chain", "depth", "to_chain", "to_depth", lit(True)
        )
        state = state.replace(
            _prune_dominated_hops(
                state.rows.withColumn("is_new", lit(False)).union(new_hops)
            ),
            fresh=new_count,
        )
    return state.rows.drop("is_new")


def _prune_dominated_hops(hops: DataFrame) -> DataFrame:
    key_cols = ["chain", "depth", "to_chain", "to_depth"]
    window = Window.partitionBy("chain", "to_chain").orderBy("depth", desc("to_depth"))
    prev_max_depth = coalesce(
        F.max("to_depth").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(-1),
    )
    deduplicated = hops.groupBy(key_cols).agg(F.min("is_new").alias("is_new"))
    return (
        deduplicated.withColumn("record", prev_max_depth)
        .filter("to_depth > record")
        .drop("record")
    )
