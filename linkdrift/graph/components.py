"""Connected and strongly connected components of graphs whose nodes are 64-bit ids.

Both algorithms relabel nodes with `xxhash64`, which is a permutation on a single 64-bit value: it
randomizes node order without collisions. The number of iterations is then logarithmic rather than
linear in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from linkdrift.frames import empty_frame, union_all
from linkdrift.graph.network import symmetrize_edges, reverse_edges
from linkdrift.operators.skew import HotKeys, lookup_join
from linkdrift.schema import BIGINT, columns
from linkdrift.sources.scratch import Saved, materialize, materialize_if_large

_MEMBERSHIP_SCHEMA = columns(node=BIGINT, component=BIGINT)

# Trimming continues while each pass retains at most this fraction of the edges.
_TRIM_RATIO = 0.75


def add_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `tail_label` and `head_label` from `labels` (`node`, `label`)."""
    labelled = edges
    for endpoint in ("tail", "head"):
        lookup = labels.select(
            col("node").alias(endpoint), col("label").alias(f"{endpoint}_label")
        )
        labelled = lookup_join(
            labelled, lookup, [endpoint], hot=HotKeys(edges, [endpoint])
        )
    return labelled


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return all `nodes` with an arbitrary `component` id for their weakly connected component.

    Contracts each node into the lowest-hashed node of its neighbourhood and repeats on the contracted graph
    until no edges remain (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    graph = Saved(edges.filter(col("tail") != col("head")))
    contractions = []
    while graph.count:
        min_hash = F.min(least(xxhash64("tail"), xxhash64("head")))
        labels = (
            symmetrize_edges(graph.rows)
            .groupBy(col("tail").alias("node"))
            .agg(min_hash.alias("label"))
        )
        contractions.append(materialize(labels))
        label_cols = ("tail_label", "head_label")
        contracted = (
            add_endpoint_labels(graph.rows, contractions[-1])
            .select(least(*label_cols), greatest(*label_cols))
            .toDF("tail", "head")
        )
        graph = graph.replace(contracted.filter(col("tail") != col("head")).distinct())
    graph.discard()

    # Unwind the contractions starting from the smallest graph. A node absent from later contractions
    # is still rehashed once for each of them, so that component ids cannot collide.
    components = empty_frame(nodes.sparkSession, _MEMBERSHIP_SCHEMA)
    fallback_label = col("label")
    for mapping in [*reversed(contractions), nodes.withColumn("label", col("node"))]:
        joined = lookup_join(
            mapping, components.withColumnRenamed("node", "label"), ["label"], "left"
        )
        components = joined.withColumn(
            "component", coalesce("component", fallback_label)
        ).drop("label")
        fallback_label = xxhash64(fallback_label)
    return components


def page_components(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each page with its component's smallest page id, size and latest `page_touched`."""
    members = materialize(
        connected_components(
            pages.select(col("page_id").alias("node"), "page_touched"), edges
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("component_id"),
        count("*").alias("component_size"),
        F.max("page_touched").alias("newest_touched"),
    )
    joined = lookup_join(
        members.select(col("node").alias("page_id"), "component"),
        component_stats,
        ["component"],
    )
    return joined.drop("component")


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Return the nodes on a cycle, with an arbitrary `component` id for their strongly connected component.

    Labels each node with the smallest node reachable forward and the smallest reachable backward. If the
    two match, they identify its component. Edges whose endpoints have different labels cannot be on a
    cycle, so they are dropped and the search repeats on the remaining graph.
    """
    nodes = edges.select(col("tail").alias("node")).distinct()
    graph = _trim(
        Saved(
            edges.select(xxhash64("tail").alias("tail"), xxhash64("head").alias("head"))
        )
    )
    results = [empty_frame(edges.sparkSession, _MEMBERSHIP_SCHEMA)]
    while graph.count:
        labelled = add_endpoint_labels(graph.rows, _min_reachable_labels(graph.rows))
        same_label_edges = materialize(
            labelled.filter(col("tail_label") == col("head_label")).drop("head_label")
        )
        is_resolved = col("tail_label.ahead") == col("tail_label.behind")
        # Take nodes from intra-component edges, since a singleton without a self-loop is not on a cycle.
        results.append(
            same_label_edges.filter(is_resolved)
            .select("tail", "tail_label.ahead")
            .distinct()
            .toDF(*_MEMBERSHIP_SCHEMA.names)
        )
        graph = _trim(
            graph.replace(same_label_edges.filter(~is_resolved).select("tail", "head"))
        )
    graph.discard()
    components = union_all(results).withColumnRenamed("node", "renamed")
    return (
        nodes.withColumn("renamed", xxhash64("node"))
        .join(components, "renamed")
        .drop("renamed")
    )


def _trim(graph: Saved) -> Saved:
    """Drop edges with no predecessor or no successor. This removes almost all edges of a tree-like graph."""
    while graph.count:
        edges, previous_count = graph.rows, graph.count
        reversed_edges = reverse_edges(edges)
        for endpoint in ("head", "tail"):
            edges = lookup_join(
                edges,
                reversed_edges.select(endpoint).distinct(),
                [endpoint],
                "left_semi",
                HotKeys(graph.rows, [endpoint]),
            )
        graph = graph.replace(edges.select("tail", "head"))
        if graph.count > _TRIM_RATIO * previous_count:
            break
    return graph


def _min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest nodes reachable forward (`ahead`) and backward (`behind`), including itself."""
    directed_edges = edges.withColumn("forward", lit(True)).unionByName(
        reverse_edges(edges).withColumn("forward", lit(False))
    )
    initial_labels = array(
        struct(col("tail").alias("node"), least("tail", "head").alias("label")),
        struct(col("head").alias("node"), col("head").alias("label")),
    )
    state = Saved(
        directed_edges.select("forward", inline(initial_labels))
        .groupBy("forward", "node")
        .agg(F.min("label").alias("label"))
    )
    while state.metrics.get("changed") != 0:
        # Pointer jumping: treat each node's current label as an extra neighbour to shortcut long paths.
        pointers = state.rows.select(
            "forward",
            col("node").alias("tail"),
            col("label").alias("head"),
            col("label").alias("previous"),
        )
        head_labels = state.rows.select("forward", col("node").alias("head"), "label")
        messages = lookup_join(
            directed_edges.unionByName(pointers, allowMissingColumns=True),
            head_labels,
            ["head", "forward"],
        )
        updated = messages.groupBy("forward", col("tail").alias("node")).agg(
            F.min("label").alias("label"), F.min("previous").alias("previous")
        )
        state = state.replace(
            updated, changed=count_if(col("label") != col("previous"))
        )
    forward_min, backward_min = (
        F.min(when(col("forward") == is_forward, col("label")))
        for is_forward in (True, False)
    )
    label = struct(forward_min.alias("ahead"), backward_min.alias("behind"))
    return materialize_if_large(state.rows.groupBy("node").agg(label.alias("label")))
