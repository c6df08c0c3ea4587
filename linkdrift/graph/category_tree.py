"""Category hierarchy operations. B is a subcategory of A if B's page is a member of A. The graph may have cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from linkdrift.graph.chains import ChainDecomposition
from linkdrift.graph.components import cyclic_components
from linkdrift.operators.categories import (
    get_most_outdated_per_category,
    encode_outdatedness_key,
    decode_outdatedness_key,
)
from linkdrift.operators.similarity import group_identical_sets
from linkdrift.operators.skew import HotKeys, lookup_join
from linkdrift.schema import CATEGORY_NAMESPACE
from linkdrift.sources.scratch import materialize, materialize_if_large


def subcategory_edges(pages: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per (`parent`, `child`) category pair, with the child's page id."""
    children = pages.filter(col("page_namespace") == CATEGORY_NAMESPACE).select(
        col("page_id").alias("child_id"), col("page_title").alias("child")
    )
    parent_links = memberships.select(
        col("cl_from").alias("child_id"), col("cl_to").alias("parent")
    )
    return materialize(lookup_join(parent_links, children, ["child_id"]))


def cycle_groups(hierarchy: DataFrame) -> DataFrame:
    """Return each category on a cycle, with the smallest name and the size of its strongly connected component."""
    # Only categories with a parent can be on a cycle, and all of those have a page id.
    ids = materialize_if_large(
        hierarchy.groupBy(col("child").alias("category")).agg(
            F.min("child_id").alias("node")
        )
    )
    edges = hierarchy
    for name_col, id_col in (("parent", "tail"), ("child", "head")):
        edges = lookup_join(
            edges,
            ids.toDF(name_col, id_col),
            [name_col],
            hot=HotKeys(hierarchy, [name_col]),
        )
    members = materialize(
        cyclic_components(materialize_if_large(edges.select("tail", "head"))).join(
            ids, "node"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("category").alias("cycle_name"), count("*").alias("cycle_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        "category", "cycle_name", "cycle_size"
    )


def aggregate_category_trees(
    pages: DataFrame, memberships: DataFrame, outdatedness: DataFrame
) -> DataFrame:
    """Return the category count, distinct member count and most outdated page in each non-empty category's subtree.

    Each strongly connected component is contracted to one node, and the resulting DAG is decomposed into chains.
    This avoids a quadratic number of pairs for large cycles and deep hierarchies. Pages with identical category
    sets are propagated up the tree as a single weighted row.
    """
    hierarchy = subcategory_edges(pages, memberships)
    cycles = materialize(cycle_groups(hierarchy).select("category", "cycle_name"))

    def with_component(
        df: DataFrame, category_col: str, component_col: str
    ) -> DataFrame:
        joined = lookup_join(
            df, cycles.toDF(category_col, component_col), [category_col], "left"
        )
        return joined.withColumn(component_col, coalesce(component_col, category_col))

    children = hierarchy.select(col("child").alias("category")).distinct()
    categories = materialize_if_large(
        get_most_outdated_per_category(memberships, outdatedness).join(
            children, "category", "full"
        )
    )
    categories = materialize(with_component(categories, "category", "node"))
    edges = with_component(
        with_component(hierarchy, "parent", "above"), "child", "node"
    ).select("above", "node")
    chains = ChainDecomposition(
        categories.select("node").distinct(),
        edges.filter(col("above") != col("node")).distinct(),
    )

    node_stats = categories.groupBy("node").agg(
        count("*").alias("tree_categories"),
        F.min(encode_outdatedness_key("page_id", "page_outdatedness")).alias("leader"),
    )
    node_memberships = with_component(memberships, "cl_to", "item")
    page_nodes = materialize_if_large(
        node_memberships.select(col("cl_from").alias("set"), "item").distinct()
    )
    representatives = (
        group_identical_sets(page_nodes)
        .filter(col("set") == col("leader"))
        .select("set", "twins")
    )
    members = (
        lookup_join(page_nodes, representatives, ["set"])
        .select("set", "item", "twins")
        .toDF("item", "node", "tree_members")
    )
    contributions = chains.deposits(
        materialize_if_large(node_stats.withColumn("item", col("node")))
    ).unionByName(
        chains.deposits(materialize_if_large(members)), allowMissingColumns=True
    )
    trees = chains.totals(
        contributions, tree_categories=F.sum, tree_members=F.sum, leader=F.min
    )

    non_empty = categories.filter(col("members").isNotNull()).select("category", "node")
    totals = lookup_join(
        non_empty,
        trees.withColumn("leader", decode_outdatedness_key(col("leader"))),
        ["node"],
    )
    return totals.select("category", "tree_categories", "tree_members", "leader.*")
