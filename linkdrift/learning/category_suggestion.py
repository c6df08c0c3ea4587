"""Suggests categories for pages from the categories of the pages they are linked with."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from linkdrift.graph.network import symmetrize_edges
from linkdrift.operators.categories import count_category_members
from linkdrift.operators.ranking import top_n_per_group
from linkdrift.operators.skew import grid_join, lookup_join
from linkdrift.sources.scratch import Saved, materialize, materialize_if_large


def split_holdout(
    pages: DataFrame, links: DataFrame, memberships: DataFrame, num_folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return a holdout fold of the pages with links and categories, and all other pages' memberships for training."""
    holdout = pages.filter(col("page_id") % num_folds == 0).select("page_id")
    for df, source_col in ((links, "pl_from"), (memberships, "cl_from")):
        holdout = holdout.join(
            df.select(col(source_col).alias("page_id")).distinct(), "page_id"
        )
    holdout = materialize(holdout)
    return holdout, lookup_join(
        memberships, holdout.toDF("cl_from"), ["cl_from"], "left_anti"
    )


def suggest_categories(
    pages: DataFrame, edges: DataFrame, memberships: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` most likely categories for each page, ranked by `place`.

    The `score` is the number of the page's edges, in either direction, to members of the category, plus
    the category's share of all memberships. This prior breaks ties and is the fallback for pages without edges.
    """
    pages = pages.select("page_id")
    memberships = materialize_if_large(memberships)
    category_sizes = Saved(count_category_members(memberships), total=F.sum("members"))
    neighbours = symmetrize_edges(materialize_if_large(edges)).select(
        col("tail").alias("page_id"), col("head").alias("cl_from")
    )
    votes = grid_join(
        materialize_if_large(lookup_join(neighbours, pages, ["page_id"], "left_semi")),
        memberships,
        ["cl_from"],
    )

    # Among categories with no votes, only the largest can rank in the top N.
    largest_categories = [
        row.category
        for row in category_sizes.rows.orderBy(desc("members"), "category").take(top_n)
    ]
    defaults = pages.withColumn(
        "category", explode(lit(largest_categories).cast("array<string>"))
    )
    vote_counts = (
        votes.select("page_id", col("cl_to").alias("category"), lit(1).alias("vote"))
        .unionByName(defaults.withColumn("vote", lit(0)))
        .groupBy("page_id", "category")
        .agg(F.sum("vote").alias("votes"))
    )
    score = col("votes") + col("members") / (category_sizes.metrics["total"] or 1)
    scored = lookup_join(
        materialize_if_large(vote_counts), category_sizes.rows, ["category"]
    ).withColumn("score", score)
    ranked = top_n_per_group(scored, ["page_id"], [desc("score"), "category"], top_n)
    return ranked.select("page_id", "place", "category", "score")
