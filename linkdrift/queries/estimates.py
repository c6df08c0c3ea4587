"""Approximate queries and machine learning models."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from linkdrift.graph.network import link_edges
from linkdrift.learning.age_clusters import age_profiles, cluster_profiles
from linkdrift.learning.category_suggestion import split_holdout, suggest_categories
from linkdrift.learning.link_suggestion import suggest_links
from linkdrift.learning.touch_forecast import forecast_touches
from linkdrift.operators import sketches
from linkdrift.operators.outdatedness import find_outdated_pages, resolve_links
from linkdrift.operators.similarity import find_similar_sets
from linkdrift.plans.incremental import add_link_summaries
from linkdrift.queries.sql_parts import select
from linkdrift.queries.workspace import create_empty_database
from linkdrift.schema import TARGET_NAME_COLUMNS
from linkdrift.sources.tables import TableFolder


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages that each category's members link to."""
    tables = TableFolder(spark, data_dir)
    return sketches.estimate_category_reach(tables.links, tables.memberships)


def approx_outdatedness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the link time gaps per namespace."""
    tables = TableFolder(spark, data_dir)
    return sketches.estimate_gap_quantiles(resolve_links(tables.pages, tables.links))


def approx_hot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each snapshot's heavy hitters: all targets with at least 0.5% of its links, and none with under 0.4%."""
    return sketches.estimate_hot_targets(
        TableFolder(spark, data_dir).staged("pagelinks")
    )


def approx_link_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per snapshot, and use the sketches to estimate the growth of the unpruned link table."""
    version = add_link_summaries(
        create_empty_database(spark), TableFolder(spark, data_dir).staged("pagelinks")
    )
    return sketches.estimate_link_growth(version.table("link_summaries"))


def approx_similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with at least five links each and Jaccard similarity >= 0.7. Under 1% may be missed."""
    links = TableFolder(spark, data_dir).links
    targets = links.select(
        col("pl_from").alias("set"), concat_ws(":", *TARGET_NAME_COLUMNS).alias("item")
    )
    pairs = find_similar_sets(targets, Fraction(7, 10), min_size=5, recall=0.995)
    return pairs.select("set_a", "set_b", "jaccard").toDF(
        "page_a", "page_b", "similarity"
    )


ALL_SIMILAR_PAGES_SQL = select(
    """SELECT a.pl_from AS page_a, b.pl_from AS page_b, count(*) / (a.links + b.links - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.pl_namespace = b.pl_namespace AND a.pl_title = b.pl_title AND a.pl_from < b.pl_from
    GROUP BY 1, 2, a.links, b.links HAVING similarity >= 0.7""",
    "linked AS (SELECT DISTINCT * FROM wiki_pagelinks)",
    "sized AS (SELECT *, count(*) OVER (PARTITION BY pl_from) AS links FROM linked QUALIFY links >= 5)",
)


def touch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each page is touched by the latest snapshot, alongside the actual outcome."""
    tables = TableFolder(spark, data_dir)
    return forecast_touches(tables.staged("page"), tables.staged("pagelinks"))


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three categories for each page in a holdout fold, using a model trained on the link graph."""
    tables = TableFolder(spark, data_dir)
    holdout_pages, train_memberships = split_holdout(
        tables.pages, tables.links, tables.memberships
    )
    return suggest_categories(
        holdout_pages, link_edges(tables.pages, tables.links), train_memberships
    )


def category_age_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group categories into four clusters by how recently their members were touched."""
    tables = TableFolder(spark, data_dir)
    return cluster_profiles(age_profiles(tables.pages, tables.memberships))


def link_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five new link targets for each page, preferring fresh targets over outdated ones."""
    tables = TableFolder(spark, data_dir)
    pages, links = tables.pages, tables.links
    return suggest_links(
        pages, link_edges(pages, links), find_outdated_pages(pages, links)
    )
