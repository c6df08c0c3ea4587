"""Find red links (links to nonexistent pages) and links that a page move would break."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from linkdrift.functions.text import fold_title
from linkdrift.operators.outdatedness import as_targets
from linkdrift.operators.skew import lookup_join
from linkdrift.schema import PAGE_NAME_COLUMNS, TARGET_JOIN_KEY, TARGET_NAME_COLUMNS
from linkdrift.sources.scratch import materialize_if_large


def find_wanted_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return link targets missing from `pages`, with the number of `links` to each."""
    return (
        links.groupBy(TARGET_JOIN_KEY)
        .agg(count("*").alias("links"))
        .join(as_targets(pages), TARGET_JOIN_KEY, "left_anti")
    )


def find_links_to_missing_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return every red link, with the total number of links to its target as `wanted_by`."""
    red_links = lookup_join(
        links, materialize_if_large(find_wanted_pages(pages, links)), TARGET_JOIN_KEY
    )
    return red_links.select(*links.columns, col("links").alias("wanted_by"))


def suggest_repairs(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Match each missing page to an existing page whose name differs only in ASCII case or spacing."""
    candidates = pages.groupBy(
        col("page_namespace").alias("pl_namespace"),
        fold_title(col("page_title")).alias("folded"),
    ).agg(
        count("*").alias("candidates"),
        F.min(struct("page_id", "page_title")).alias("first"),
    )
    missing_pages = find_wanted_pages(pages, links).withColumn(
        "folded", fold_title(col("pl_title"))
    )
    matched = lookup_join(
        materialize_if_large(missing_pages), candidates, ["folded", "pl_namespace"]
    )
    return matched.select(*TARGET_NAME_COLUMNS, "links", "candidates", "first.*")


def find_links_to_moved_pages(
    pages_before: DataFrame, pages_after: DataFrame, links: DataFrame
) -> DataFrame:
    """Return links to renamed pages, with the new name and the id of any page that now has the old name.

    Links reference targets by name, so they do not follow a move. If `successor_id` is null, the link becomes a red link.
    """
    new_name_columns = ["new_namespace", "new_title"]
    renamed = pages_after.select("page_id", *PAGE_NAME_COLUMNS).toDF(
        "target_id", *new_name_columns
    )
    successors = as_targets(pages_after).select(
        *TARGET_JOIN_KEY, col("target_id").alias("successor_id")
    )
    moves = (
        as_targets(pages_before)
        .join(renamed, "target_id")
        .filter(
            (col("pl_namespace") != col("new_namespace"))
            | (col("pl_title") != col("new_title"))
        )
        .join(successors, TARGET_JOIN_KEY, "left")
    )
    affected = lookup_join(links, materialize_if_large(moves), TARGET_JOIN_KEY)
    return affected.select(
        *links.columns,
        col("target_id").alias("moved_id"),
        *new_name_columns,
        "successor_id"
    )
