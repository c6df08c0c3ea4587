"""Compute the gaps between the last-modified times of pages and their link targets.

An *edge* is a link whose source and target pages both exist. Its *gap* is the source's last-modified time minus
the target's, in whole seconds. A page's maximum gap is its `page_behind`; if positive, the page is *outdated*.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, when

from linkdrift.functions.times import seconds_between
from linkdrift.operators.ranking import top_n_per_group
from linkdrift.operators.skew import HotKeys, lookup_join
from linkdrift.schema import TARGET_JOIN_KEY
from linkdrift.sources.scratch import materialize_if_large


class GapDirection(StrEnum):
    """The direction in which a gap is measured."""

    SOURCE_MINUS_TARGET = "source_minus_target"
    TARGET_MINUS_SOURCE = "target_minus_source"


def as_targets(pages: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rename page columns to their link target equivalents, for joining to links."""
    return pages.select(
        *within,
        col("page_namespace").alias("pl_namespace"),
        col("page_title").alias("pl_title"),
        col("page_id").alias("target_id"),
        col("page_touched").alias("target_touched"),
    )


def with_targets(
    links: DataFrame, pages: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Inner join links to their target pages, adding `target_id` and `target_touched`."""
    return lookup_join(links, as_targets(pages, within), [*TARGET_JOIN_KEY, *within])


def resolve_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the edges with source and target ids and timestamps, `gap_seconds` and `source_namespace`."""
    sources = pages.select(
        col("page_id").alias("source_id"),
        col("page_namespace").alias("source_namespace"),
        col("page_touched").alias("source_touched"),
    )
    resolved = with_targets(links, pages).select(
        col("pl_from").alias("source_id"), "target_id", "target_touched"
    )
    edges = lookup_join(
        resolved, sources, ["source_id"], hot=HotKeys(links, ["pl_from"])
    )
    gap = seconds_between("target_touched", "source_touched").alias("gap_seconds")
    return edges.select(
        "source_id",
        "target_id",
        "source_touched",
        "target_touched",
        gap,
        "source_namespace",
    )


def compute_page_gaps(
    pages: DataFrame,
    links: DataFrame,
    direction: GapDirection = GapDirection.SOURCE_MINUS_TARGET,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `page_behind` to `pages`, null unless outdated. Each `within` group is treated as a separate wiki.

    The maximum gap is the gap to the oldest target (the newest, if reversed). Links are therefore aggregated to one
    timestamp per source before the join to source pages, so the full link table is shuffled only once.
    """
    is_forward = GapDirection(direction) is GapDirection.SOURCE_MINUS_TARGET
    target_time = F.min("target_touched") if is_forward else F.max("target_touched")
    by_source = with_targets(links, pages, within).groupBy(
        *within, col("pl_from").alias("page_id")
    )
    joined = pages.join(
        by_source.agg(target_time.alias("extreme")), ["page_id", *within], "left"
    )
    gap = (
        seconds_between("extreme", "page_touched")
        if is_forward
        else seconds_between("page_touched", "extreme")
    )
    return joined.withColumn("page_behind", when(gap > 0, gap)).drop("extreme")


def find_outdated_pages(
    pages: DataFrame,
    links: DataFrame,
    direction: GapDirection = GapDirection.SOURCE_MINUS_TARGET,
) -> DataFrame:
    """Return the `pageoutdatedness` rows: each outdated page's id and `page_behind`."""
    return (
        compute_page_gaps(pages, links, direction)
        .filter(col("page_behind") > 0)
        .select("page_id", "page_behind")
    )


def find_lagging_pages(edges: DataFrame) -> DataFrame:
    """Return pages that link to newer targets, with their maximum lag and the number of such targets."""
    lagging = edges.filter(col("gap_seconds") < 0).groupBy(
        col("source_id").alias("page_id")
    )
    return lagging.agg(
        (-F.min("gap_seconds")).alias("lag_seconds"), count("*").alias("newer_targets")
    )


def find_gap_causes(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each outdated page with its oldest target, which causes its gap. Ties are broken by lowest id."""
    per_source = edges.groupBy(col("source_id").alias("page_id")).agg(
        F.max("gap_seconds").alias("page_behind"),
        F.min(struct("target_touched", "target_id"))["target_id"].alias("cause_id"),
        count_if(col("gap_seconds") > 0).alias("older_targets"),
        count("*").alias("targets"),
    )
    cause_names = pages.select(
        col("page_id").alias("cause_id"),
        col("page_namespace").alias("cause_namespace"),
        col("page_title").alias("cause_title"),
    )
    joined = lookup_join(
        materialize_if_large(per_source.filter(col("page_behind") > 0)),
        cause_names,
        ["cause_id"],
    )
    return joined.select(
        "page_id", "page_behind", *cause_names.columns, "older_targets", "targets"
    )


def compute_target_update_impact(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute how much updating each target would reduce the outdatedness of the pages linking to it.

    Updating a source's oldest target lowers its gap to that of the second oldest, so only those two matter.
    """
    stale_edges = edges.filter(col("gap_seconds") > 0).select(
        "source_id", "target_id", "gap_seconds"
    )
    is_oldest = col("place") == 1
    per_source = (
        top_n_per_group(
            stale_edges, ["source_id"], [desc("gap_seconds"), "target_id"], 2
        )
        .groupBy("source_id")
        .agg(
            F.max(when(is_oldest, col("target_id"))).alias("page_id"),
            F.max("gap_seconds").alias("behind"),
            F.max(when(is_oldest, 0).otherwise(col("gap_seconds"))).alias("remaining"),
        )
    )
    impact = (
        per_source.filter(col("behind") > col("remaining"))
        .groupBy("page_id")
        .agg(
            count("*").alias("pages_helped"),
            count_if(col("remaining") == 0).alias("pages_cleared"),
            F.sum(col("behind") - col("remaining")).alias("seconds_saved"),
        )
    )
    return pages.select("page_id", "page_title").join(impact, "page_id")


def diff_outdatedness(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of `pageoutdatedness`."""
    joined = old.withColumnRenamed("page_behind", "old_behind").join(
        new.withColumnRenamed("page_behind", "new_behind"), "page_id", "full"
    )
    before = col("old_behind")
    after = col("new_behind")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "page_id", change_type.alias("change_type"), before, after
    )
