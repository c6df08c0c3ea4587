"""Resolves redirects to their final target page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from linkdrift.functions.times import seconds_between
from linkdrift.operators.outdatedness import as_targets
from linkdrift.operators.pages import clean_pages
from linkdrift.operators.ranking import first_per_group
from linkdrift.operators.skew import lookup_join
from linkdrift.schema import TARGET_JOIN_KEY, TARGET_NAME_COLUMNS
from linkdrift.sources.scratch import Saved, materialize, materialize_if_large


def mark_redirects(staged_pages: DataFrame) -> DataFrame:
    """Return a snapshot's cleaned pages, with `forwards` true if any staged row flags the page as a redirect."""
    flagged = staged_pages.filter(col("page_is_redirect") == 1).select(
        "page_id", lit(True).alias("forwards")
    )
    return materialize(
        clean_pages(staged_pages).join(flagged.distinct(), "page_id", "left")
    )


def resolve_first_hop(pages: DataFrame, staged_links: DataFrame) -> DataFrame:
    """Follow each redirect in `pages` (from `mark_redirects`) one hop, using its first link in target name order.

    `status` is "resolved" if `reached` is a regular page, "open" if it is a redirect, and "broken" if it is missing.
    """
    redirects = pages.filter(col("forwards")).select("page_id")
    links = staged_links.select(
        col("pl_from").alias("page_id"), *TARGET_NAME_COLUMNS
    ).dropna()
    redirect_links = materialize_if_large(
        first_per_group(links, ["page_id"], TARGET_NAME_COLUMNS).join(
            redirects, "page_id", "left_semi"
        )
    )
    targets = pages.select(
        col("page_namespace").alias("pl_namespace"),
        col("page_title").alias("pl_title"),
        col("page_id").alias("reached"),
        when(col("forwards"), "open").otherwise("resolved").alias("status"),
    )
    first_hops = redirects.join(
        lookup_join(redirect_links, targets, TARGET_JOIN_KEY), "page_id", "left"
    )
    status = coalesce("status", lit("broken"))
    return first_hops.select(
        "page_id",
        status.alias("status"),
        "reached",
        lit(1).cast("bigint").alias("hops"),
    )


def resolve_redirect_chains(first_hops: DataFrame) -> DataFrame:
    """Follow the chains from `resolve_first_hop`, classifying each redirect as resolved, broken or a loop.

    Uses pointer jumping: each open redirect advances to its target's current target, doubling its hop count.
    If no chain terminates in an iteration, none ever will, so the remaining open redirects are loops.
    """
    is_open = col("status") == "open"
    state = Saved(first_hops, open=count_if(is_open))
    previous_open_count = None
    while state.metrics["open"] not in (0, previous_open_count):
        previous_open_count = state.metrics["open"]
        pending = (
            state.rows.filter(is_open)
            .select("page_id", "reached", "hops")
            .toDF("page_id", "via", "done")
        )
        joined = lookup_join(
            pending, state.rows.withColumnRenamed("page_id", "via"), ["via"]
        )
        updated = joined.select(
            "page_id", "status", "reached", (col("done") + col("hops")).alias("hops")
        )
        state = state.replace(
            updated.unionByName(state.rows.filter(~is_open)), open=count_if(is_open)
        )
    is_resolved = col("status") == "resolved"
    return state.rows.select(
        "page_id",
        when(is_open, "loop").otherwise(col("status")).alias("status"),
        when(is_resolved, col("reached")).alias("final_id"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
    )


def compute_redirect_impact(
    pages: DataFrame, links: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return the pages whose outdatedness gap changes when links to redirects are resolved to their final page.

    Redirects are rarely touched, so they make the pages linking to them look outdated regardless of the
    final page's age. `redirects` is the output of `resolve_redirect_chains`; broken and looping redirects
    are treated as missing pages. Each gap is 0 if the page is not outdated by that measure.
    """
    timestamps = pages.select(
        col("page_id").alias("final_id"), col("page_touched").alias("final_touched")
    )
    final_targets = lookup_join(
        redirects, timestamps, ["final_id"], "left"
    ).withColumnRenamed("page_id", "target_id")
    followed_touched = when(col("status").isNull(), col("target_touched")).otherwise(
        col("final_touched")
    )
    targets = (
        as_targets(pages)
        .join(final_targets, "target_id", "left")
        .withColumn("followed_touched", followed_touched)
    )
    time_col_by_gap = {
        "page_behind": "target_touched",
        "followed_behind": "followed_touched",
    }
    oldest = (
        lookup_join(links, targets, TARGET_JOIN_KEY)
        .groupBy(col("pl_from").alias("page_id"))
        .agg(
            *(F.min(time_col).alias(time_col) for time_col in time_col_by_gap.values())
        )
    )
    gaps = (
        greatest(seconds_between(time_col, "page_touched"), lit(0)).alias(gap_col)
        for gap_col, time_col in time_col_by_gap.items()
    )
    page_gaps = pages.join(oldest, "page_id").select("page_id", *gaps)
    return page_gaps.filter(col("page_behind") != col("followed_behind"))
