"""Approximate aggregations using mergeable sketches, which shuffle small summaries instead of all links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    split,
    xxhash64,
)

from linkdrift.operators.skew import lookup_join
from linkdrift.schema import PAGELINKS, TARGET_NAME_COLUMNS

# HyperLogLog with 2^k registers has a standard error of 1.04 / sqrt(2^k): 1.1% and 0.4% here.
REACH_PRECISION = 13
GROWTH_PRECISION = 16

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a target's count is below 0.03% of its snapshot's row count.
MAX_TRACKED_TARGETS = 10_000


def estimate_category_reach(links: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the exact count of `links` and approximate count of distinct `targets` for each category's members.

    Links are pre-aggregated into one sketch per source, so the join handles one row per membership without fan-out.
    """
    per_source = links.groupBy(col("pl_from").alias("cl_from")).agg(
        count("*").alias("links"),
        hll_sketch_agg(xxhash64(*TARGET_NAME_COLUMNS), REACH_PRECISION).alias("sketch"),
    )
    return (
        lookup_join(memberships, per_source, ["cl_from"], "left")
        .groupBy(col("cl_to").alias("category"))
        .agg(
            coalesce(F.sum("links"), lit(0)).alias("links"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("targets"),
        )
    )


def estimate_gap_quantiles(
    edges: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of the positive gaps for each source namespace."""
    quantiles = percentile_approx(
        "gap_seconds",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    summary = (
        edges.filter(col("gap_seconds") > 0)
        .groupBy(col("source_namespace").alias("page_namespace"))
        .agg(count("*").alias("edges"), quantiles.alias("gaps"))
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "gaps")).alias(
        "pct", "gap_seconds"
    )
    return summary.select("page_namespace", "edges", exploded).select(
        "page_namespace", "pct", "edges", "gap_seconds"
    )


def estimate_hot_targets(staged: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find heavy hitters in one pass: targets estimated to receive at least `min_share` of a snapshot's links."""
    top_k = int(1 / min_share) + 1
    summary = (
        staged.dropna(subset=TARGET_NAME_COLUMNS)
        .select("dump_date", concat_ws(":", *TARGET_NAME_COLUMNS).alias("target"))
        .groupBy("dump_date")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(target, {top_k}, {MAX_TRACKED_TARGETS})").alias("top"),
        )
    )
    name_parts = split("item", ":", 2)
    return (
        summary.select("dump_date", "rows", inline("top"))
        .filter(col("count") >= min_share * col("rows"))
        .select(
            "dump_date",
            name_parts[0].cast("int").alias("pl_namespace"),
            name_parts[1].alias("pl_title"),
            col("count").alias("links"),
        )
    )


def summarize_links(staged: DataFrame) -> DataFrame:
    """Return one row per snapshot with its `row_count` and a HyperLogLog `sketch` of its distinct links."""
    sketch = hll_sketch_agg(xxhash64(*PAGELINKS.key), GROWTH_PRECISION)
    non_null_links = staged.dropna(subset=PAGELINKS.key)
    return non_null_links.groupBy("dump_date").agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_link_growth(summaries: DataFrame) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct link counts using only the output of `summarize_links`."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("dump_date"))
    return summaries.select(
        "dump_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("links"),
        hll_sketch_estimate(cumulative_sketch).alias("links_to_date"),
    )
