"""Category rankings and statistics based on size and member outdatedness."""

from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from linkdrift.operators.keys import check_integrity
from linkdrift.operators.ranking import running_total
from linkdrift.operators.skew import HotKeys, grid_join, lookup_join
from linkdrift.schema import PAGE_NAME_COLUMNS, RESULT_TABLES
from linkdrift.sources.scratch import materialize_if_large

# Number of categories in the published rankings.
RANKED_CATEGORIES = 10

RANKING_COLUMNS = RESULT_TABLES["categoryoutdated"].fieldNames()

_ID_RANGE = Decimal(2**64)


class TieStrategy(StrEnum):
    """How the rankings handle ties for the most outdated member of a category."""

    ONE = "one"
    """Keep the smallest page id."""
    ALL = "all"
    """Keep all tied pages; each counts toward the row limit."""
    ERROR = "error"
    """Fail, because the rankings are keyed by category."""


def most_outdated(page_id: str = "page_id", behind: str = "page_behind") -> Column:
    """Aggregate to a struct of `page_id` and `page_outdatedness` for the largest gap, breaking ties by smallest id.

    Unlike a ranking window, this partially aggregates large categories within each task before the shuffle.
    """
    return decode_outdatedness_key(F.min(encode_outdatedness_key(page_id, behind)))


def encode_outdatedness_key(page_id: str, behind: str) -> Column:
    """Pack gap and id into one number, lowest for the most outdated page. A struct would force a sort aggregate."""
    return col(page_id) - col(behind) * _ID_RANGE


def decode_outdatedness_key(key: Column) -> Column:
    page_id = pmod(key + _ID_RANGE / 2, lit(_ID_RANGE)) - _ID_RANGE / 2
    behind = call_function("div", page_id - key, lit(_ID_RANGE))
    return struct(
        page_id.cast("long").alias("page_id"), behind.alias("page_outdatedness")
    )


def join_member_outdatedness(
    memberships: DataFrame, outdatedness: DataFrame, how: str = "left"
) -> DataFrame:
    """Return each membership's `category`, `page_id` and `page_behind` (null if the page is not outdated)."""
    members = memberships.select(
        col("cl_to").alias("category"), col("cl_from").alias("page_id")
    )
    return lookup_join(
        members, outdatedness.select("page_id", "page_behind"), ["page_id"], how
    )


def count_category_members(memberships: DataFrame) -> DataFrame:
    """Count the `members` of each category, whether or not they are outdated."""
    return memberships.groupBy(col("cl_to").alias("category")).agg(
        count("*").alias("members")
    )


def rank_categories_by_size(memberships: DataFrame) -> DataFrame:
    """Return each category's size and rank by size. Equal sizes share a rank."""
    sizes = materialize_if_large(count_category_members(memberships))
    # The global window sorts only distinct sizes, and n memberships yield fewer than sqrt(2n) of them.
    num_larger = F.sum("count").over(Window.orderBy(desc("members"))) - col("count")
    ranks = (
        sizes.groupBy("members")
        .count()
        .select("members", (num_larger + 1).alias("size_rank"))
    )
    return lookup_join(sizes, ranks, ["members"]).select(
        "category", "members", "size_rank"
    )


def get_most_outdated_per_category(
    memberships: DataFrame, outdatedness: DataFrame
) -> DataFrame:
    """Return each category's size and most outdated member (null if none is outdated)."""
    grouped = join_member_outdatedness(memberships, outdatedness).groupBy("category")
    top_members = grouped.agg(
        count("*").alias("members"), most_outdated().alias("leader")
    )
    return top_members.select("category", "members", "leader.*")


def get_most_outdated_with_ties(
    memberships: DataFrame, outdatedness: DataFrame
) -> DataFrame:
    """Return all members tied for most outdated in their category, with the tie count in `winners`."""
    hot_keys = HotKeys(memberships, ["cl_to"])
    outdated = materialize_if_large(
        join_member_outdatedness(memberships, outdatedness, "inner")
    )
    max_gaps = (
        outdated.groupBy("category", "page_behind")
        .count()
        .groupBy("category")
        .agg(
            F.max("page_behind").alias("page_outdatedness"),
            max_by("count", "page_behind").alias("winners"),
        )
    )
    joined = lookup_join(outdated, max_gaps, ["category"], hot=hot_keys)
    return joined.filter(col("page_behind") == col("page_outdatedness")).drop(
        "page_behind"
    )


def with_page_names(
    df: DataFrame, pages: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the namespace and title of each row's `page_id`."""
    return lookup_join(
        df, pages.select("page_id", *PAGE_NAME_COLUMNS), ["page_id"], hot=hot_keys
    )


def rank_categories(
    memberships: DataFrame,
    outdatedness: DataFrame,
    pages: DataFrame,
    places: int = RANKED_CATEGORIES,
    ties: TieStrategy = TieStrategy.ONE,
) -> DataFrame:
    """Build `categoryoutdated`: the most outdated page in each of the largest categories that have one."""
    ties = TieStrategy(ties)
    if ties is TieStrategy.ONE:
        top_members = get_most_outdated_per_category(memberships, outdatedness).filter(
            col("page_id").isNotNull()
        )
    else:
        sizes = count_category_members(memberships)
        hot_keys = HotKeys(memberships, ["cl_to"])
        top_members = lookup_join(
            get_most_outdated_with_ties(memberships, outdatedness),
            sizes,
            ["category"],
            hot=hot_keys,
        )
    top_n = top_members.orderBy(desc("members"), "category", "page_id").limit(places)
    # Join page names last. The limit gives Spark a small size estimate, so it avoids shuffling the page table.
    rankings = pages.join(top_n, "page_id").select(RANKING_COLUMNS)
    if ties is TieStrategy.ERROR:
        rankings = materialize_if_large(rankings)
        check_integrity({"categoryoutdated": rankings})
    return rankings


def build_freshness_report(
    memberships: DataFrame, outdatedness: DataFrame
) -> DataFrame:
    """Compute each category's share of outdated members and its exact median, 90th percentile and maximum gap."""
    hot_keys = HotKeys(memberships, ["cl_to"])
    gap = col("page_behind")
    outdated_count = col("outdated")
    histogram = materialize_if_large(
        join_member_outdatedness(memberships, outdatedness)
        .groupBy("category", "page_behind")
        .count()
    )
    totals = histogram.groupBy("category").agg(
        F.sum("count").alias("members"),
        F.sum(when(gap.isNull(), 0).otherwise(col("count"))).alias("outdated"),
    )
    cumulative_histogram = running_total(
        histogram.filter(gap.isNotNull()), ["category"], [gap], col("count"), hot_keys
    )
    cumulative_count = col("running_total")
    gap_stats = (
        lookup_join(cumulative_histogram, totals, ["category"], hot=hot_keys)
        .groupBy("category")
        .agg(
            F.min(when(2 * cumulative_count >= outdated_count, gap)).alias(
                "median_behind"
            ),
            F.min(when(10 * cumulative_count >= 9 * outdated_count, gap)).alias(
                "p90_behind"
            ),
            F.max(gap).alias("max_behind"),
        )
    )
    return totals.withColumn("outdated_share", outdated_count / col("members")).join(
        gap_stats, "category", "left"
    )


def count_links_between_categories(
    edges: DataFrame, memberships: DataFrame, min_links: int = 5
) -> DataFrame:
    """Count total links and links to older pages for each category pair with at least `min_links` edges.

    Edges are pre-aggregated by source category and target page before the join on target categories fans
    them out, so a hub page contributes one row per linking category instead of one per link.
    """

    def get_endpoint_categories(endpoint: str) -> DataFrame:
        return memberships.select(
            col("cl_from").alias(f"{endpoint}_id"),
            col("cl_to").alias(f"{endpoint}_category"),
        )

    edges = materialize_if_large(edges.select("source_id", "target_id", "gap_seconds"))
    inlink_stats = materialize_if_large(
        grid_join(edges, get_endpoint_categories("source"), ["source_id"])
        .groupBy("source_category", "target_id")
        .agg(
            count("*").alias("links"),
            count_if(col("gap_seconds") > 0).alias("stale_links"),
            F.max("gap_seconds").alias("max_gap"),
        )
    )
    return (
        grid_join(inlink_stats, get_endpoint_categories("target"), ["target_id"])
        .groupBy("source_category", "target_category")
        .agg(
            *(F.sum(col_name).alias(col_name) for col_name in ("links", "stale_links")),
            F.max("max_gap").alias("max_gap"),
        )
        .filter(col("links") >= min_links)
    )
