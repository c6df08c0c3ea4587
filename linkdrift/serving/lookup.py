"""Look up a category's most outdated page in the published rankings. Category matching is byte-exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from linkdrift.errors import CategoryNotFoundError
from linkdrift.functions.rendering import stringify
from linkdrift.operators.categories import get_most_outdated_per_category
from linkdrift.operators.skew import lookup_join
from linkdrift.sources.database import Version


def find_category(rankings: DataFrame, category: str) -> DataFrame:
    """Return the category's ranking row, if any, as strings. `category` is a literal and is never parsed as SQL."""
    return stringify(rankings.filter(col("category") == lit(category)).limit(1))


def outdated_page(version: Version, category: str) -> dict[str, str]:
    """Return the category's most outdated page in a published version, or raise `CategoryNotFoundError`."""
    row = find_category(version.table("categoryoutdated"), category).first()
    if row is None:
        raise CategoryNotFoundError(f"category {category!r} is not in the rankings")
    return row.asDict()


def answer_lookups(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Enrich each request with a `status` (invalid, found or not_found) and, if found, the ranked page."""
    status = (
        when(col("category").isNull(), "invalid")
        .when(col("page_id").isNull(), "not_found")
        .otherwise("found")
    )
    ranking_columns = [name for name in rankings.columns if name != "category"]
    joined = lookup_join(requests, rankings, ["category"], "left")
    return joined.select(*requests.columns, status.alias("status"), *ranking_columns)


def explain_misses(
    requests: DataFrame,
    rankings: DataFrame,
    memberships: DataFrame,
    outdatedness: DataFrame,
) -> DataFrame:
    """Return the reason, request count and latest request time for each requested category not in the rankings."""
    request_stats = (
        requests.select("request_id", "requested_at", "category")
        .filter(col("category").isNotNull())
        .distinct()
        .groupBy("category")
        .agg(
            count("*").alias("requests"), F.max("requested_at").alias("last_requested")
        )
    )
    reason = (
        when(col("members").isNull(), "unknown")
        .when(col("page_id").isNull(), "no_outdated_member")
        .otherwise("outside_top_ten")
    )
    return (
        request_stats.join(rankings, "category", "left_anti")
        .join(
            get_most_outdated_per_category(memberships, outdatedness),
            "category",
            "left",
        )
        .select("category", reason.alias("reason"), "requests", "last_requested")
    )
