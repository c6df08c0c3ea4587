"""Streaming jobs that answer and count category lookups, processing each request exactly once.

A watermark would drop late requests, which must be counted, so batches are deduplicated against a table
of processed requests instead. A redelivered request keeps its original timestamp, so each batch is only
compared with stored requests in its own time range, and Parquet row groups outside that range are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, window
from pyspark.sql.streaming import StreamingQuery

from linkdrift.operators.keys import anti_join
from linkdrift.operators.ranking import top_n_per_group
from linkdrift.schema import (
    BIGINT,
    INT,
    LOOKUP_REQUESTS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    columns,
    extended,
)
from linkdrift.serving.lookup import answer_lookups
from linkdrift.sources.database import Database, Draft, Version
from linkdrift.streaming.batches import upsert_aggregates, commit_batches

ANSWER_TABLES = {
    "lookup_answers": extended(
        LOOKUP_REQUESTS_SCHEMA,
        status=STRING,
        page_id=BIGINT,
        page_namespace=INT,
        page_title=STRING,
        page_outdatedness=BIGINT,
    ),
    "lookup_hourly": columns(
        hour_start=TIMESTAMP_NTZ,
        requests=BIGINT,
        found=BIGINT,
        invalid=BIGINT,
        late=BIGINT,
    ),
}

DEMAND_TABLES = {
    "counted_lookups": LOOKUP_REQUESTS_SCHEMA,
    "category_demand": columns(
        window_start=TIMESTAMP_NTZ, category=STRING, requests=BIGINT
    ),
}


def answer_lookup_stream(
    requests: DataFrame,
    published_db: Database,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Write one answer per request to `lookup_answers` and maintain hourly totals in `lookup_hourly`.

    Each batch is answered from the latest rankings in `published_db`.
    """

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_requests_df = _deduplicate_requests(batch_df, draft.table("lookup_answers"))
        answers_df = draft.append(
            "lookup_answers",
            answer_lookups(
                new_requests_df, published_db.latest().table("categoryoutdated")
            ),
        )
        count_exprs = {
            "requests": count("*"),
            "found": count_if(col("status") == "found"),
            "invalid": count_if(col("status") == "invalid"),
            "late": count_if(_is_late()),
        }
        grouped_by_hour = answers_df.groupBy(
            window("requested_at", "1 hour")["start"].alias("hour_start")
        )
        counts_df = grouped_by_hour.agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        upsert_aggregates(
            draft,
            "lookup_hourly",
            counts_df,
            ["hour_start"],
            **{name: F.sum(name) for name in count_exprs}
        )

    database.create_missing(ANSWER_TABLES)
    return commit_batches(requests, database, "lookup_answers", apply_batch, interval)


def track_category_demand(
    requests: DataFrame,
    database: Database,
    span: str = "24 hours",
    slide: str = "6 hours",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain request counts per category and sliding window in `category_demand`, excluding requests logged late."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_requests_df = draft.append(
            "counted_lookups",
            _deduplicate_requests(batch_df, draft.table("counted_lookups")),
        )
        grouped_requests = new_requests_df.groupBy(
            window("requested_at", span, slide)["start"].alias("window_start"),
            "category",
        )
        counts_df = grouped_requests.agg(count("*").alias("requests"))
        upsert_aggregates(
            draft,
            "category_demand",
            counts_df,
            ["window_start", "category"],
            requests=F.sum("requests"),
        )

    database.create_missing(DEMAND_TABLES)
    on_time_df = requests.filter(col("category").isNotNull() & ~_is_late())
    return commit_batches(
        on_time_df, database, "category_demand", apply_batch, interval
    )


def get_trending_categories(version: Version, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most requested categories for each window in `category_demand`."""
    top_df = top_n_per_group(
        version.table("category_demand"),
        ["window_start"],
        [desc("requests"), "category"],
        top_n,
    )
    return top_df.select("window_start", "place", "category", "requests")


def _is_late() -> Column:
    return col("logged_at") > col("requested_at") + F.expr("INTERVAL 1 HOUR")


def _deduplicate_requests(batch_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    requested_at = col("requested_at")
    time_range = batch_df.agg(
        F.min(requested_at).cast("string"), F.max(requested_at).cast("string")
    ).first()
    in_range_df = processed_df.filter(
        requested_at.between(*(lit(bound).cast(TIMESTAMP_NTZ) for bound in time_range))
    )
    return anti_join(batch_df.distinct(), in_range_df, ["request_id"])
