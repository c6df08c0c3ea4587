"""Tracks the latest name and timestamp of each page ID from staged rows that may arrive late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from linkdrift.functions.times import seconds_between
from linkdrift.operators.pages import PAGE_COLUMNS, parse_staged_pages
from linkdrift.schema import (
    BASE_TABLES,
    BINARY,
    DATE,
    PAGE_NAME_COLUMNS,
    STRING,
    extended,
)
from linkdrift.sources.database import Database, Draft
from linkdrift.streaming.batches import create_checkpointed_writer, commit_batches

PAGE_STATE_SCHEMA = extended(BASE_TABLES["page"], dump_date=DATE, first_seen=DATE)
QUARANTINED_PAGES_SCHEMA = extended(
    BASE_TABLES["page"], dump_date=DATE, stamp=BINARY, reason=STRING
)


def track_pages(
    staged_df: DataFrame, database: Database, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each page's latest row, by `dump_date` then `page_touched`, into `page_state` and quarantine invalid rows.

    No watermark is used because a late row can still move `first_seen` earlier.
    """

    def upsert_page_state(draft: Draft, updates_df: DataFrame) -> None:
        draft.upsert("page_state", updates_df, ["page_id"])

    database.create_missing({"page_state": PAGE_STATE_SCHEMA})
    parsed_df = parse_staged_pages(staged_df.select(*PAGE_COLUMNS, "dump_date"))
    states_df = _get_latest_states(parsed_df.filter(col("reason").isNull()))
    state_query = commit_batches(
        states_df, database, "page_state", upsert_page_state, interval, mode="update"
    )
    quarantine_writer = create_checkpointed_writer(
        parsed_df.filter(col("reason").isNotNull()),
        database.root,
        "skipped_pages",
        interval,
    )
    return [
        state_query,
        quarantine_writer.format("parquet").start(f"{database.root}/skipped_pages"),
    ]


def read_quarantined_pages(database: Database) -> DataFrame:
    """Read the rows quarantined by `track_pages`, including the rejection `reason`."""
    return database.spark.read.schema(QUARANTINED_PAGES_SCHEMA).parquet(
        f"{database.root}/skipped_pages"
    )


def _get_latest_states(pages_df: DataFrame) -> DataFrame:
    dump_date = col("dump_date")
    age_seconds = seconds_between("page_touched", dump_date.cast("timestamp_ntz"))
    sort_key = struct(
        (-unix_date(dump_date)).alias("recency"),
        age_seconds.alias("age"),
        *PAGE_NAME_COLUMNS,
        "page_touched",
        dump_date,
    )
    states_df = pages_df.groupBy("page_id").agg(
        F.min(sort_key).alias("best"), F.min(dump_date).alias("first_seen")
    )
    return states_df.select("page_id", "best.*", "first_seen").select(
        PAGE_STATE_SCHEMA.names
    )
