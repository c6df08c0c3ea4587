"""Refreshes production when a complete snapshot is announced, rather than on a schedule.

Snapshot files arrive individually, so file arrival does not signal completeness. Instead, the producer
writes an announcement (a manifest of expected row counts), and this job streams those announcements.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.streaming import StreamingQuery

from linkdrift.errors import DumpError
from linkdrift.plans.policy import DEFAULT_POLICY, Policy
from linkdrift.plans.refresh import backfill
from linkdrift.schema import BIGINT, DATE, STAGING_TABLES, columns
from linkdrift.sources.files import UNLIMITED_FILE_AGE_OPTIONS, HadoopPath
from linkdrift.sources.tables import Snapshot
from linkdrift.sources.warehouse import Warehouse
from linkdrift.streaming.batches import create_checkpointed_writer

ANNOUNCEMENTS_SCHEMA = columns(dump_date=DATE, **dict.fromkeys(STAGING_TABLES, BIGINT))


def announce_snapshot(
    warehouse: Warehouse, dump_date: date, row_counts: Mapping[str, int]
) -> None:
    """Write an announcement with each staging table's expected row count (possibly 0) for `dump_date`."""
    csv_line = ",".join(
        map(str, [dump_date, *(row_counts[table] for table in STAGING_TABLES)])
    )
    HadoopPath(
        warehouse.spark,
        f"{_announcements_folder(warehouse)}/{dump_date}-{uuid4().hex}.csv",
    ).create_once(f"{csv_line}\n")


def refresh_on_arrival(
    warehouse: Warehouse,
    load_snapshot: Callable[[date], Snapshot],
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a version for each announced snapshot, oldest first, skipping those already applied.

    If a table has fewer rows than announced, the query fails without publishing any of that snapshot.
    Restart it once the rows have arrived to resume from that snapshot.
    """

    def load_validated_snapshot(
        expected_counts: Mapping[date, list[int]], dump_date: date
    ) -> Snapshot:
        snapshot = load_snapshot(dump_date)
        for table, expected in zip(STAGING_TABLES, expected_counts[dump_date]):
            if (actual := snapshot.tables[table].count()) < expected:
                raise DumpError(
                    f"the snapshot of {dump_date} has only {actual} of the {expected} announced rows of {table}"
                )
        return snapshot

    def apply_batch(announcements_df: DataFrame, _batch_id: int) -> None:
        counts_df = announcements_df.groupBy("dump_date").agg(
            array(*map(F.max, STAGING_TABLES))
        )
        expected_counts = dict(counts_df.collect())
        backfill(
            warehouse,
            expected_counts,
            partial(load_validated_snapshot, expected_counts),
            policy,
        )

    HadoopPath(warehouse.spark, _announcements_folder(warehouse)).make_folder()
    reader = warehouse.spark.readStream.schema(ANNOUNCEMENTS_SCHEMA).options(
        mode="FAILFAST", **UNLIMITED_FILE_AGE_OPTIONS
    )
    writer = create_checkpointed_writer(
        reader.csv(_announcements_folder(warehouse)),
        warehouse.production.root,
        "snapshots",
        interval,
    )
    return writer.foreachBatch(apply_batch).start()


def _announcements_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/announcements"
