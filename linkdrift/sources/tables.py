"""Read a folder of Parquet inputs: production tables, staged snapshots, archived dump lines and request logs."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkdrift import schema
from linkdrift.frames import estimate_input_bytes, union_all
from linkdrift.session import run_concurrently
from linkdrift.sources.database import Database, Version
from linkdrift.sources.files import HadoopPath, stream_parquet

INPUT_TABLES = {
    **{
        f"wiki_{name}": table_schema
        for name, table_schema in schema.BASE_TABLES.items()
    },
    **{
        f"stg_{name}": schema.extended(table_schema, dump_date=schema.DATE)
        for name, table_schema in schema.STAGING_TABLES.items()
    },
    "dump_lines": schema.DUMP_LINES_SCHEMA,
    "lookup_requests": schema.LOOKUP_REQUESTS_SCHEMA,
    "sql_requests": schema.SQL_REQUESTS_SCHEMA,
}

FILE_SPLIT_BYTES = 128 * 1024 * 1024
STREAM_BYTES_PER_CORE = 2 * FILE_SPLIT_BYTES


@dataclass(frozen=True)
class Snapshot:
    """A full snapshot of the wiki on one date, as staging DataFrames keyed by table name.

    Snapshots with the same `identity` contain the same rows, which lets an interrupted load resume.
    If `day` is not set, the load date is used.
    """

    tables: dict[str, DataFrame]
    identity: str | None = None
    day: date | None = None


def get_snapshot_dates(staged: DataFrame) -> list[date]:
    """Return a staging table's distinct dump dates, oldest first. At most one row per calendar day is collected."""
    return sorted(
        row.dump_date for row in staged.select("dump_date").distinct().collect()
    )


class TableFolder:
    """Reads `<folder>/<table>.parquet`, a file or a folder of files, with the table's declared schema.

    If the folder is a warehouse, production tables come from its latest version, so that reports
    can run on the data published by a refresh.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream the table's files in micro-batches sized to the cluster."""
        batch_bytes = STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return stream_parquet(
            self.spark,
            self.path(name),
            INPUT_TABLES[name],
            maxBytesPerTrigger=batch_bytes,
        )

    @cached_property
    def production(self) -> Version:
        """The three base tables, pinned on first access and unaffected by later commits."""
        draft = Database(self.spark, f"{self.folder}/production").begin()
        for name in draft.create_missing(schema.BASE_TABLES):
            draft.adopt(name, schema.BASE_TABLES[name], [self.path(f"wiki_{name}")])
        return draft

    @property
    def production_paths(self) -> dict[str, list[str]]:
        return {name: self.production.paths(name) for name in schema.BASE_TABLES}

    @property
    def pages(self) -> DataFrame:
        return self.production.table("page")

    @property
    def links(self) -> DataFrame:
        return self.production.table("pagelinks")

    @property
    def memberships(self) -> DataFrame:
        return self.production.table("categorylinks")

    @property
    def dump_lines(self) -> DataFrame:
        """Archived dump lines, repartitioned for parsing if there are fewer file splits than cores."""
        lines = self.read("dump_lines")
        cores = self.spark.sparkContext.defaultParallelism
        return (
            lines.repartition(cores, "line_id")
            if estimate_input_bytes(lines) < cores * FILE_SPLIT_BYTES
            else lines
        )

    def staged(self, table: str) -> DataFrame:
        """Read all staged snapshots of `page`, `pagelinks` or `categorylinks`."""
        return self.read(f"stg_{table}")

    def newest(self, table: str) -> DataFrame:
        """Read the staged rows of `table` for its latest dump date."""
        return self._staged_on(table, self._newest_date(table))

    def snapshot(self, dump_date: date | None) -> Snapshot:
        """Return a snapshot of all three staging tables for `dump_date`."""
        return self._snapshot(dict.fromkeys(schema.STAGING_TABLES, dump_date))

    def snapshot_sizes(self) -> dict[date, dict[str, int]]:
        """Return the row count of each staging table for every dump date that has pages."""
        dfs = [
            self.staged(table).select("dump_date", lit(table).alias("table"))
            for table in schema.STAGING_TABLES
        ]
        counts = {
            row[:2]: row[2]
            for row in union_all(dfs).groupBy("dump_date", "table").count().collect()
        }
        dates = sorted(day for day, table in counts if table == "page")
        return {
            day: {table: counts.get((day, table), 0) for table in schema.STAGING_TABLES}
            for day in dates
        }

    def newest_snapshot(self) -> Snapshot:
        """Return a snapshot that uses each staging table's own latest dump date."""
        dates = run_concurrently(
            self.spark,
            [partial(self._newest_date, table) for table in schema.STAGING_TABLES],
        )
        return self._snapshot(dict(zip(schema.STAGING_TABLES, dates)))

    def _snapshot(self, dates: dict[str, date | None]) -> Snapshot:
        # Include table sizes in the identity, because late-arriving rows can change a snapshot.
        paths = {
            table: HadoopPath(self.spark, self.path(f"stg_{table}")) for table in dates
        }
        identity = ";".join(
            f"{paths[table].absolute}:{paths[table].size()}:{day}"
            for table, day in dates.items()
        )
        return Snapshot(
            {table: self._staged_on(table, day) for table, day in dates.items()},
            identity,
            dates["page"],
        )

    def _newest_date(self, table: str) -> date | None:
        return self.staged(table).agg(F.max("dump_date")).first()[0]

    def _staged_on(self, table: str, dump_date: date | None) -> DataFrame:
        return (
            self.staged(table)
            .filter(col("dump_date") == lit(dump_date))
            .drop("dump_date")
        )
