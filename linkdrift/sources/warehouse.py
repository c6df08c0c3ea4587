"""The warehouse: a staging database overwritten by each import, and a production database that serves reads."""

from datetime import date

from pyspark.sql import SparkSession

from linkdrift.errors import NotPublishedError
from linkdrift.schema import PUBLISHED_TABLES, STAGING_TABLES
from linkdrift.sources.database import Database
from linkdrift.sources.tables import Snapshot


class Warehouse:
    """A folder in shared storage that holds all state persisted between job runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = Database(spark, f"{root}/staging")
        self.production = Database(spark, f"{root}/production")

    def set_up(self) -> None:
        """Create both databases and their tables if they do not exist. Existing data is preserved."""
        self.staging.create_missing(STAGING_TABLES)
        self.production.create_missing(PUBLISHED_TABLES)

    def staged_snapshot(self) -> Snapshot:
        """Return the snapshot staged by the last successful import."""
        version = self.staging.latest()
        if "dump_folder" not in version.notes:
            raise NotPublishedError(
                f"no dump has been imported into {self.staging.root}"
            )
        dump_date = (
            date.fromisoformat(version.notes["dump_date"])
            if "dump_date" in version.notes
            else None
        )
        return Snapshot(
            {name: version.table(name) for name in STAGING_TABLES},
            f"staging:{version.number}",
            dump_date,
        )

    def stream_root(self, job_name: str) -> str:
        return f"{self.root}/streams/{job_name}"

    def stream_database(self, job_name: str) -> Database:
        """Return a streaming job's database. It is separate from production so each database has a single writer."""
        return Database(self.spark, self.stream_root(job_name))
