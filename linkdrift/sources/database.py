"""Versioned Parquet tables with atomic multi-table commits.

A job writes new folders through a `Draft` and then commits a small JSON manifest that lists the folders
of every table. Readers only use committed manifests, so partial writes from a failed or killed job are
never visible. Files are immutable, and every earlier version stays readable.
"""

import hashlib
import json
from bisect import bisect_left
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from linkdrift.errors import ConcurrentCommitError, NotPublishedError
from linkdrift.frames import empty_frame, union_all
from linkdrift.schema import extended
from linkdrift.sources.files import HadoopPath, write_new_folder

# Compact append or upsert folders once this many accumulate, to keep reads fast.
MERGE_AT_FOLDERS = 16

_DATA_PREFIX = "data/"

# Manifest keys for a table's base, append and upsert folders.
_FOLDER_LIST_KEYS = ("folders", "additions", "changes")


class Database:
    """A folder holding numbered versions of a set of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, str(root)).absolute

    def version(self, number: int) -> "Version":
        """Load a committed version. Version 0 is the empty state before the first commit."""
        if number == 0:
            return Version(self, 0, {}, {})
        manifest = self.version_file(number)
        if not manifest.exists():
            raise NotPublishedError(f"{self.root} has no version {number}")
        return Version(self, number, **json.loads(manifest.read_text()))

    def latest(self) -> "Version":
        """Load the latest version.

        Version numbers are contiguous, so an exponential search avoids listing a stream's many commits.
        """

        def is_missing(number: int) -> bool:
            return not self.version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def begin(self) -> "Draft":
        """Start a draft based on the latest version."""
        base = self.latest()
        return Draft(self, base.number + 1, base.tables, base.notes)

    def restore(self, number: int) -> "Version":
        """Republish an earlier version as the latest, without copying data or losing version history."""
        target = self.version(number)
        latest = self.latest()
        if (target.tables, target.notes) == (latest.tables, latest.notes):
            return latest
        return Draft(self, latest.number + 1, target.tables, target.notes).commit()

    def create_missing(self, schemas: Mapping[str, StructType]) -> None:
        """Create and commit any missing tables as empty tables. Existing tables are unchanged."""
        draft = self.begin()
        if draft.create_missing(schemas):
            draft.commit()

    def start_from(self, source: "Version") -> None:
        """Shallow clone the tables of another database's version if this database has no commits yet."""
        if self.latest().number == 0 and source.tables:
            tables = {
                name: entry
                | {
                    key: [source.path(folder) for folder in entry[key]]
                    for key in _FOLDER_LIST_KEYS
                }
                for name, entry in source.tables.items()
            }
            Draft(self, 1, tables, {}).commit()

    def resume(self, job_id: str) -> "Draft | None":
        """Load the draft checkpointed for `job_id` on top of the latest version, if any."""
        number = self.latest().number + 1
        checkpoint = self.parked_file(number, job_id)
        return (
            Draft(self, number, **json.loads(checkpoint.read_text()))
            if checkpoint.exists()
            else None
        )

    def version_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/versions/{number:010d}.json")

    def parked_file(self, number: int, job_id: str) -> HadoopPath:
        digest = hashlib.sha256(job_id.encode()).hexdigest()
        return HadoopPath(self.spark, f"{self.root}/parked/{number:010d}-{digest}.json")


class Version:
    """A consistent snapshot of all tables, with job progress metadata in `notes`."""

    def __init__(
        self, database: Database, number: int, tables: dict[str, dict], notes: dict
    ):
        self.database = database
        self.spark = database.spark
        self.number = number
        self.tables = tables
        self.notes = notes

    def table(self, name: str) -> DataFrame:
        """Read a table's base and appended rows and apply any upserts (merge-on-read)."""
        schema = self.schema(name)
        entry = self.tables[name]
        rows = self._read(schema, entry["folders"] + entry["additions"])
        if not entry["changes"]:
            return rows
        change_schema = extended(schema, deleted=BooleanType())
        changes = union_all(
            self._read(change_schema, [folder]).withColumn(
                "serial", lit(sequence_number)
            )
            for sequence_number, folder in enumerate(entry["changes"])
        )
        latest = changes.groupBy(entry["key"]).agg(
            max_by(struct(*change_schema.names), "serial").alias("change")
        )
        upserts = latest.select("change.*").filter(~col("deleted")).drop("deleted")
        return upserts.unionByName(rows.join(changes, entry["key"], "left_anti"))

    def schema(self, name: str) -> StructType:
        if name not in self.tables:
            raise NotPublishedError(
                f"version {self.number} of {self.database.root} has no table {name}"
            )
        return StructType.fromJson(self.tables[name]["schema"])

    def appended(self, name: str) -> DataFrame:
        """Read the rows appended to a table since its last full overwrite."""
        return self._read(self.schema(name), self.tables[name]["additions"])

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders, excluding upserts."""
        entry = self.tables[name]
        return [self.path(folder) for folder in entry["folders"] + entry["additions"]]

    def path(self, folder: str) -> str:
        """Resolve a manifest folder to its full path. The database's own folders are relative so it can be moved."""
        return (
            f"{self.database.root}/{folder}"
            if folder.startswith(_DATA_PREFIX)
            else folder
        )

    def _read(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.path, folders))


class Draft(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers."""

    def create_missing(self, schemas: Mapping[str, StructType]) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        missing_tables = [name for name in schemas if name not in self.tables]
        for name in missing_tables:
            self._point(name, schemas[name], [])
        return missing_tables

    def adopt(self, name: str, schema: StructType, paths: list[str]) -> None:
        """Register existing Parquet files as the table, without copying them."""
        self._point(
            name, schema, [HadoopPath(self.spark, path).absolute for path in paths]
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._point(name, rows.schema, [self._write(name, rows)])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to the table and return them as read back from storage."""
        schema = self.schema(name)
        entry = self.tables[name]
        folder = self._write(name, rows.select(schema.names))
        additions = entry["additions"]
        additions.append(folder)
        # Tiered compaction: only merge folders that contain the same number of appends,
        # which keeps write amplification low even for long-running streams.
        tier_count = entry["appends"] = entry.get("appends", 0) + 1
        while tier_count % MERGE_AT_FOLDERS == 0:
            additions[-MERGE_AT_FOLDERS:] = [
                self._write(name, self._read(schema, additions[-MERGE_AT_FOLDERS:]))
            ]
            tier_count //= MERGE_AT_FOLDERS
        return self._read(schema, [folder])

    def upsert(
        self,
        name: str,
        changes: DataFrame,
        key_columns: list[str],
        deleted: Column | None = None,
    ) -> None:
        """Upsert rows by `key_columns` and delete those that match the `deleted` condition.

        Only the changes are written, so the cost scales with their size rather than the table's.
        """
        is_deleted = lit(False) if deleted is None else deleted
        folder = self._write(
            name, changes.select(*self.schema(name).names, is_deleted.alias("deleted"))
        )
        entry = self.tables[name]
        entry.update(key=key_columns, changes=[*entry["changes"], folder])
        if len(entry["changes"]) >= MERGE_AT_FOLDERS:
            self.replace(name, self.table(name))

    def route(
        self,
        name: str,
        rows: DataFrame,
        target_table: Column,
        schemas: Mapping[str, StructType],
    ) -> None:
        """Overwrite the tables in `schemas` in one pass, partitioning the rows by `target_table`.

        The rows are written once. Table `name` exposes all partitions, with all columns.
        """
        folder = self._write(name, rows.withColumn("route", target_table), "route")
        partitions = HadoopPath(self.spark, self.path(folder)).names()
        for table, schema in schemas.items():
            self._point(
                table,
                schema,
                [f"{folder}/{part}" for part in partitions if part == f"route={table}"],
            )
        self._point(name, rows.schema, [f"{folder}/{part}" for part in partitions])

    def park(self, job_id: str) -> None:
        """Checkpoint the draft without publishing it, so that a restart with the same `job_id` can resume it."""
        self.database.parked_file(self.number, job_id).create_once(self._as_json())

    def commit(self) -> Version:
        """Publish all changes atomically. Fail if another job has committed since this draft began."""
        if not self.database.version_file(self.number).create_once(self._as_json()):
            raise ConcurrentCommitError(
                f"another job has published version {self.number} of {self.database.root}"
            )
        return Version(self.database, self.number, self.tables, self.notes)

    def _as_json(self) -> str:
        return json.dumps({"tables": self.tables, "notes": self.notes})

    def _point(self, name: str, schema: StructType, folders: list[str]) -> None:
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "additions": [],
            "changes": [],
        }

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = f"{_DATA_PREFIX}{name}/{self.number:010d}-{uuid4().hex}"
        write_new_folder(rows, self.path(folder), *partition_by)
        return folder
