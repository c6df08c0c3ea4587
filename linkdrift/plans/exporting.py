"""Export the five published tables as gzipped SQL dumps for loading into another database."""

from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from linkdrift.errors import NotPublishedError
from linkdrift.schema import PUBLISHED_TABLES, UNIQUE_KEYS
from linkdrift.session import run_concurrently
from linkdrift.sources.database import Database
from linkdrift.sources.dump_writer import write_table_dump
from linkdrift.sources.warehouse import Warehouse


def export_dump(
    warehouse: Warehouse, export_dir: str, version_number: int | None = None
) -> str:
    """Export the given version (the latest by default) and return a path with one subdirectory per table.

    Files are written to a new directory under `export_dir`. It becomes visible to `get_latest_export_path` only
    after all five tables are written, so a loader never sees a partial export. No files are deleted.
    """
    version = (
        warehouse.production.latest()
        if version_number is None
        else warehouse.production.version(version_number)
    )
    tables = {name: version.table(name) for name in PUBLISHED_TABLES}
    transaction = Database(warehouse.spark, export_dir).begin()
    transaction.notes = {
        "folder": f"data/{transaction.number:010d}-{uuid4().hex}",
        "production_version": version.number,
    }
    path = transaction.path(transaction.notes["folder"])
    writes = (
        partial(
            write_table_dump,
            df,
            name,
            f"{path}/{name}",
            PUBLISHED_TABLES[name].names,
            UNIQUE_KEYS[name],
        )
        for name, df in tables.items()
    )
    run_concurrently(warehouse.spark, writes)
    transaction.commit()
    return path


def get_latest_export_path(spark: SparkSession, export_dir: str) -> str:
    """Return the path of the latest complete export under `export_dir`."""
    latest_export = Database(spark, export_dir).latest()
    if not latest_export.number:
        raise NotPublishedError(f"nothing has been exported to {export_dir}")
    return latest_export.path(latest_export.notes["folder"])
