"""Helpers that create warehouses in shared scratch storage, seeded from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from linkdrift.plans.publishing import (
    register_base_tables,
    rebuild_outdatedness,
    rebuild_results,
)
from linkdrift.sources.database import Database, Draft, Version
from linkdrift.sources.dump_files import write_dump_files
from linkdrift.sources.scratch import new_scratch_folder
from linkdrift.sources.tables import TableFolder
from linkdrift.sources.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_folder(spark, "warehouse"))


def create_empty_database(spark: SparkSession) -> Database:
    return Database(spark, new_scratch_folder(spark, "database"))


def create_production_draft(
    tables: TableFolder, warehouse: Warehouse | None = None, copy: bool = False
) -> Draft:
    """Create an uncommitted initial version that uses the folder's production tables as its base tables."""
    return register_base_tables(
        warehouse or create_empty_warehouse(tables.spark), tables.production_paths, copy
    )


def create_version_with_outdatedness(tables: TableFolder) -> Version:
    """Commit a version containing the folder's production tables and `pageoutdatedness`."""
    draft = create_production_draft(tables)
    rebuild_outdatedness(draft)
    return draft.commit()


def create_loaded_warehouse(tables: TableFolder) -> Warehouse:
    """Create a warehouse with the folder's production tables but no result tables."""
    warehouse = create_empty_warehouse(tables.spark)
    create_production_draft(tables, warehouse).commit()
    return warehouse


def create_published_warehouse(tables: TableFolder, copy: bool = False) -> Warehouse:
    """Create a warehouse with the folder's production tables (copied if `copy` is set) and both result tables."""
    warehouse = create_empty_warehouse(tables.spark)
    draft = create_production_draft(tables, warehouse, copy)
    rebuild_results(draft)
    draft.commit()
    return warehouse


def restore_dump(tables: TableFolder) -> str:
    """Write the archived dump lines to gzip files in a scratch folder and return its path."""
    folder = new_scratch_folder(tables.spark, "dump")
    write_dump_files(tables.read("dump_lines"), folder)
    return folder


def write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    """Commit `df` as `table_name` in a new database and read it back."""
    draft = create_empty_database(df.sparkSession).begin()
    draft.replace(table_name, df)
    return draft.commit().table(table_name)
