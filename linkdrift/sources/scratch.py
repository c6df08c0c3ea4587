"""Materialize intermediate results in the cluster's shared checkpoint folder.

Materializing truncates lineage and protects against executor loss. It also gives Spark accurate size
statistics, so later joins broadcast a result only if it is actually small.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from linkdrift.errors import LinkdriftError
from linkdrift.frames import is_small
from linkdrift.sources.files import ManagedFolder, write_new_folder

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("scoped_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A local session without it gets one that lasts until exit."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise LinkdriftError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="linkdrift-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block when it exits. Write any permanent output before then."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new scratch folder in shared storage."""
    return _new_folder(spark, label).absolute


class Saved:
    """A DataFrame materialized in shared storage, with its row count and any `metrics` observed during the write.

    If `predicate` is given, only matching rows are written and counted, but the metrics still cover all rows.
    """

    _options: Mapping[str, str] = {}

    def __init__(
        self, rows: DataFrame, predicate: Column | None = None, /, **metrics: Column
    ):
        self._folder = _new_folder(rows.sparkSession, "step")
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        row_count = count("*") if predicate is None else count_if(predicate)
        df = rows.observe(observation, row_count.alias("row_count"), *metric_columns)
        self.rows = _written(
            df if predicate is None else df.filter(predicate),
            self._folder.absolute,
            **self._options,
        )
        self.metrics = observation.get
        self.count: int = self.metrics["row_count"]

    def replace(self, rows: DataFrame, **metrics: Column) -> "Saved":
        """Materialize the next iteration's state and delete the current one."""
        next_state = Saved(rows, **metrics)
        self.discard()
        return next_state

    def discard(self) -> None:
        self._folder.remove()


class SavedBinaryRows(Saved):
    """A `Saved` variant for large binary values. Small row groups limit task memory use on writes and reads."""

    _options: Mapping[str, str] = {
        "parquet.block.size": str(8 * 1024 * 1024),
        "parquet.page.size.row.check.min": "1",
        "parquet.enable.dictionary": "false",
        "parquet.column.statistics.enabled": "false",
    }


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared storage and read them back."""
    return _written(rows, new_scratch_folder(rows.sparkSession, "step"))


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse if large. Small DataFrames are cheaper to recompute than to write."""
    return rows if is_small(rows) else materialize(rows)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger GC on the driver JVM. Spark only cleans up unused shuffle files after garbage collection."""
    spark._jvm.System.gc()


def _new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_scratch_root(spark), label)
    _scoped_folders.get([]).append(folder)
    return folder


def _written(rows: DataFrame, path: str, **options: str) -> DataFrame:
    write_new_folder(rows, path, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
