"""Streaming ingestion of dump files from a folder into staging, loading each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from linkdrift.operators.dump import parse_dump
from linkdrift.plans.importing import IMPORTED_TABLES, destination_table
from linkdrift.schema import STAGING_TABLES, STRING, extended
from linkdrift.sources.dump_files import stream_dump_lines
from linkdrift.sources.tables import Snapshot
from linkdrift.streaming.batches import create_checkpointed_writer


class StreamedStaging:
    """The three staging tables and `dump_quarantine`, stored as partitions of a single file sink.

    The sink's metadata log commits each batch exactly once, atomically across all four tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def watch(
        self, dump_folder: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting gzip files under `dump_folder`. Files must be moved in atomically, not written in place."""
        parsed_df = parse_dump(
            stream_dump_lines(self.spark, str(dump_folder), files_per_batch)
        )
        writer = create_checkpointed_writer(
            parsed_df.withColumn("route", destination_table()),
            self.root,
            "dump_import",
            interval,
        )
        return writer.format("parquet").partitionBy("route").start(f"{self.root}/data")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all data staged so far, ready for `postprocess`."""
        return Snapshot({name: self.table(name) for name in STAGING_TABLES})

    def table(self, name: str) -> DataFrame:
        """Read all committed rows of one of the four tables."""
        sink_df = self.spark.read.schema(
            extended(IMPORTED_TABLES[name], route=STRING)
        ).parquet(f"{self.root}/data")
        return sink_df.filter(col("route") == name).drop("route")
