"""Read and write gzipped SQL dumps as DataFrames of raw lines (`file` and binary `line`)."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
    when,
)

from linkdrift.errors import DumpError
from linkdrift.schema import DUMP_LINES_SCHEMA, STAGING_TABLES
from linkdrift.sources.files import UNLIMITED_FILE_AGE_OPTIONS, HadoopPath

# Gzip compresses dumps about 8:1, so this decompresses to a reasonable partition size.
COMPRESSED_BYTES_PER_TASK = 16 * 1024 * 1024

_FILE_OPTIONS = {
    "pathGlobFilter": "*.gz",
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# Split on line feeds only, because strings may contain raw carriage returns.
_LINE_END = "\n"


def read_dump_lines(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> DataFrame:
    """Read the lines of all gzip files under `folder`. Each name in `tables` must appear in a file path.

    Gzip is not splittable. If any file exceeds the average input size per core, the lines are repartitioned
    so that the expensive parsing step uses the whole cluster. They are also repartitioned if that average
    is too large for one task, which buffers all of its parsed rows while writing them.
    """
    total_bytes, max_file_bytes = _measure_files(spark, folder, list(tables))
    lines = read_ordered_dump_lines(spark, folder).drop("line_id")
    cores = spark.sparkContext.defaultParallelism
    if max_file_bytes * cores <= total_bytes <= COMPRESSED_BYTES_PER_TASK * cores:
        return lines
    return lines.repartition(
        max(cores, math.ceil(total_bytes / COMPRESSED_BYTES_PER_TASK))
    )


def read_ordered_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all gzip files under `folder`, adding a `line_id` that increases within each file."""
    lines = _select_raw_lines(
        spark.read.options(**_FILE_OPTIONS).text(folder, lineSep=_LINE_END)
    )
    return lines.withColumn("line_id", monotonically_increasing_id())


def read_numbered_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all gzip files under `folder` in the archive format (`DUMP_LINES_SCHEMA`)."""
    # Spark returns the path as a URL with literal plus signs. Escape them so they are not decoded as spaces.
    path = _relative_path(
        url_decode(replace("file", lit("+"), lit("%2B"))), HadoopPath(spark, folder)
    )
    dump_table = coalesce(
        *(when(_path_matches_table(path, name), name) for name in STAGING_TABLES),
        lit("other"),
    )
    return (
        read_ordered_dump_lines(spark, folder)
        .select("line_id", dump_table, path, "line")
        .toDF(*DUMP_LINES_SCHEMA.names)
    )


def stream_dump_lines(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of gzip files as they arrive under `folder`, repartitioned across all cores."""
    reader = spark.readStream.options(
        **_FILE_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        maxFilesPerTrigger=files_per_batch,
    )
    return _select_raw_lines(reader.text(folder, lineSep=_LINE_END)).repartition(
        spark.sparkContext.defaultParallelism
    )


def write_dump_files(lines: DataFrame, folder: str) -> None:
    """Restore archived dump lines to gzip files, byte for byte.

    Each task writes its own part file per table, which avoids a single-file bottleneck on large dumps.
    """
    # The table name becomes a partition folder name, so restrict it to known values.
    dump_table = when(
        col("dump_table").isin(*STAGING_TABLES), col("dump_table")
    ).otherwise("other")
    text_lines = lines.select(
        dump_table.alias("dump_table"), col("line").cast("string")
    )
    writer = text_lines.write.option("zlib.compress.level", "BEST_SPEED")
    writer.partitionBy("dump_table").text(folder, compression="gzip", lineSep=_LINE_END)


def _select_raw_lines(text_lines: DataFrame) -> DataFrame:
    return text_lines.select(
        col("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("line"),
    )


def _relative_path(path: Column, folder: HadoopPath) -> Column:
    return substr(path, lit(len(folder.absolute.rstrip("/") + "/") + 1))


def _path_matches_table(path: Column, table: str) -> Column:
    return path.rlike(rf"(?<![a-z]){table}(?![a-z])")


def _measure_files(
    spark: SparkSession, folder: str, tables: list[str]
) -> tuple[int, int]:
    """Return the total and maximum file size in bytes, without opening any file.

    Raise `DumpError` if the folder is missing, a table has no file, or a file has zero bytes.
    """
    root = HadoopPath(spark, folder)
    if not root.exists():
        raise DumpError(f"the dump folder {folder} does not exist")
    files = spark.read.format("binaryFile").options(**_FILE_OPTIONS).load(folder)
    count_aggs = [
        count_if(_path_matches_table(_relative_path(col("path"), root), table))
        for table in tables
    ]
    size_aggs = F.sum("length"), F.max("length"), count_if(col("length") > 0)
    total_bytes, max_file_bytes, num_nonempty_files, *file_counts = files.agg(
        *size_aggs, *count_aggs
    ).first()
    missing_tables = [table for table, count in zip(tables, file_counts) if not count]
    if missing_tables:
        raise DumpError(f"missing dump of {', '.join(missing_tables)} in {folder}")
    # Even an empty gzip file has a header. Spark lists zero-byte files but never scans them.
    if num_empty_files := len(files.inputFiles()) - num_nonempty_files:
        raise DumpError(
            f"unreadable dump in {folder}: {num_empty_files} file(s) have zero bytes"
        )
    return total_bytes, max_file_bytes
