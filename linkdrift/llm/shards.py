"""Helpers for sharding work into tasks of bounded size and for size-aware lookup joins."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, floor, log2, pmod, xxhash64

from linkdrift.frames import estimate_input_bytes
from linkdrift.operators.skew import lookup_join
from linkdrift.session import get_shuffle_partitions
from linkdrift.sources.scratch import Saved

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured, since the JVM and Python both hold copies of a batch."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def compute_num_shards(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Return the shuffle partition count, adjusted to keep each shard between `min_size` and `max_size`."""
    return max(
        1,
        min(get_shuffle_partitions(spark), total_size // min_size),
        math.ceil(total_size / max_size),
    )


def hash_shard_id(num_shards: Column | int, *keys: Column | str) -> Column:
    """Hash `keys` to a shard id in [0, `num_shards`). Deterministic, so a retried task assigns the same shards."""
    return pmod(xxhash64(*keys), num_shards).cast("int")


def group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group by the `shard` column, distributing shards evenly across tasks. A task processes one shard at a time."""
    num_partitions = min(num_shards, get_shuffle_partitions(df.sparkSession))
    return realias_columns(df).repartitionById(num_partitions, "shard").groupBy("shard")


def realias_columns(df: DataFrame) -> DataFrame:
    """Give every column a new expression id. Spark rejects a cogroup whose two sides share a column reference."""
    return df.toDF(*df.columns)


def collect_most_frequent(df: DataFrame, frequency: Column, limit: int) -> pa.Table:
    """Collect at most `limit` rows with the highest `frequency`, using a log-scale histogram to avoid sorting rows."""
    bucket = floor(4 * log2(frequency))
    min_bucket = math.inf
    remaining = limit
    for bucket_id, count in sorted(
        df.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        if (remaining := remaining - count) >= 0:
            min_bucket = bucket_id
    return df.filter(bucket >= min_bucket).toArrow().combine_chunks()


def size_aware_join(
    df: DataFrame, lookup: Saved, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a wide or large `df` to a narrow `lookup` table.

    The lookup is broadcast if it fits within MAX_BROADCAST_ROWS and MAX_BROADCAST_BYTES and the session
    has broadcast joins enabled. Otherwise, both sides are shuffled and hot keys are salted.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (
        broadcast_enabled
        and lookup.count <= MAX_BROADCAST_ROWS
        and estimate_input_bytes(lookup.rows) <= MAX_BROADCAST_BYTES
    ):
        return df.join(broadcast(lookup.rows), on, how)
    return lookup_join(df, lookup.rows, on, how)
