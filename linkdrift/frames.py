"""Small DataFrame helpers shared by all packages."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to `spark`. The union inherits the session of its empty left side and is optimised away."""
    return empty_frame(spark, df.schema).union(df)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables that `df` reads from plan statistics, without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's broadcast threshold.

    Used to skip safeguards that need an extra pass, such as hot key detection, on small DataFrames.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold
