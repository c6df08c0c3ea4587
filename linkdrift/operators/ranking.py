"""Skew-aware ranking and running totals that avoid sending a large group to a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from linkdrift.operators.skew import HotKeys
from linkdrift.session import get_shuffle_partitions
from linkdrift.sources.scratch import materialize

type Order = list[Column | str]

# Sentinel id for the final ranking of each partition's first row. It never collides with a real partition id.
_FINAL = -1


def top_n_per_group(df: DataFrame, keys: list[str], order: Order, n: int) -> DataFrame:
    """Return the first `n` rows of each group, with their row number as `place`.

    Spark applies the limit in every task before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(df: DataFrame, keys: list[str], order: Order) -> DataFrame:
    return top_n_per_group(df, keys, order, 1).drop("place")


def flag_first(
    df: DataFrame, keys: list[str], order: Order, eligible: Column, hot_keys: HotKeys
) -> DataFrame:
    """Keep all rows and add `is_first`: true for the first eligible row of each group.

    With hot keys, ranking runs in two phases: within each input partition, then across the partitions' first rows.
    Per group, a task therefore receives at most one input partition's rows, plus one row from each other partition.
    """

    def is_first_eligible(*extra_keys: str) -> Column:
        window = Window.partitionBy(*keys, "eligible", *extra_keys).orderBy(*order)
        return col("eligible") & (F.row_number().over(window) == 1)

    df = df.withColumn("eligible", eligible)
    if not hot_keys:
        return df.withColumn("is_first", is_first_eligible()).drop("eligible")
    with_partition_id = df.withColumn("heat", spark_partition_id())
    ranked = with_partition_id.withColumn(
        "heat", when(is_first_eligible("heat"), _FINAL).otherwise(col("heat"))
    )
    return ranked.withColumn(
        "is_first", is_first_eligible("heat") & (col("heat") == _FINAL)
    ).drop("heat", "eligible")


def running_total(
    df: DataFrame, keys: list[str], order: Order, weight: Column, hot_keys: HotKeys
) -> DataFrame:
    """Add `running_total`: the cumulative sum of `weight` within each group, including the current row.

    `order` must have no ties within a group. Hot groups are range-partitioned by it into roughly equal ranges.
    Each range is summed independently and then offset by the total of the preceding ranges.
    """

    def cumulative_sum(
        partition_by: list[str], order_by: Order, value: Column
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def with_single_window_total(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("running_total", cumulative_sum(keys, order, weight))

    if not hot_keys:
        return with_single_window_total(df)
    df, is_hot = materialize(df), hot_keys.holds(keys)
    ranges = df.filter(is_hot).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    # Range boundaries are sampled, so materialize the partition ids to keep them consistent across both uses.
    partitioned = materialize(ranges.withColumn("band", spark_partition_id()))
    totals = partitioned.groupBy(*keys, "band").agg(F.sum(weight).alias("total"))
    offset = cumulative_sum(keys, ["band"], col("total")) - col("total")
    hot_result = partitioned.join(
        totals.select(*keys, "band", offset.alias("offset")), [*keys, "band"]
    ).withColumn(
        "running_total", col("offset") + cumulative_sum([*keys, "band"], order, weight)
    )
    return with_single_window_total(df.filter(~is_hot)).unionByName(
        hot_result.drop("band", "offset")
    )
