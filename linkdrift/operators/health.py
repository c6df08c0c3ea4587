"""Profile staged snapshots for completeness and data quality before loading."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    try_divide,
    when,
)

from linkdrift.frames import union_all
from linkdrift.functions.text import is_too_long
from linkdrift.functions.times import parse_stamp
from linkdrift.schema import LINK_TABLES, PAGE_NAME_COLUMNS

# Key columns of each staged table. The title column must come last.
_KEY_COLUMNS = {"page": ["page_id", *PAGE_NAME_COLUMNS]} | {
    table.name: table.key for table in LINK_TABLES
}
_COUNT_COLUMNS = ("row_count", "null_keys", "long_titles", "bad_stamps")


def profile_snapshots(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row counts, defect counts and `growth` since the previous date, per dump date and table.

    A table missing a date that another table has is reported with zero rows. Counts are partially
    aggregated map-side, so only a few rows per task are shuffled.
    """
    counts = union_all(_count_defects(table, df) for table, df in staged.items())
    matches_table = col("counted_table") == col("table_name")
    prev_row_count = lag("row_count").over(
        Window.partitionBy("table_name").orderBy("dump_date")
    )
    return (
        counts.withColumn("table_name", explode(lit(list(staged))))
        .groupBy("dump_date", "table_name")
        .agg(
            *(
                F.sum(when(matches_table, col(col_name)).otherwise(0)).alias(col_name)
                for col_name in _COUNT_COLUMNS
            )
        )
        .withColumn(
            "growth", try_divide(col("row_count") - prev_row_count, prev_row_count)
        )
    )


def _count_defects(table: str, df: DataFrame) -> DataFrame:
    key_cols = [col(name) for name in _KEY_COLUMNS[table]]
    has_invalid_timestamp = (
        parse_stamp(col("page_touched")).isNull() if table == "page" else lit(False)
    )
    return df.groupBy("dump_date").agg(
        lit(table).alias("counted_table"),
        count("*").alias("row_count"),
        count_if(reduce(operator.or_, (column.isNull() for column in key_cols))).alias(
            "null_keys"
        ),
        count_if(is_too_long(key_cols[-1])).alias("long_titles"),
        count_if(has_invalid_timestamp).alias("bad_stamps"),
    )
