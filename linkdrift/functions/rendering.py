"""String formatting for values returned by the read service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    make_valid_utf8,
    replace,
    rpad,
    when,
)
from pyspark.sql.types import BinaryType, DataType, TimestampNTZType, TimestampType

_FRACTIONAL_TIMESTAMP_LENGTH = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Cast to string, preserving nulls. Timestamps use ISO 8601 (microseconds only if nonzero); binary uses UTF-8."""
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType | TimestampType):
        iso = replace(text, lit(" "), lit("T"))
        return when(
            iso.contains("."), rpad(iso, _FRACTIONAL_TIMESTAMP_LENGTH, "0")
        ).otherwise(iso)
    if isinstance(data_type, BinaryType):
        return make_valid_utf8(text)
    return text


def stringify(rows: DataFrame) -> DataFrame:
    """Format every column as a string, preserving column names."""
    # Reference columns by position, because query output names may contain dots or backticks.
    indexed = rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
    return indexed.select(
        [
            format_as_string(indexed[index], field.dataType).alias(field.name)
            for index, field in enumerate(rows.schema)
        ]
    )


def tab_separated(rows: DataFrame) -> DataFrame:
    """Format each row as a tab-separated `row_text` string, writing nulls as NULL."""
    string_df = stringify(
        rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
    )
    return string_df.select(
        array_join(array(*string_df.columns), "\t", "NULL").alias("row_text")
    )
