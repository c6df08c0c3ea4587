"""Helpers for moving test data between Python rows, Parquet files, DataFrames and DuckDB."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkdrift.sources.tables import INPUT_TABLES

DEFAULT_TIMESTAMP = datetime(2024, 1, 1, 12)


def at(offset_seconds):
    """Return `DEFAULT_TIMESTAMP` plus the given number of seconds."""
    return DEFAULT_TIMESTAMP + timedelta(seconds=offset_seconds)


def create_arrow_table(schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(input_dir, tables):
    """Write every input table to `input_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            Path(input_dir, f"{name}.parquet"),
            row_group_size=4000,
        )
    return str(input_dir)


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(df.collect())


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is None, round(value, 9) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    if Counter(map(tuple, actual)) != Counter(map(tuple, expected)):
        approx_expected = [
            tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in row
            )
            for row in sort_rows(expected)
        ]
        assert sort_rows(actual) == approx_expected


def run_duckdb_query(input_dir, sql):
    """Run `sql` in DuckDB against the tables in `input_dir` and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_duckdb_rows(input_dir, sql):
    return run_duckdb_query(input_dir, sql)[1]
