"""Write a table as gzipped SQL dump files, in the syntax that the import job reads."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkdrift import schema
from linkdrift.functions.sql_literals import to_literal

# Average sizes, chosen to keep statements well below the server's packet limit. Each file is written by one task.
TUPLES_PER_STATEMENT = 500
STATEMENTS_PER_FILE = 4_000

# Column types in the target database. Binary strings compare bytewise, like all strings in this project.
SQL_TYPES = {
    schema.BIGINT: "bigint",
    schema.INT: "int",
    schema.DOUBLE: "double",
    schema.STRING: f"varbinary({schema.MAX_TITLE_BYTES})",
    schema.BINARY: "blob",
    schema.TIMESTAMP_NTZ: "datetime",
}


def write_table_dump(
    rows: DataFrame,
    table: str,
    folder: str,
    declared: Sequence[str],
    keys: Sequence[Sequence[str]] = (),
    listed: Sequence[str] = (),
) -> None:
    """Deduplicate `rows` and write them as INSERT statements to a new `folder`, using a single shuffle.

    Every file has a CREATE TABLE statement with the `declared` columns of `rows` and the `keys`, the first of
    which is the primary key. The first file by name also drops any existing table, so load it before the others.
    That file is written even for an empty table. If given, `listed` is the ordered INSERT column list.
    """
    num_statements = max(1, math.ceil(rows.count() / TUPLES_PER_STATEMENT))
    num_files = math.ceil(num_statements / STATEMENTS_PER_FILE)
    literals = (
        to_literal(col(name), rows.schema[name].dataType) for name in listed or declared
    )
    extra_columns = [name for name in rows.columns if name not in declared]
    entry = struct(concat_ws(",", *literals).alias("values"), *extra_columns)
    prefix = f"INSERT INTO `{table}` {f'({_quote_identifiers(listed)}) ' if listed else ''}VALUES ("
    insert = concat(
        lit(prefix),
        array_join(sort_array(collect_set("entry"))["values"], "),("),
        lit(");"),
    )

    bucketed = rows.select(entry.alias("entry")).withColumn(
        "number", pmod(xxhash64("entry"), num_statements)
    )
    with_file_ids = bucketed.withColumn("file", (col("number") % num_files).cast("int"))
    headers = rows.sparkSession.range(num_files).select(
        col("id").cast("int").alias("file"), lit(-1).alias("number")
    )
    ddl = _build_create_table_sql(
        table, {name: SQL_TYPES[rows.schema[name].dataType] for name in declared}, keys
    )
    line = (
        when(col("number") >= 0, insert)
        .when(col("file") == 0, f"DROP TABLE IF EXISTS `{table}`;\n{ddl}")
        .otherwise(ddl)
    )
    partitioned = with_file_ids.unionByName(
        headers, allowMissingColumns=True
    ).repartitionById(num_files, "file")
    lines = (
        partitioned.groupBy("file", "number")
        .agg(line.alias("line"))
        .sortWithinPartitions("number")
    )
    lines.select("line").write.text(folder, compression="gzip", lineSep="\n")


def _build_create_table_sql(
    table: str, column_types: dict[str, str], keys: Sequence[Sequence[str]]
) -> str:
    clauses = [f"`{name}` {sql_type}" for name, sql_type in column_types.items()]
    clauses += [
        f"{'UNIQUE' if index else 'PRIMARY'} KEY ({_quote_identifiers(key)})"
        for index, key in enumerate(keys)
    ]
    return (
        f"CREATE TABLE IF NOT EXISTS `{table}` (\n  " + ",\n  ".join(clauses) + "\n);"
    )


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
