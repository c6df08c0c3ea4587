"""Parse the INSERT statements of an SQL dump, one statement per line, into typed rows."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from linkdrift.functions.sql_literals import (
    LITERAL_PATTERN,
    encode_latin1,
    string_bytes,
    decode_latin1,
    parse_literal,
)
from linkdrift.operators.skew import lookup_join
from linkdrift.schema import BASE_TABLES, STAGING_TABLES

_INSERT_PREFIX = r"\AINSERT INTO `\w++` (?:\(`[^`]++`(?:, ?`[^`]++`)*+\) )?+VALUES "

# Matches each tuple exactly where the previous match ended, and finally the closing semicolon, for which
# group 1 is empty. This splits a statement and validates its syntax in a single pass.
_TUPLE_OR_END = (
    rf"\G(?:(?:{_INSERT_PREFIX}|,)\(({LITERAL_PATTERN}(?:,{LITERAL_PATTERN})*+)\)|;\z)"
)

_COLUMN_DEFINITION = r"\A  `([A-Za-z0-9_]+)`"
_TABLE_DEFINITION = r"\ACREATE TABLE (?:IF NOT EXISTS )?`([^`]++)`"
_COLUMN_LIST = r"\AINSERT INTO `\w++` \(((?:`[^`]++`,? ?)++)\)"


def parse_dump(
    lines: DataFrame,
    schemas: Mapping[str, StructType] = STAGING_TABLES,
    declared: DataFrame | None = None,
) -> DataFrame:
    """Parse the tables in `schemas`, returning one row per tuple and one per malformed statement.

    `lines` must have a binary `line` column; its other columns are passed through. The output adds `table_name`,
    `tuple_no` (1-based; 0 for a malformed statement), `reason` (null if valid, otherwise syntax, arity or type),
    the `raw` bytes of rejected input, and the columns of every table (null in rows of other tables).

    Values are mapped by position unless `declared`, the output of `extract_declared_columns`, is given. They are
    then mapped by the statement's column list, falling back to the definition in its `file`. Only production
    columns must be present (otherwise the reason is layout) and valid; others are null if missing or invalid.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    statements = _filter_insert_statements(lines, list(schemas))
    literals = when(
        col("tuple_no") > 0, regexp_extract_all("text", lit(LITERAL_PATTERN), 0)
    )
    if declared is None:
        tuples = _split_statements(statements, passthrough_cols).withColumn(
            "literals", literals
        )
    else:
        with_positions = _split_statements(
            _with_column_positions(statements, declared, schemas),
            [*passthrough_cols, "places", "arity"],
        )
        ordered_literals = transform(
            "places", lambda position: get("written", position)
        )
        tuples = with_positions.withColumn("written", literals).withColumn(
            "literals", ordered_literals
        )
    tuples = tuples.withColumn("contents", transform("literals", string_bytes))
    values = {}
    reason = when(col("tuple_no") == 0, "syntax")
    for table, schema in schemas.items():
        matches_table = col("table_name") == table
        for index, field in enumerate(schema):
            value = parse_literal(
                get("literals", index), get("contents", index), field.dataType
            )
            values[field.name] = when(matches_table, value)
        reason = reason.when(
            matches_table,
            (
                _positional_reject_reason(schema)
                if declared is None
                else _named_reject_reason(schema, table)
            ),
        )
    # The generator blocks predicate pushdown on `reason`, which would repeat the parsing.
    validated = tuples.withColumns(values).withColumn("reason", explode(array(reason)))
    raw = when(col("reason").isNotNull(), encode_latin1(col("text")))
    return validated.select(
        *passthrough_cols, "table_name", "tuple_no", "reason", raw.alias("raw"), *values
    )


def parse_valid_rows(
    lines: DataFrame, table: str, schema: StructType | None = None
) -> DataFrame:
    """Return the valid rows of one table. `schema` overrides the table's default staging schema."""
    schema = schema or STAGING_TABLES[table]
    return (
        parse_dump(lines.select("line"), {table: schema})
        .filter(col("reason").isNull())
        .select(schema.names)
    )


def extract_raw_tuples(lines: DataFrame, tables: list[str]) -> DataFrame:
    """Return `table_name` and the verbatim `tuple_text` of each tuple in the well-formed statements of `tables`."""
    tuples = _split_statements(_filter_insert_statements(lines, tables), []).filter(
        col("tuple_no") > 0
    )
    tuple_text = concat(lit("("), encode_latin1(col("text")).cast("string"), lit(")"))
    return tuples.select("table_name", tuple_text.alias("tuple_text"))


def count_import_outcomes(parsed: DataFrame) -> DataFrame:
    """Count total and malformed statements, and loaded and rejected tuples, per table in `parse_dump` output."""
    return parsed.groupBy("table_name").agg(
        count_if(col("tuple_no") <= 1).alias("statements"),
        count_if(col("tuple_no") == 0).alias("broken_statements"),
        count_if(col("reason").isNull()).alias("rows_loaded"),
        count_if(col("reason") != "syntax").alias("tuples_rejected"),
    )


def compare_declared_schemas(
    lines: DataFrame, schemas: Mapping[str, StructType] = STAGING_TABLES
) -> DataFrame:
    """Return each dump file's declared columns and whether they match the expected schema."""
    line = col("line")
    name = when(
        _starts_with(line, "  `"),
        nullif(regexp_extract(decode_latin1(line), _COLUMN_DEFINITION, 1), lit("")),
    )
    declaration = when(col("name").isNotNull(), struct("line_id", "name"))
    files = (
        lines.withColumn("name", name)
        .groupBy("file_name", "dump_table")
        .agg(
            array_join(sort_array(collect_list(declaration))["name"], ",").alias(
                "declared"
            ),
            count("*").alias("line_count"),
        )
    )
    matches = (
        (col("dump_table") == table) & (col("declared") == ",".join(schema.names))
        for table, schema in schemas.items()
    )
    as_expected = reduce(operator.or_, matches).alias("as_expected")
    return files.select(
        "file_name", "dump_table", "declared", as_expected, "line_count"
    )


def extract_declared_columns(lines: DataFrame) -> DataFrame:
    """Return the lowercased column names (`declared`) from the last definition of each `table_name` in each `file`.

    `lines` must have `file`, `line_id` and `line` columns. Only table definition lines are shuffled.
    """
    line = col("line")
    text = decode_latin1(col("line"))
    ddl_lines = lines.filter(
        _starts_with(line, "CREATE TABLE ") | _starts_with(line, "  `")
    )
    table = regexp_extract(text, _TABLE_DEFINITION, 1)
    definition_start = when(table != "", struct("line_id", table.alias("table")))
    definition = (
        F.max(definition_start)
        .over(Window.partitionBy("file").orderBy("line_id"))
        .alias("definition")
    )
    name = lower(regexp_extract(text, r"\A  `([^`]++)`", 1)).alias("name")
    columns = (
        ddl_lines.select("file", "line_id", definition, name)
        .filter(col("name") != "")
        .dropna()
    )
    names = sort_array(collect_list(struct("line_id", "name")))["name"].alias(
        "declared"
    )
    definitions = columns.groupBy("file", "definition").agg(names)
    latest_columns = max_by("declared", "definition.line_id").alias("declared")
    return definitions.groupBy("file", col("definition.table").alias("table_name")).agg(
        latest_columns
    )


def _starts_with(line: Column, prefix: str) -> Column:
    return line.cast("string").startswith(prefix)


def _filter_insert_statements(lines: DataFrame, tables: list[str]) -> DataFrame:
    table_name = coalesce(
        *(
            when(_starts_with(col("line"), f"INSERT INTO `{name}` "), name)
            for name in tables
        )
    )
    return lines.withColumn("table_name", table_name).filter(
        col("table_name").isNotNull()
    )


def _with_column_positions(
    statements: DataFrame, declared: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Add each statement's `arity` and `places`, the tuple index of each schema column (-1 if missing)."""
    column_list = lower(regexp_extract(decode_latin1(col("line")), _COLUMN_LIST, 1))
    with_column_list = statements.withColumn(
        "listed", regexp_extract_all(column_list, lit("`([^`]++)`"))
    )
    names = coalesce(when(size("listed") == 0, col("declared")), "listed")
    positions = (
        when(
            col("table_name") == table,
            array([array_position(names, name) - 1 for name in schema.names]),
        )
        for table, schema in schemas.items()
    )
    joined = lookup_join(with_column_list, declared, ["file", "table_name"], "left")
    return joined.withColumns(
        {"places": coalesce(*positions).cast("array<int>"), "arity": size(names)}
    )


def _split_statements(statements: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Explode to one row per tuple with its byte `text`. A malformed statement yields one row with the whole line."""
    line, parts = col("line"), col("parts")
    statements = statements.withColumn(
        "parts", regexp_extract_all(decode_latin1(line), lit(_TUPLE_OR_END), 1)
    )
    statements = statements.withColumn(
        "intact", try_element_at(parts, lit(-1)).eqNullSafe("")
    )
    texts = when(col("intact"), F.slice(parts, 1, size(parts) - 1)).otherwise(
        array(decode_latin1(line))
    )
    exploded = statements.select(
        *passthrough_cols,
        "table_name",
        "intact",
        posexplode(texts).alias("position", "text"),
    )
    tuple_no = when(col("intact"), col("position") + 1).otherwise(0)
    return exploded.select(
        *passthrough_cols, "table_name", tuple_no.alias("tuple_no"), "text"
    )


def _positional_reject_reason(schema: StructType) -> Column:
    return when(size("literals") != len(schema), "arity").when(
        _has_type_mismatch(schema, schema.names), "type"
    )


def _named_reject_reason(schema: StructType, table: str) -> Column:
    required_cols = BASE_TABLES[table].names
    has_missing_cols = (
        least(*(get("places", schema.names.index(name)) for name in required_cols)) < 0
    )
    has_arity_mismatch = size("written") != col("arity")
    return (
        when(has_missing_cols, "layout")
        .when(has_arity_mismatch, "arity")
        .when(_has_type_mismatch(schema, required_cols), "type")
    )


def _has_type_mismatch(schema: StructType, names: list[str]) -> Column:
    parse_failures = (
        col(name).isNull() & (get("literals", schema.names.index(name)) != "NULL")
        for name in names
    )
    return reduce(operator.or_, parse_failures)
