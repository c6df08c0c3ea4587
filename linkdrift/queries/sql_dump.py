"""DuckDB CTEs that parse `dump_lines`, used by the SQL versions of the queries that read dumps.

DuckDB renders special bytes as hex escapes. Quotes are unescaped, and each literal backslash in the
dump is replaced with § so that it cannot be mistaken for the start of a hex escape.
"""

from linkdrift.schema import STAGING_TABLES

_VALUE_PATTERN = (
    "(?:NULL|-?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?|''(?:[^''§]|§.|'''')*'')"
)
_TUPLE_PATTERN = f"[(]{_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*[)]"
_INSERT_PREFIX = "INSERT INTO `[a-z]+` (?:[(]`[^`]+`(?:, ?`[^`]+`)*[)] )?VALUES "
_DECODE_LITERAL_SQL = r"""CASE WHEN starts_with(v, '''') THEN CAST(coalesce(array_to_string(list_transform(
    regexp_extract_all(v[2:-2], '§.|''''|[^§'']+'),
    lambda t: CASE t WHEN '''''' THEN '''' WHEN '§§' THEN '\x5C' WHEN '§0' THEN '\x00' WHEN '§b' THEN '\x08'
        WHEN '§t' THEN '\x09' WHEN '§n' THEN '\x0A' WHEN '§r' THEN '\x0D' WHEN '§Z' THEN '\x1A'
        ELSE ltrim(t, '§') END
    ), ''), '') AS BLOB) END"""
_CAST_SQL_BY_TYPE = {
    "bigint": "CASE WHEN regexp_full_match(literals[{n}], '-?[0-9]+') THEN TRY_CAST(literals[{n}] AS BIGINT) END",
    "int": "CASE WHEN regexp_full_match(literals[{n}], '-?[0-9]+') THEN TRY_CAST(literals[{n}] AS INT) END",
    "double": "TRY_CAST(literals[{n}] AS DOUBLE)",
    "binary": "contents[{n}]",
    "string": "try(decode(contents[{n}]))",
    "timestamp_ntz": """CASE
        WHEN contents[{n}]::VARCHAR = strftime(TRY_CAST(contents[{n}]::VARCHAR AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
        THEN TRY_CAST(contents[{n}]::VARCHAR AS TIMESTAMP) END""",
}


def _build_typed_tuples_sql(table: str) -> str:
    schema = STAGING_TABLES[table]
    fields = list(enumerate(schema, start=1))
    cast_exprs = (
        f"{_CAST_SQL_BY_TYPE[field.dataType.simpleString()].format(n=n)} AS {field.name}"
        for n, field in fields
    )
    cast_failed = " OR ".join(
        f"({field.name} IS NULL AND literals[{n}] <> 'NULL')" for n, field in fields
    )
    return f"""
    judged_{table} AS (
        SELECT *, CASE WHEN len(literals) <> {len(fields)} THEN 'arity' WHEN {cast_failed} THEN 'type' END AS reason
        FROM (SELECT *, {", ".join(cast_exprs)} FROM tuples WHERE table_name = '{table}')
    ),
    dumped_{table} AS (SELECT {", ".join(schema.names)}, NULL AS dump_date FROM judged_{table} WHERE reason IS NULL)"""


PARSED_DUMP_CTES = f"""
    statements AS (
        SELECT line_id, replace(replace(CAST(line AS VARCHAR), '\\x27', ''''), '\\x5C', '§') AS text,
            regexp_extract(text, '^INSERT INTO `(page|pagelinks|categorylinks)` ', 1) AS table_name,
            regexp_full_match(text, '{_INSERT_PREFIX}{_TUPLE_PATTERN}(?:,{_TUPLE_PATTERN})*;') AS intact,
            regexp_extract_all(regexp_replace(text, '{_INSERT_PREFIX}', ''), '{_TUPLE_PATTERN}') AS found
        FROM dump_lines WHERE table_name <> ''
    ),
    tuples AS (
        SELECT line_id, table_name, tuple_no, regexp_extract_all(tuple, '{_VALUE_PATTERN}') AS literals,
            list_transform(literals, lambda v: {_DECODE_LITERAL_SQL}) AS contents
        FROM (
            SELECT line_id, table_name, unnest(found) AS tuple, generate_subscripts(found, 1) AS tuple_no
            FROM statements WHERE intact
        )
    ),
    {", ".join(map(_build_typed_tuples_sql, STAGING_TABLES))},
    verdicts AS (
        SELECT line_id, 0 AS tuple_no, table_name, 'syntax' AS reason FROM statements WHERE NOT intact
        UNION ALL SELECT line_id, tuple_no, table_name, reason FROM judged_page
        UNION ALL SELECT line_id, tuple_no, table_name, reason FROM judged_pagelinks
        UNION ALL SELECT line_id, tuple_no, table_name, reason FROM judged_categorylinks
    )"""
