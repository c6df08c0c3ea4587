"""Queries that import, validate and export SQL dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkdrift.functions.times import parse_stamp
from linkdrift.operators.dump import (
    compare_declared_schemas,
    parse_valid_rows,
    parse_dump,
    extract_raw_tuples,
)
from linkdrift.plans.exporting import export_dump
from linkdrift.plans.importing import import_dump, build_import_report
from linkdrift.queries.sql_dump import PARSED_DUMP_CTES
from linkdrift.queries.sql_parts import WIKI_RESULT_CTES, select, parse_timestamp_sql
from linkdrift.queries.workspace import (
    create_empty_warehouse,
    create_published_warehouse,
    restore_dump,
    write_and_read_back,
)
from linkdrift.schema import PUBLISHED_TABLES, STAGING_TABLES
from linkdrift.sources.dump_files import read_dump_lines
from linkdrift.sources.scratch import new_scratch_folder
from linkdrift.sources.tables import TableFolder

_LAYOUTS = ", ".join(
    f"('{table}', '{','.join(schema.names)}')"
    for table, schema in STAGING_TABLES.items()
)


def dump_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the gzip dump into staging, and report loaded and rejected counts per table."""
    return build_import_report(
        import_dump(
            create_empty_warehouse(spark), restore_dump(TableFolder(spark, data_dir))
        )
    )


DUMP_IMPORT_SQL = select(
    """SELECT table_name, count(DISTINCT line_id) AS statements,
        count(*) FILTER (reason = 'syntax') AS broken_statements, count(*) FILTER (reason IS NULL) AS rows_loaded,
        count(*) FILTER (reason IN ('arity', 'type')) AS tuples_rejected
    FROM verdicts GROUP BY 1""",
    PARSED_DUMP_CTES,
)


def dump_import_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump's page rows with all columns; invalid timestamps become null."""
    pages = parse_valid_rows(TableFolder(spark, data_dir).dump_lines, "page")
    return pages.withColumn("page_touched", parse_stamp(col("page_touched")))


DUMP_IMPORT_PAGE_SQL = select(
    f"SELECT * EXCLUDE (dump_date) REPLACE ({parse_timestamp_sql('page_touched')} AS page_touched) FROM dumped_page",
    PARSED_DUMP_CTES,
)


def dump_import_pagelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump's link rows without trimming, truncating or applying defaults."""
    return parse_valid_rows(TableFolder(spark, data_dir).dump_lines, "pagelinks")


DUMP_IMPORT_PAGELINKS_SQL = select(
    "SELECT * EXCLUDE (dump_date) FROM dumped_pagelinks", PARSED_DUMP_CTES
)


def dump_import_categorylinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump's category membership rows, hex-encoding the raw bytes of each sort key."""
    memberships = parse_valid_rows(
        TableFolder(spark, data_dir).dump_lines, "categorylinks"
    )
    return memberships.select(
        "cl_from",
        "cl_to",
        F.hex("cl_sortkey").alias("sortkey_hex"),
        "cl_timestamp",
        "cl_type",
    )


DUMP_IMPORT_CATEGORYLINKS_SQL = select(
    "SELECT cl_from, cl_to, hex(cl_sortkey) AS sortkey_hex, cl_timestamp, cl_type FROM dumped_categorylinks",
    PARSED_DUMP_CTES,
)


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed statements and invalid tuples with their raw bytes, and list their positions and reasons."""
    parsed = parse_dump(
        TableFolder(spark, data_dir).dump_lines.select("line_id", "line")
    )
    rejects = parsed.filter(col("reason").isNotNull()).select(
        "line_id", "tuple_no", "table_name", "reason", "raw"
    )
    return write_and_read_back("dump_quarantine", rejects).drop("raw")


DUMP_REJECTS_SQL = select(
    "SELECT line_id, CAST(tuple_no AS INT) AS tuple_no, table_name, reason FROM verdicts WHERE reason IS NOT NULL",
    PARSED_DUMP_CTES,
)


def dump_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dump file's declared columns and whether they match the expected schema."""
    return compare_declared_schemas(TableFolder(spark, data_dir).read("dump_lines"))


DUMP_SCHEMA_CHECK_SQL = f"""
    SELECT file_name, dump_table, coalesce(string_agg(name, ',' ORDER BY line_id), '') AS declared,
        (dump_table, declared) IN ({_LAYOUTS}) AS as_expected, count(*) AS line_count
    FROM (SELECT *, nullif(regexp_extract(line::VARCHAR, '^  `([A-Za-z0-9_]+)`', 1), '') AS name FROM dump_lines)
    GROUP BY 1, 2"""


def dump_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five published tables as gzip SQL dumps, and return every tuple as read back from the files."""
    path = export_dump(
        create_published_warehouse(TableFolder(spark, data_dir)),
        new_scratch_folder(spark, "export"),
    )
    return extract_raw_tuples(
        read_dump_lines(spark, path, PUBLISHED_TABLES), list(PUBLISHED_TABLES)
    )


def _quote_text(text: str) -> str:
    text = rf"""regexp_replace({text}, '[\\''"]', '\\\0', 'g')"""
    for byte, escape_char in {0: "0", 10: "n", 13: "r", 26: "Z"}.items():
        text = rf"replace({text}, chr({byte}), '\{escape_char}')"
    return f"chr(39) || {text} || chr(39)"


DUMP_EXPORT_SQL = select(
    f"""SELECT DISTINCT table_name, '(' || tuple || ')' AS tuple_text FROM (
        SELECT 'page' AS table_name, concat_ws(',', page_id, page_namespace, {_quote_text("page_title")},
            {_quote_text("strftime(page_touched, '%Y-%m-%d %H:%M:%S')")}) AS tuple FROM wiki_page
        UNION ALL SELECT 'pagelinks', concat_ws(',', pl_from, pl_namespace, {_quote_text("pl_title")}) FROM wiki_pagelinks
        UNION ALL SELECT 'categorylinks', concat_ws(',', cl_from, {_quote_text("cl_to")}) FROM wiki_categorylinks
        UNION ALL SELECT 'pageoutdatedness', concat_ws(',', page_id, page_behind) FROM wiki_outdated
        UNION ALL SELECT 'categoryoutdated', concat_ws(',', {_quote_text("category")}, page_id, page_namespace,
            {_quote_text("page_title")}, page_outdatedness) FROM wiki_rankings
    )""",
    WIKI_RESULT_CTES,
)
