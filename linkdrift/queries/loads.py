"""Individual load steps and data quality checks on the staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linkdrift.frames import union_all
from linkdrift.functions.text import utf8_or_null
from linkdrift.functions.times import parse_stamp
from linkdrift.operators.health import profile_snapshots
from linkdrift.operators.keys import find_staged_key_violations
from linkdrift.operators.links import audit_merge, merge_links, find_orphans
from linkdrift.operators.pages import (
    PAGE_COLUMNS,
    IdentityStrategy,
    clean_pages,
    with_page_reject_reason,
    upsert_pages,
)
from linkdrift.operators.red_links import find_links_to_moved_pages
from linkdrift.plans.loading import load_links, load_pages
from linkdrift.plans.policy import DEFAULT_POLICY, Policy
from linkdrift.plans.publishing import check_tables
from linkdrift.queries.sql_parts import (
    MERGED_TABLE_CTES,
    LATEST_SNAPSHOT_CTES,
    select,
    parse_timestamp_sql,
)
from linkdrift.queries.workspace import create_production_draft, write_and_read_back
from linkdrift.schema import (
    CATEGORY_NAMESPACE,
    CATEGORYLINKS,
    LINK_TABLES,
    PAGE_NAME_COLUMNS,
    PAGELINKS,
    STAGING_TABLES,
    LinkTable,
)
from linkdrift.sources.database import Version
from linkdrift.sources.scratch import materialize
from linkdrift.sources.tables import TableFolder


def page_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged pages and return the page table. A re-created page keeps its old id."""
    return _commit_pages(TableFolder(spark, data_dir), DEFAULT_POLICY).table("page")


PAGE_UPSERT_SQL = select("FROM merged_page", MERGED_TABLE_CTES)


def page_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged pages by id and return the page table.

    A re-created page takes its new id. `replaced_id` identifies the page that previously had the same name.
    """
    ledger = _commit_pages(
        TableFolder(spark, data_dir), Policy(identity=IdentityStrategy.ID)
    ).table("page_ledger")
    return ledger.filter(col("kept")).select(*PAGE_COLUMNS, "replaced_id")


PAGE_UPSERT_BY_ID_SQL = select(
    """SELECT coalesce(k.page_id, a.page_id) AS page_id, page_namespace, page_title,
        coalesce(k.page_touched, a.page_touched) AS page_touched,
        CASE WHEN k.page_id IS NOT NULL THEN a.page_id END AS replaced_id
    FROM newest_clean_page k FULL JOIN merged_absent a USING (page_namespace, page_title)""",
    MERGED_TABLE_CTES,
)


def page_upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production pages that a load would drop because another page was renamed to the same name.

    With `Policy(fail_on_conflict=True)`, any such conflict fails the load without committing changes.
    """
    ledger = _build_page_ledger(TableFolder(spark, data_dir))
    return ledger.filter(col("outcome") == "conflict").select(*PAGE_COLUMNS, "taken_by")


PAGE_UPSERT_CONFLICTS_SQL = select(
    """SELECT a.*, k.page_id AS taken_by
    FROM merged_absent a JOIN newest_clean_page k USING (page_namespace, page_title)
    WHERE k.page_id IN (SELECT page_id FROM wiki_page)""",
    MERGED_TABLE_CTES,
)


def moved_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production links whose target is renamed by the next load.

    These links become red links or resolve to a different page.
    """
    tables = TableFolder(spark, data_dir)
    merged_pages = materialize(
        _build_page_ledger(tables).filter(col("kept")).select(PAGE_COLUMNS)
    )
    return find_links_to_moved_pages(tables.pages, merged_pages, tables.links)


MOVED_PAGE_LINKS_SQL = select(
    """SELECT l.*, m.page_id AS moved_id, m.page_namespace AS new_namespace, m.page_title AS new_title,
        s.page_id AS successor_id
    FROM wiki_pagelinks l
    JOIN wiki_page t ON t.page_namespace = pl_namespace AND t.page_title = pl_title
    JOIN merged_page m ON m.page_id = t.page_id
    LEFT JOIN merged_page s ON s.page_namespace = pl_namespace AND s.page_title = pl_title
    WHERE s.page_id IS DISTINCT FROM t.page_id""",
    MERGED_TABLE_CTES,
)


def pagelinks_insert_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new links from the latest snapshot whose source page exists, and return the link table."""
    return _commit_links(TableFolder(spark, data_dir), PAGELINKS)


PAGELINKS_INSERT_ABSENT_SQL = select("FROM merged_pagelinks", MERGED_TABLE_CTES)


def categorylinks_insert_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new memberships from the latest snapshot whose member page exists, and return the membership table."""
    return _commit_links(TableFolder(spark, data_dir), CATEGORYLINKS)


CATEGORYLINKS_INSERT_ABSENT_SQL = select("FROM merged_categorylinks", MERGED_TABLE_CTES)


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staged links and memberships that a load discards because their source page is missing."""
    tables = TableFolder(spark, data_dir)
    page_ids = _merged_page_ids(tables)
    namespaces = {
        PAGELINKS: col("pl_namespace"),
        CATEGORYLINKS: lit(CATEGORY_NAMESPACE),
    }
    report = union_all(
        find_orphans(tables.newest(table.name), page_ids, table).select(
            lit(table.name).alias("table_name"),
            col(table.source).alias("from_id"),
            namespace.alias("target_namespace"),
            col(table.title).alias("target_title"),
            "copies",
        )
        for table, namespace in namespaces.items()
    )
    return write_and_read_back("orphan_links", report)


ORPHAN_LINKS_SQL = select(
    """SELECT *, count(*) AS copies
    FROM (
        SELECT 'pagelinks' AS table_name, pl_from AS from_id, pl_namespace AS target_namespace, pl_title AS target_title
        FROM newest_clean_pagelinks
        UNION ALL SELECT 'categorylinks', cl_from, 14, cl_to FROM newest_clean_categorylinks
    )
    WHERE from_id NOT IN (SELECT page_id FROM merged_page) GROUP BY ALL""",
    MERGED_TABLE_CTES,
)


def link_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged links and memberships by merge outcome: duplicate, orphan, already present or inserted."""
    tables = TableFolder(spark, data_dir)
    page_ids = _merged_page_ids(tables)

    def audit_table(table: LinkTable) -> DataFrame:
        ledger = merge_links(
            tables.production.table(table.name),
            tables.newest(table.name),
            page_ids,
            table,
        )
        return audit_merge(ledger).select(lit(table.name).alias("table_name"), "*")

    return union_all(map(audit_table, LINK_TABLES))


LINK_LOAD_AUDIT_SQL = select(
    " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name,
            (SELECT count(*) FROM newest_{table.name}) AS rows_in,
            (SELECT count(*) FROM newest_{table.name} WHERE {" IS NULL OR ".join(table.key)} IS NULL) AS defaulted,
            (SELECT count(*) FROM newest_{table.name} WHERE strlen({table.title}) > 255) AS clipped,
            (SELECT count(*) FROM newest_{table.name}) - count(*) AS repeats,
            count(*) FILTER (page_id IS NULL) AS orphans,
            count(page_id) FILTER (w.{table.source} IS NOT NULL) AS present,
            count(page_id) FILTER (w.{table.source} IS NULL) AS inserted
        FROM (SELECT DISTINCT * FROM newest_clean_{table.name}) s
        LEFT JOIN (SELECT DISTINCT * FROM wiki_{table.name}) w USING ({", ".join(table.key)})
        LEFT JOIN merged_page ON page_id = s.{table.source}""" for table in LINK_TABLES
    ),
    MERGED_TABLE_CTES,
)


def touched_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged page's timestamp, returning the raw bytes as hex for invalid values."""
    parsed = (
        TableFolder(spark, data_dir)
        .staged("page")
        .withColumn("touched", parse_stamp(col("page_touched")))
    )
    invalid_hex = when(col("touched").isNull(), F.hex("page_touched"))
    return parsed.select(
        "dump_date", "page_id", "touched", invalid_hex.alias("bad_hex")
    )


TOUCHED_PARSE_SQL = f"""
    SELECT dump_date, page_id, {parse_timestamp_sql("page_touched")} AS touched,
        CASE WHEN touched IS NULL THEN hex(page_touched) END AS bad_hex
    FROM stg_page"""


def staged_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged page rows that a load would reject from each snapshot, with the rejection reason."""
    validated = with_page_reject_reason(
        TableFolder(spark, data_dir).staged("page"), within=["dump_date"]
    )
    return validated.filter(col("reason").isNotNull()).select(
        "dump_date", "page_id", *PAGE_NAME_COLUMNS, "reason"
    )


STAGED_PAGE_REJECTS_SQL = select(
    "SELECT dump_date, page_id, page_namespace, page_title, reason FROM by_name WHERE reason IS NOT NULL",
    f"""by_row AS (
        SELECT *, {parse_timestamp_sql("page_touched")} AS touched,
            CASE WHEN page_id IS NULL OR page_namespace IS NULL OR page_title IS NULL THEN 'null_key'
                WHEN strlen(page_title) > 255 THEN 'long_title' WHEN touched IS NULL THEN 'bad_stamp' END AS row_reason
        FROM stg_page
    ),
    by_id AS (
        SELECT *, coalesce(row_reason, CASE WHEN row_number() OVER (
            PARTITION BY dump_date, row_reason, page_id ORDER BY touched DESC, page_namespace, page_title
        ) > 1 THEN 'repeated_id' END) AS id_reason FROM by_row
    ),
    by_name AS (
        SELECT *, coalesce(id_reason, CASE WHEN row_number() OVER (
            PARTITION BY dump_date, id_reason, page_namespace, page_title ORDER BY touched DESC, page_id
        ) > 1 THEN 'repeated_name' END) AS reason FROM by_id
    )""",
)


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, growth and invalid values per staging table and snapshot.

    Used to detect an incomplete snapshot before loading it.
    """
    tables = TableFolder(spark, data_dir)
    return profile_snapshots({name: tables.staged(name) for name in STAGING_TABLES})


SNAPSHOT_HEALTH_SQL = select(
    """SELECT dump_date, table_name, count(null_key) AS row_count, count(*) FILTER (null_key) AS null_keys,
        count(*) FILTER (strlen(title) > 255) AS long_titles, count(*) FILTER (bad_stamp) AS bad_stamps,
        row_count / nullif(lag(row_count) OVER (PARTITION BY table_name ORDER BY dump_date), 0) - 1 AS growth
    FROM (SELECT DISTINCT dump_date, unnest(['page', 'pagelinks', 'categorylinks']) AS table_name FROM staged)
    LEFT JOIN staged USING (dump_date, table_name) GROUP BY 1, 2""",
    f"""staged (dump_date, table_name, null_key, title, bad_stamp) AS (
        SELECT dump_date, 'page', page_id IS NULL OR page_namespace IS NULL OR page_title IS NULL, page_title,
            {parse_timestamp_sql("page_touched")} IS NULL
        FROM stg_page
        UNION ALL
        SELECT dump_date, 'pagelinks', pl_from IS NULL OR pl_namespace IS NULL OR pl_title IS NULL, pl_title, false
        FROM stg_pagelinks
        UNION ALL
        SELECT dump_date, 'categorylinks', cl_from IS NULL OR cl_to IS NULL, cl_to, false FROM stg_categorylinks
    )""",
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in each snapshot that would violate production's primary and unique key constraints."""
    tables = TableFolder(spark, data_dir)
    return find_staged_key_violations(
        {name: tables.staged(name) for name in STAGING_TABLES}
    )


KEY_VIOLATIONS_SQL = """
    SELECT *, count(*) AS copies
    FROM (
        SELECT dump_date, 'pagelinks', pl_from, pl_namespace, pl_title
        FROM stg_pagelinks WHERE pl_from IS NOT NULL AND pl_namespace IS NOT NULL AND pl_title IS NOT NULL
        UNION ALL SELECT dump_date, 'page_id', page_id, NULL, NULL FROM stg_page WHERE page_id IS NOT NULL
        UNION ALL SELECT dump_date, 'page_name', NULL, page_namespace, page_title
        FROM stg_page WHERE page_namespace IS NOT NULL AND page_title IS NOT NULL
        UNION ALL SELECT dump_date, 'categorylinks', cl_from, NULL, cl_to
        FROM stg_categorylinks WHERE cl_from IS NOT NULL AND cl_to IS NOT NULL
    ) keyed (dump_date, key_name, key_id, key_namespace, key_title)
    GROUP BY ALL HAVING count(*) > 1"""


def sortkey_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the distinct sort keys of the latest staged memberships, returning null for invalid UTF-8."""
    key = col("cl_sortkey")
    counts = (
        TableFolder(spark, data_dir)
        .newest("categorylinks")
        .filter(key.isNotNull())
        .groupBy(key)
        .count()
    )
    return counts.select(F.hex(key), utf8_or_null(key), "count").toDF(
        "sortkey_hex", "sortkey", "row_count"
    )


SORTKEY_DECODE_SQL = select(
    """SELECT hex(cl_sortkey) AS sortkey_hex, try(decode(cl_sortkey)) AS sortkey, count(*) AS row_count
    FROM newest_categorylinks WHERE cl_sortkey IS NOT NULL GROUP BY cl_sortkey""",
    LATEST_SNAPSHOT_CTES,
)


def _build_page_ledger(tables: TableFolder) -> DataFrame:
    return upsert_pages(tables.pages, clean_pages(tables.newest("page")))


def _merged_page_ids(tables: TableFolder) -> DataFrame:
    return materialize(_build_page_ledger(tables).filter(col("kept")).select("page_id"))


def _commit_pages(tables: TableFolder, policy: Policy) -> Version:
    draft = create_production_draft(tables)
    load_pages(draft, tables.newest("page"), policy)
    check_tables(draft, ["page"])
    return draft.commit()


def _commit_links(tables: TableFolder, table: LinkTable) -> DataFrame:
    draft = create_production_draft(tables)
    load_pages(draft, tables.newest("page"))
    load_links(draft, tables.newest(table.name), table)
    return draft.commit().table(table.name)
