"""Reports on how the wiki changes from month to month."""

from pyspark.sql import DataFrame, SparkSession

from linkdrift.operators import history
from linkdrift.plans.incremental import update_outdatedness
from linkdrift.plans.loading import load_links, load_pages
from linkdrift.queries.sql_parts import (
    MERGED_TABLE_CTES,
    LATEST_SNAPSHOT_CTES,
    WIKI_RESULT_CTES,
    build_cleaning_ctes,
    build_result_ctes,
    select,
    parse_timestamp_sql,
)
from linkdrift.queries.workspace import (
    write_and_read_back,
    create_version_with_outdatedness,
)
from linkdrift.schema import CATEGORYLINKS, PAGELINKS
from linkdrift.sources.tables import TableFolder

_PAGE_VERSIONS = f"""
    days AS (
        SELECT dump_date, row_number() OVER by_date AS n, lead(dump_date) OVER by_date AS next_day
        FROM (SELECT DISTINCT dump_date FROM stg_page) WINDOW by_date AS (ORDER BY dump_date)
    ),
    versions AS (
        SELECT days.*, page_id, page_namespace, page_title, {parse_timestamp_sql("page_touched")} AS touched
        FROM stg_page JOIN days USING (dump_date)
        WHERE page_id IS NOT NULL AND page_namespace IS NOT NULL AND page_title IS NOT NULL AND touched IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY n, page_id ORDER BY touched DESC, page_namespace, page_title) = 1
    )"""


def snapshot_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page change log by comparing consecutive full snapshots."""
    return history.detect_page_changes(TableFolder(spark, data_dir).staged("page"))


SNAPSHOT_PAGE_CHANGES_SQL = select(
    """SELECT coalesce(b.dump_date, a.next_day) AS dump_date, coalesce(a.page_id, b.page_id) AS page_id,
        CASE WHEN a.page_id IS NULL THEN 'created' WHEN b.page_id IS NULL THEN 'deleted'
            WHEN a.page_namespace <> b.page_namespace OR a.page_title <> b.page_title THEN 'moved'
            WHEN a.touched <> b.touched THEN 'touched' END AS change_type,
        a.page_namespace AS old_namespace, a.page_title AS old_title,
        b.page_namespace AS new_namespace, b.page_title AS new_title
    FROM (FROM versions WHERE next_day IS NOT NULL) a
    FULL JOIN (FROM versions WHERE n > 1) b ON b.page_id = a.page_id AND b.dump_date = a.next_day
    WHERE change_type IS NOT NULL""",
    _PAGE_VERSIONS,
)


def page_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table of page names and their validity periods."""
    return write_and_read_back(
        "page_name_history",
        history.build_name_history(TableFolder(spark, data_dir).staged("page")),
    )


PAGE_NAME_HISTORY_SQL = select(
    """SELECT page_id, min(dump_date) AS valid_from, last(next_day ORDER BY n) AS valid_to, page_namespace, page_title,
        max(touched) AS last_touched
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY page_id, page_namespace, page_title ORDER BY n) AS run
        FROM versions
    )
    GROUP BY page_id, page_namespace, page_title, run""",
    _PAGE_VERSIONS,
)


def stamp_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages whose timestamp is earlier than in a previous snapshot.

    Loads accept these timestamps, which makes the pages linking to them appear more outdated.
    """
    return history.find_backdated_pages(TableFolder(spark, data_dir).staged("page"))


STAMP_REGRESSIONS_SQL = select(
    """SELECT b.dump_date, b.page_id, b.touched AS page_touched, max(a.touched) AS latest_known,
        date_sub('second', b.touched, latest_known) AS seconds_back
    FROM versions a JOIN versions b ON a.page_id = b.page_id AND a.n < b.n AND a.touched > b.touched
    GROUP BY 1, 2, 3""",
    _PAGE_VERSIONS,
)


def link_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and retained links per page between consecutive snapshots."""
    return history.compute_link_churn(
        TableFolder(spark, data_dir).staged("pagelinks"), PAGELINKS, by="pl_from"
    )


LINK_CHURN_SQL = select(
    """SELECT dump_date, pl_from, count(*) FILTER (a.pl_from IS NULL) AS added,
        count(*) FILTER (b.pl_from IS NULL) AS removed, count(*) - added - removed AS kept
    FROM (SELECT next_day AS dump_date, pl_from, pl_namespace, pl_title FROM links JOIN days USING (dump_date)) a
    FULL JOIN links b USING (dump_date, pl_from, pl_namespace, pl_title)
    WHERE dump_date > (SELECT min(dump_date) FROM days) GROUP BY 1, 2 HAVING added + removed > 0""",
    "days AS (SELECT dump_date, lead(dump_date) OVER (ORDER BY dump_date) AS next_day FROM stg_pagelinks GROUP BY 1)",
    """links AS (
        SELECT DISTINCT dump_date, pl_from, pl_namespace, pl_title FROM stg_pagelinks
        WHERE pl_from IS NOT NULL AND pl_namespace IS NOT NULL AND pl_title IS NOT NULL
    )""",
)


def membership_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count membership changes per category between consecutive snapshots. Only additions reach production."""
    staged = TableFolder(spark, data_dir).staged("categorylinks")
    return history.compute_link_churn(
        staged, CATEGORYLINKS, by="cl_to"
    ).withColumnRenamed("cl_to", "category")


MEMBERSHIP_CHURN_SQL = select(
    """SELECT dump_date, cl_to AS category, count(*) FILTER (a.cl_from IS NULL) AS added,
        count(*) FILTER (b.cl_from IS NULL) AS removed, count(*) - added - removed AS kept
    FROM (SELECT next_day AS dump_date, cl_from, cl_to FROM members JOIN days USING (dump_date)) a
    FULL JOIN members b USING (dump_date, cl_from, cl_to)
    WHERE dump_date > (SELECT min(dump_date) FROM days) GROUP BY 1, 2 HAVING added + removed > 0""",
    """days AS (
        SELECT dump_date, lead(dump_date) OVER (ORDER BY dump_date) AS next_day FROM stg_categorylinks GROUP BY 1
    ),
    members AS (
        SELECT DISTINCT dump_date, cl_from, cl_to FROM stg_categorylinks WHERE cl_from IS NOT NULL AND cl_to IS NOT NULL
    )""",
)


def dead_link_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages whose outdatedness is inflated by links removed from the wiki but still in production."""
    tables = TableFolder(spark, data_dir)
    return history.compute_removed_link_impact(
        tables.pages, tables.links, tables.newest("pagelinks")
    )


DEAD_LINK_IMPACT_SQL = select(
    """SELECT page_id, w.page_behind, coalesce(l.page_behind, 0) AS live_behind,
        (SELECT count(*) FROM wiki_pagelinks NATURAL ANTI JOIN live_pagelinks WHERE pl_from = w.page_id) AS dead_links
    FROM wiki_outdated w LEFT JOIN live_outdated l USING (page_id) WHERE live_behind < w.page_behind""",
    WIKI_RESULT_CTES,
    LATEST_SNAPSHOT_CTES,
    "live_page AS (FROM wiki_page), live_categorylinks AS (FROM wiki_categorylinks)",
    "live_pagelinks AS (FROM wiki_pagelinks INTERSECT SELECT * EXCLUDE (dump_date) FROM newest_clean_pagelinks)",
    build_result_ctes("live"),
)


def outdatedness_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot, incrementally update the stored `pageoutdatedness`, and return the changed rows."""
    tables = TableFolder(spark, data_dir)
    draft = create_version_with_outdatedness(tables).database.begin()
    load_pages(draft, tables.newest("page"))
    load_links(draft, tables.newest("pagelinks"), PAGELINKS)
    update_outdatedness(draft)
    return draft.commit().table("outdatedness_changes")


OUTDATEDNESS_CHANGES_SQL = select(
    """SELECT page_id,
        CASE WHEN a.page_behind IS NULL THEN 'insert' WHEN b.page_behind IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        a.page_behind AS old_behind, b.page_behind AS new_behind
    FROM wiki_outdated a FULL JOIN merged_outdated b USING (page_id) WHERE old_behind IS DISTINCT FROM new_behind""",
    WIKI_RESULT_CTES,
    MERGED_TABLE_CTES,
    build_result_ctes("merged"),
)


def outdatedness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly outdatedness per namespace, computed independently for each snapshot."""
    tables = TableFolder(spark, data_dir)
    return history.compute_namespace_trend(
        tables.staged("page"), tables.staged("pagelinks")
    )


OUTDATEDNESS_TREND_SQL = select(
    """SELECT dump_date, page_namespace, count(*) AS pages, count(behind) AS outdated, avg(behind) AS mean_behind,
        max(behind) AS max_behind
    FROM stg_clean_page LEFT JOIN (
        SELECT s.dump_date, s.page_id, max(date_sub('second', t.page_touched, s.page_touched)) AS behind
        FROM stg_clean_pagelinks l
        JOIN stg_clean_page s ON s.dump_date = l.dump_date AND s.page_id = pl_from
        JOIN stg_clean_page t
            ON t.dump_date = l.dump_date AND t.page_namespace = pl_namespace AND t.page_title = pl_title
        GROUP BY 1, 2 HAVING behind > 0
    ) USING (dump_date, page_id) GROUP BY 1, 2""",
    build_cleaning_ctes("stg"),
)
