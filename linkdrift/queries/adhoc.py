"""The saved ad-hoc queries (`serving/saved`), each run as a single SQL string through the read-only SQL service."""

from pyspark.sql import DataFrame, SparkSession

from linkdrift.operators.categories import rank_categories
from linkdrift.operators.outdatedness import find_outdated_pages
from linkdrift.queries.sql_parts import SUBCATEGORIES_CTE, WIKI_RESULT_CTES, select
from linkdrift.serving.sql import SqlService, load_saved_query
from linkdrift.sources.scratch import materialize_if_large, new_scratch_folder
from linkdrift.sources.tables import TableFolder


def adhoc_title_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse page titles into readable components."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("title_profile")
    )


ADHOC_TITLE_PROFILE_SQL = """
    SELECT page_id,
        CASE WHEN page_namespace = 0 THEN 'article' WHEN page_namespace = 14 THEN 'category'
            WHEN page_namespace > 0 AND page_namespace % 2 = 1 THEN 'talk' ELSE 'other' END AS kind,
        replace(page_title, '_', ' ') AS display_title, split_part(page_title, '/', 1) AS base_title,
        nullif(regexp_extract(page_title, '_[(]([^()]+)[)]$', 1), '') AS qualifier,
        CAST(length(page_title) AS INT) AS title_chars, CAST(strlen(page_title) AS INT) AS title_bytes
    FROM wiki_page"""


def adhoc_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter pages by namespace, time range and title pattern."""
    return _create_sql_service(spark, data_dir).select(load_saved_query("title_search"))


ADHOC_TITLE_SEARCH_SQL = """
    SELECT * FROM wiki_page
    WHERE page_namespace IN (0, 4, 14) AND page_touched BETWEEN '2023-01-01 00:00:00' AND '2023-12-31 23:59:59'
        AND NOT contains(page_title, '/') AND regexp_matches(page_title, '^History_of_|^List_of_|%|[0-9]{4}')"""


def adhoc_page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's outgoing links, red links, incoming links and categories."""
    return _create_sql_service(spark, data_dir).select(load_saved_query("page_degrees"))


ADHOC_PAGE_DEGREES_SQL = """
    SELECT page_id,
        (SELECT count(*) FROM wiki_pagelinks WHERE pl_from = p.page_id) AS out_links,
        (SELECT count(*) FROM wiki_pagelinks
            ANTI JOIN wiki_page t ON t.page_namespace = pl_namespace AND t.page_title = pl_title
            WHERE pl_from = p.page_id) AS red_out,
        (SELECT count(*) FROM wiki_pagelinks
            WHERE pl_namespace = p.page_namespace AND pl_title = p.page_title) AS in_links,
        (SELECT count(*) FROM wiki_categorylinks WHERE cl_from = p.page_id) AS categories
    FROM wiki_page p"""


def adhoc_maintenance_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned, dead-end and uncategorized articles."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("maintenance_lists")
    )


ADHOC_MAINTENANCE_LISTS_SQL = select(
    """SELECT page_id, 'lonely' AS problem, page_title FROM articles ANTI JOIN proper ON target_id = page_id
    UNION ALL SELECT page_id, 'dead_end', page_title FROM articles ANTI JOIN proper ON source_id = page_id
    UNION ALL
    SELECT page_id, 'uncategorized', page_title FROM articles ANTI JOIN wiki_categorylinks ON cl_from = page_id""",
    WIKI_RESULT_CTES,
    "articles AS (FROM wiki_page WHERE page_namespace = 0), proper AS (FROM wiki_edges WHERE source_id <> target_id)",
)


def adhoc_namespace_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links by source and target namespace, with exact distinct counts."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("namespace_matrix")
    )


ADHOC_NAMESPACE_MATRIX_SQL = """
    SELECT s.page_namespace AS source_namespace, pl_namespace AS target_namespace, count(*) AS links,
        count(DISTINCT pl_from) AS sources, count(DISTINCT pl_title) AS targets,
        count(DISTINCT pl_title) FILTER (
            NOT EXISTS (FROM wiki_page t WHERE t.page_namespace = pl_namespace AND t.page_title = pl_title)
        ) AS red_targets
    FROM wiki_pagelinks JOIN wiki_page s ON s.page_id = pl_from GROUP BY 1, 2"""


def adhoc_page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each page's categories into a delimited string."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("page_categories")
    )


ADHOC_PAGE_CATEGORIES_SQL = """
    SELECT page_id, string_agg(cl_to, '|' ORDER BY cl_to) AS category_list, count(*) AS category_count
    FROM wiki_page JOIN wiki_categorylinks ON cl_from = page_id GROUP BY 1"""


def adhoc_freshness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outdatedness by namespace and year last touched, with subtotals."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("freshness_rollup")
    )


ADHOC_FRESHNESS_ROLLUP_SQL = select(
    """SELECT CAST(2 - grouping(page_namespace) - grouping(touched_year) AS INT) AS group_level,
        page_namespace, touched_year, count(*) AS pages, count(page_behind) AS outdated,
        avg(page_behind) AS mean_behind, stddev_pop(page_behind) AS stddev_behind
    FROM (SELECT *, CAST(year(page_touched) AS INT) AS touched_year FROM wiki_page)
    LEFT JOIN wiki_outdated USING (page_id)
    GROUP BY ROLLUP (page_namespace, touched_year) HAVING pages > 0""",
    WIKI_RESULT_CTES,
)


def adhoc_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most outdated pages per category, each with its margin over the next-ranked page."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("category_leaders")
    )


ADHOC_CATEGORY_LEADERS_SQL = select(
    """SELECT a.category, CAST(a.place AS INT) AS place, a.page_id, a.page_outdatedness AS page_behind,
        a.page_outdatedness - b.page_outdatedness AS lead_seconds
    FROM wiki_ranked a LEFT JOIN wiki_ranked b ON b.category = a.category AND b.place = a.place + 1
    WHERE a.place <= 3""",
    WIKI_RESULT_CTES,
)


def adhoc_touch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by date last touched, with rolling and cumulative totals."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("touch_calendar")
    )


ADHOC_TOUCH_CALENDAR_SQL = select(
    """SELECT a.day AS touched_date, CAST(date_trunc('week', a.day) AS DATE) AS week_start, a.pages,
        CAST(sum(b.pages) FILTER (a.day - b.day < 7) AS BIGINT) AS pages_7d,
        CAST(sum(b.pages) AS BIGINT) AS pages_to_date,
        CAST(min(nullif(a.day - b.day, 0)) AS INT) AS days_since_previous
    FROM days a JOIN days b ON b.day <= a.day GROUP BY a.day, a.pages""",
    "days AS (SELECT CAST(page_touched AS DATE) AS day, count(*) AS pages FROM wiki_page GROUP BY 1)",
)


def adhoc_outdated_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the most outdated pages and return rows 51 to 100."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("outdated_paging"), {"rows": 50, "skipped": 50}
    )


ADHOC_OUTDATED_PAGING_SQL = select(
    """SELECT row_number() OVER (ORDER BY page_behind DESC, page_id) AS place, page_id, page_namespace, page_title,
        page_behind, page_behind // 86400 AS behind_days, page_behind % 86400 AS rest_seconds
    FROM wiki_outdated JOIN wiki_page USING (page_id) QUALIFY place BETWEEN 51 AND 100""",
    WIKI_RESULT_CTES,
)


def adhoc_category_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify categories as in use, wanted or unused."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("category_status")
    )


ADHOC_CATEGORY_STATUS_SQL = select(
    """SELECT *, 'in_use' AS status FROM (FROM described INTERSECT FROM filled)
    UNION ALL SELECT *, 'wanted' FROM (FROM filled EXCEPT FROM described)
    UNION ALL SELECT *, 'unused' FROM (FROM described EXCEPT FROM filled)""",
    "described AS (SELECT page_title AS category FROM wiki_page WHERE page_namespace = 14)",
    "filled AS (SELECT cl_to FROM wiki_categorylinks)",
)


def adhoc_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the category tree from its root to a depth of four."""
    output_dir = new_scratch_folder(spark, "subcategories")
    params = {"root": "All_topics"}
    return _create_sql_service(spark, data_dir).export(
        load_saved_query("subcategories"), output_dir, params
    )


ADHOC_SUBCATEGORIES_SQL = select(
    """SELECT category, min(depth) AS depth, (SELECT count(*) FROM wiki_categorylinks WHERE cl_to = category) AS members
    FROM tree GROUP BY category""",
    SUBCATEGORIES_CTE,
    """tree (category, depth) AS (
        SELECT 'All_topics', 0
        UNION SELECT child, depth + 1 FROM tree JOIN subcategories ON parent = category WHERE depth < 4
    )""",
)


def adhoc_category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose outdatedness is more than twice their category's mean."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("category_outliers")
    )


ADHOC_CATEGORY_OUTLIERS_SQL = select(
    """SELECT category, page_id, page_outdatedness AS page_behind, avg(page_outdatedness) OVER peers AS category_mean
    FROM wiki_ranked WINDOW peers AS (PARTITION BY category)
    QUALIFY page_outdatedness * count(*) OVER peers > 2 * sum(page_outdatedness) OVER peers""",
    WIKI_RESULT_CTES,
)


def adhoc_overdue_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages per namespace at or above each outdatedness threshold."""
    return _create_sql_service(spark, data_dir).select(
        load_saved_query("overdue_thresholds")
    )


ADHOC_OVERDUE_THRESHOLDS_SQL = select(
    """SELECT page_namespace, limit_days, count(*) FILTER (page_behind >= limit_days * 86400) AS pages,
        pages / count(*) AS share
    FROM (SELECT *, unnest([1, 7, 30, 365, 1825]) AS limit_days FROM wiki_page LEFT JOIN wiki_outdated USING (page_id))
    GROUP BY 1, 2""",
    WIKI_RESULT_CTES,
)


def adhoc_link_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each page's outgoing links as one JSON document."""
    return _create_sql_service(spark, data_dir).select(load_saved_query("link_json"))


ADHOC_LINK_JSON_SQL = select(
    """SELECT page_id,
        printf('{"id":%d,"namespace":%d,"targets":[%s]}', page_id, page_namespace,
            string_agg(target_id, ',' ORDER BY target_id)) AS doc,
        min(target_id) AS first_target
    FROM wiki_edges JOIN wiki_page ON page_id = source_id GROUP BY page_id, page_namespace""",
    WIKI_RESULT_CTES,
)


def _create_sql_service(spark: SparkSession, data_dir: str) -> SqlService:
    """Create a SQL service over a folder's production tables. Result tables are computed lazily on first read."""
    tables = TableFolder(spark, data_dir)

    def resolve_table(name: str) -> DataFrame:
        if name == "pageoutdatedness":
            return materialize_if_large(find_outdated_pages(tables.pages, tables.links))
        if name == "categoryoutdated":
            return rank_categories(
                tables.memberships, resolve_table("pageoutdatedness"), tables.pages
            )
        return tables.production.table(name)

    return SqlService(spark, resolve_table)
