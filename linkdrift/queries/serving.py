"""Queries that replay request logs against the read service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkdrift.frames import union_all
from linkdrift.functions.rendering import stringify, tab_separated
from linkdrift.operators.outdatedness import compute_page_gaps
from linkdrift.queries.sql_parts import WIKI_RESULT_CTES, select
from linkdrift.queries.workspace import create_published_warehouse
from linkdrift.serving.lookup import answer_lookups, explain_misses
from linkdrift.serving.request_log import answer_requests, validate_requests
from linkdrift.serving.sql import SqlService, load_saved_query
from linkdrift.sources.tables import TableFolder

# Maps each SQL construct to the saved query that exercises it.
SAVED_FORMS = {
    "intersect": "linked_names",
    "except": "wanted_names",
    "distinct_pairs": "target_count",
    "right_join": "page_gaps",
    "inequality_join": "leader_rivals",
    "charset": "latin1_titles",
}


def category_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logged category lookups and answer them from the published rankings."""
    tables = TableFolder(spark, data_dir)
    requests = (
        tables.read("lookup_requests").select("request_id", "category").distinct()
    )
    return answer_lookups(
        requests,
        create_published_warehouse(tables)
        .production.latest()
        .table("categoryoutdated"),
    )


CATEGORY_LOOKUP_BATCH_SQL = select(
    """SELECT DISTINCT request_id, category,
        CASE WHEN category IS NULL THEN 'invalid' WHEN page_id IS NULL THEN 'not_found' ELSE 'found' END AS status,
        page_id, page_namespace, page_title, page_outdatedness
    FROM lookup_requests LEFT JOIN wiki_rankings USING (category)""",
    WIKI_RESULT_CTES,
)


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup misses by category and reason, including those caused by the top-ten limit."""
    tables = TableFolder(spark, data_dir)
    published_version = create_published_warehouse(tables).production.latest()
    inputs = map(
        published_version.table,
        ("categoryoutdated", "categorylinks", "pageoutdatedness"),
    )
    return explain_misses(tables.read("lookup_requests"), *inputs)


LOOKUP_MISS_REPORT_SQL = select(
    """SELECT category,
        CASE WHEN category IN (SELECT category FROM wiki_ranked) THEN 'outside_top_ten'
            WHEN category IN (SELECT cl_to FROM wiki_categorylinks) THEN 'no_outdated_member'
            ELSE 'unknown' END AS reason,
        count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested
    FROM lookup_requests ANTI JOIN wiki_rankings USING (category) WHERE category IS NOT NULL GROUP BY 1, 2""",
    WIKI_RESULT_CTES,
)


def select_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the SQL requests for the read-only service and report the reason for each rejection."""
    return validate_requests(TableFolder(spark, data_dir).read("sql_requests"))


def select_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL requests against the five published tables and return all result rows as text."""
    tables = TableFolder(spark, data_dir)
    service = SqlService.of(create_published_warehouse(tables).production.latest())
    return answer_requests(service, tables.read("sql_requests"))


def select_service_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run set operations, distinct pairs, right and inequality joins and charset conversion through the service."""
    service = SqlService.of(
        create_published_warehouse(TableFolder(spark, data_dir)).production.latest()
    )
    return union_all(
        tab_separated(service.select(load_saved_query(query_name))).select(
            lit(form).alias("form"), "row_text"
        )
        for form, query_name in SAVED_FORMS.items()
    )


SELECT_SERVICE_FORMS_SQL = select(
    """SELECT 'intersect' AS form, concat_ws(chr(9), pl_namespace, pl_title) AS row_text
    FROM targets SEMI JOIN wiki_page ON page_namespace = pl_namespace AND page_title = pl_title
    UNION ALL SELECT 'except', concat_ws(chr(9), pl_namespace, pl_title)
    FROM targets ANTI JOIN wiki_page ON page_namespace = pl_namespace AND page_title = pl_title
    UNION ALL SELECT 'distinct_pairs', CAST(count(*) AS VARCHAR) FROM targets
    UNION ALL SELECT 'right_join', concat_ws(chr(9), page_id, coalesce(CAST(page_behind AS VARCHAR), 'NULL'))
    FROM wiki_page LEFT JOIN wiki_outdated USING (page_id)
    UNION ALL SELECT 'inequality_join',
        concat_ws(chr(9), category, (SELECT count(*) FROM wiki_outdated WHERE page_behind >= page_outdatedness))
    FROM wiki_rankings
    UNION ALL SELECT 'charset', concat_ws(chr(9), page_id,
        array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(page_title), '..')], ''))
    FROM wiki_page WHERE strlen(page_title) > length(page_title)""",
    WIKI_RESULT_CTES,
    "targets AS (SELECT DISTINCT pl_namespace, pl_title FROM wiki_pagelinks)",
)


def stringify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page with its outdatedness, with all columns in the read service's string format."""
    tables = TableFolder(spark, data_dir)
    return stringify(compute_page_gaps(tables.pages, tables.links))


STRINGIFY_ROWS_SQL = select(
    """SELECT CAST(page_id AS VARCHAR) AS page_id, CAST(page_namespace AS VARCHAR) AS page_namespace, page_title,
        replace(strftime(page_touched, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS page_touched,
        CAST(page_behind AS VARCHAR) AS page_behind
    FROM wiki_page LEFT JOIN wiki_outdated USING (page_id)""",
    WIKI_RESULT_CTES,
)
