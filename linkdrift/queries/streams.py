"""Queries that run a streaming job over a full input table and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from linkdrift.frames import union_all
from linkdrift.queries.sql_dump import PARSED_DUMP_CTES
from linkdrift.queries.sql_parts import (
    WIKI_RESULT_CTES,
    build_cleaning_ctes,
    build_result_ctes,
    select,
    parse_timestamp_sql,
)
from linkdrift.queries.workspace import (
    create_empty_database,
    create_production_draft,
    create_published_warehouse,
    restore_dump,
    create_version_with_outdatedness,
)
from linkdrift.schema import STAGING_TABLES
from linkdrift.sources.scratch import new_scratch_folder
from linkdrift.sources.tables import TableFolder
from linkdrift.streaming.batches import await_all
from linkdrift.streaming.dumps import StreamedStaging
from linkdrift.streaming.links import (
    append_new_links,
    track_category_ranking,
    track_outdatedness,
)
from linkdrift.streaming.lookups import (
    answer_lookup_stream,
    track_category_demand,
    get_trending_categories,
)
from linkdrift.streaming.pages import track_pages
from linkdrift.streaming.snapshots import announce_snapshot, refresh_on_arrival


def stream_dump_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage dump files as they arrive, and count rows per page id in the three staging tables."""
    staging = StreamedStaging(spark, new_scratch_folder(spark, "staging"))
    staging.watch(restore_dump(TableFolder(spark, data_dir))).awaitTermination()
    count_columns = {
        "page": "page_rows",
        "pagelinks": "link_rows",
        "categorylinks": "category_rows",
    }
    page_ids = union_all(
        staging.table(table).select(
            col(schema.names[0]).alias("page_id"), lit(table).alias("table_name")
        )
        for table, schema in STAGING_TABLES.items()
    )
    count_exprs = (
        count_if(col("table_name") == table).alias(name)
        for table, name in count_columns.items()
    )
    return page_ids.dropna().groupBy("page_id").agg(*count_exprs)


STREAM_DUMP_IMPORT_SQL = select(
    """SELECT page_id, count(*) FILTER (kind = 'page') AS page_rows, count(*) FILTER (kind = 'link') AS link_rows,
        count(*) FILTER (kind = 'category') AS category_rows
    FROM (
        SELECT page_id, 'page' AS kind FROM dumped_page
        UNION ALL SELECT pl_from, 'link' FROM dumped_pagelinks
        UNION ALL SELECT cl_from, 'category' FROM dumped_categorylinks
    ) WHERE page_id IS NOT NULL GROUP BY 1""",
    PARSED_DUMP_CTES,
)


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh production on each snapshot notification and return the latest published `pageoutdatedness`."""
    tables = TableFolder(spark, data_dir)
    warehouse = create_published_warehouse(tables)
    for dump_date, snapshot_size in tables.snapshot_sizes().items():
        announce_snapshot(warehouse, dump_date, snapshot_size)
    refresh_on_arrival(warehouse, tables.snapshot).awaitTermination()
    return warehouse.production.latest().table("pageoutdatedness")


def stream_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest name and timestamp of each page id from a stream of staged rows."""
    database = create_empty_database(spark)
    await_all(track_pages(TableFolder(spark, data_dir).stream("stg_page"), database))
    return database.latest().table("page_state")


STREAM_PAGE_STATE_SQL = f"""
    SELECT page_id, page_namespace, page_title, touched AS page_touched, dump_date,
        min(dump_date) OVER (PARTITION BY page_id) AS first_seen
    FROM (SELECT *, {parse_timestamp_sql("page_touched")} AS touched FROM stg_page)
    WHERE page_id IS NOT NULL AND page_namespace IS NOT NULL AND strlen(page_title) <= 255 AND touched IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY dump_date DESC, touched DESC, page_namespace, page_title
    ) = 1"""


def stream_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of links, append the new ones to production and return the appended rows."""
    tables = TableFolder(spark, data_dir)
    database = create_production_draft(tables).commit().database
    append_new_links(tables.stream("stg_pagelinks"), database).awaitTermination()
    return database.latest().appended("pagelinks")


STREAM_NEW_LINKS_SQL = select(
    """SELECT pl_from, pl_namespace, pl_title FROM stg_clean_pagelinks SEMI JOIN wiki_page ON page_id = pl_from
    EXCEPT FROM wiki_pagelinks""",
    build_cleaning_ctes("stg"),
)


def stream_outdatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update page outdatedness from a stream of links. `raised` flags pages whose outdatedness increased."""
    tables = TableFolder(spark, data_dir)
    base_version = create_version_with_outdatedness(tables)
    track_outdatedness(
        tables.stream("stg_pagelinks"), base_version.database
    ).awaitTermination()
    initial_gaps = base_version.table("pageoutdatedness").withColumnRenamed(
        "page_behind", "initial"
    )
    joined = (
        base_version.database.latest()
        .table("pageoutdatedness")
        .join(initial_gaps, "page_id", "left")
    )
    return joined.withColumn(
        "raised", ~col("page_behind").eqNullSafe(col("initial"))
    ).drop("initial")


STREAM_OUTDATEDNESS_SQL = select(
    """SELECT g.*, g.page_behind > coalesce(w.page_behind, 0) AS raised
    FROM grown_outdated g LEFT JOIN wiki_outdated w USING (page_id)""",
    WIKI_RESULT_CTES,
    build_cleaning_ctes("stg"),
    """grown_page AS (FROM wiki_page), grown_categorylinks AS (FROM wiki_categorylinks),
    grown_pagelinks AS (FROM wiki_pagelinks UNION SELECT pl_from, pl_namespace, pl_title FROM stg_clean_pagelinks)""",
    build_result_ctes("grown"),
)


def stream_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each category's size and most outdated page from a stream of memberships."""
    tables = TableFolder(spark, data_dir)
    database = create_version_with_outdatedness(tables).database
    track_category_ranking(
        tables.stream("stg_categorylinks"), database
    ).awaitTermination()
    return database.latest().table("category_ranking")


STREAM_CATEGORY_RANKING_SQL = select(
    """SELECT cl_to AS category, count(*) AS members,
        first(o.page_id ORDER BY page_behind DESC NULLS LAST, o.page_id) AS page_id,
        max(page_behind) AS page_outdatedness
    FROM (FROM wiki_categorylinks UNION SELECT cl_from, cl_to FROM stg_clean_categorylinks)
    JOIN wiki_page p ON p.page_id = cl_from LEFT JOIN wiki_outdated o ON o.page_id = cl_from GROUP BY 1""",
    WIKI_RESULT_CTES,
    build_cleaning_ctes("stg"),
)


def stream_lookup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of category lookups and return hourly counts of total, found, invalid and late requests."""
    tables = TableFolder(spark, data_dir)
    database = create_empty_database(spark)
    production = create_published_warehouse(tables).production
    answer_lookup_stream(
        tables.stream("lookup_requests"), production, database
    ).awaitTermination()
    return database.latest().table("lookup_hourly")


STREAM_LOOKUP_HOURLY_SQL = select(
    """SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests, count(page_id) AS found,
        count(*) FILTER (category IS NULL) AS invalid,
        count(*) FILTER (logged_at > requested_at + INTERVAL 1 HOUR) AS late
    FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN wiki_rankings USING (category) GROUP BY 1""",
    WIKI_RESULT_CTES,
)


def stream_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested categories in each one-day sliding window."""
    database = create_empty_database(spark)
    track_category_demand(
        TableFolder(spark, data_dir).stream("lookup_requests"), database
    ).awaitTermination()
    return get_trending_categories(database.latest())


STREAM_TRENDING_CATEGORIES_SQL = """
    SELECT window_start,
        CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, category) AS INT) AS place,
        category, count(*) AS requests
    FROM (
        SELECT category, time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM (SELECT DISTINCT * FROM lookup_requests)
        WHERE category IS NOT NULL AND logged_at <= requested_at + INTERVAL 1 HOUR
    )
    GROUP BY window_start, category QUALIFY place <= 5"""
