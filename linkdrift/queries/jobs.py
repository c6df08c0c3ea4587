"""The monthly refresh job, its individual stages and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from linkdrift.frames import union_all
from linkdrift.operators.outdatedness import find_outdated_pages, diff_outdatedness
from linkdrift.plans.loading import build_load_report
from linkdrift.plans.policy import Policy
from linkdrift.plans.publishing import compare_versions
from linkdrift.plans.refresh import (
    backfill,
    load,
    postprocess,
    prepare_refresh,
    get_ranking_history,
    refresh,
    rollback,
)
from linkdrift.queries.sql_dump import PARSED_DUMP_CTES
from linkdrift.queries.sql_parts import (
    MERGED_TABLE_CTES,
    LATEST_SNAPSHOT_CTES,
    WIKI_RESULT_CTES,
    build_cleaning_ctes,
    merged,
    build_result_ctes,
    select,
)
from linkdrift.queries.workspace import (
    create_empty_warehouse,
    create_loaded_warehouse,
    create_published_warehouse,
    restore_dump,
    create_version_with_outdatedness,
)
from linkdrift.schema import BASE_TABLES, PUBLISHED_TABLES, UNIQUE_KEYS
from linkdrift.sources.tables import TableFolder, get_snapshot_dates

_NO_TABLES = """
    no_page AS (FROM wiki_page LIMIT 0),
    no_pagelinks AS (FROM wiki_pagelinks LIMIT 0),
    no_categorylinks AS (FROM wiki_categorylinks LIMIT 0)"""


def page_outdatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild `pageoutdatedness`: for each page, the largest time gap to an older page that it links to."""
    return create_version_with_outdatedness(TableFolder(spark, data_dir)).table(
        "pageoutdatedness"
    )


PAGE_OUTDATEDNESS_SQL = select("FROM wiki_outdated", WIKI_RESULT_CTES)


def category_outdated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both result tables and return the most outdated page in each of the ten largest categories with one."""
    return (
        create_published_warehouse(TableFolder(spark, data_dir))
        .production.latest()
        .table("categoryoutdated")
    )


CATEGORY_OUTDATED_SQL = select("FROM wiki_rankings", WIKI_RESULT_CTES)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job end to end against the production tables, from gzip dump to published rankings."""
    tables = TableFolder(spark, data_dir)
    return refresh(create_loaded_warehouse(tables), restore_dump(tables)).table(
        "categoryoutdated"
    )


MONTHLY_REFRESH_SQL = select(
    "FROM merged_rankings",
    PARSED_DUMP_CTES,
    build_cleaning_ctes("dumped"),
    merged("merged", "wiki", "dumped"),
    build_result_ctes("merged"),
)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job on an empty warehouse and return the published `pageoutdatedness`."""
    return refresh(
        create_empty_warehouse(spark), restore_dump(TableFolder(spark, data_dir))
    ).table("pageoutdatedness")


INITIAL_LOAD_SQL = select(
    "FROM first_outdated",
    PARSED_DUMP_CTES,
    build_cleaning_ctes("dumped"),
    _NO_TABLES,
    merged("first", "no", "dumped"),
    build_result_ctes("first"),
)


def load_staged_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest staged snapshot into the base tables in a single load and report row changes per table."""
    tables = TableFolder(spark, data_dir)
    return build_load_report(
        load(create_loaded_warehouse(tables), tables.newest_snapshot())
    )


LOAD_STAGED_SNAPSHOT_SQL = select(
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(b.{key[0]}) AS rows_before, count(*) - rows_before AS rows_added,
            count(*) FILTER (b.{key[0]} = a.{key[0]} AND b <> a) AS rows_changed,
            count(*) - count(a.{key[0]}) AS rows_removed, count(a.{key[0]}) AS rows_after
        FROM (SELECT DISTINCT * FROM wiki_{table}) b FULL JOIN merged_{table} a USING ({", ".join(key)})"""
        for table, (key, *_) in UNIQUE_KEYS.items()
        if table in BASE_TABLES
    ),
    MERGED_TABLE_CTES,
)


def postprocess_staged_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest staged snapshot, publish all five tables, and return `pageoutdatedness`."""
    tables = TableFolder(spark, data_dir)
    return postprocess(create_loaded_warehouse(tables), tables.newest_snapshot()).table(
        "pageoutdatedness"
    )


POSTPROCESS_STAGED_SNAPSHOT_SQL = select(
    "FROM merged_outdated", MERGED_TABLE_CTES, build_result_ctes("merged")
)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rankings visible to readers when a refresh stops before publishing, and after it restarts."""
    tables = TableFolder(spark, data_dir)
    warehouse = create_published_warehouse(tables)
    snapshot = tables.newest_snapshot()
    prepare_refresh(warehouse, snapshot)
    versions = {"stopped": warehouse.production.latest()}
    postprocess(warehouse, snapshot)
    versions["restarted"] = warehouse.production.latest()
    return union_all(
        version.table("categoryoutdated").select(lit(phase).alias("phase"), "*")
        for phase, version in versions.items()
    )


REFRESH_RESTART_SQL = select(
    "SELECT 'stopped' AS phase, * FROM wiki_rankings UNION ALL SELECT 'restarted', * FROM merged_rankings",
    WIKI_RESULT_CTES,
    MERGED_TABLE_CTES,
    build_result_ctes("merged"),
)


def refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, roll back, then apply the oldest snapshot, comparing each published version with the initial one."""
    tables = TableFolder(spark, data_dir)
    warehouse = create_published_warehouse(tables, copy=True)
    baseline = warehouse.production.latest()
    versions = {}
    postprocess(warehouse, tables.newest_snapshot())
    versions["refreshed"] = warehouse.production.latest()
    rollback(warehouse, baseline.number)
    versions["restored"] = warehouse.production.latest()
    postprocess(
        warehouse,
        tables.snapshot(min(get_snapshot_dates(tables.staged("page")), default=None)),
    )
    versions["resumed"] = warehouse.production.latest()
    return compare_versions(baseline, versions).withColumnRenamed("label", "phase")


REFRESH_ROLLBACK_SQL = select(
    " UNION ALL ".join(
        f"""SELECT '{phase}' AS phase, '{name}' AS table_name,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM {state}_{table})) AS row_count,
            (SELECT count(*) FROM (FROM {state}_{table} EXCEPT FROM wiki_{table})) AS rows_added,
            (SELECT count(*) FROM (FROM wiki_{table} EXCEPT FROM {state}_{table})) AS rows_removed"""
        for phase, state in {
            "refreshed": "merged",
            "restored": "wiki",
            "resumed": "resumed",
        }.items()
        for name, table in zip(PUBLISHED_TABLES, [*BASE_TABLES, "outdated", "rankings"])
    ),
    WIKI_RESULT_CTES,
    MERGED_TABLE_CTES,
    build_result_ctes("merged"),
    *(
        f"oldest_{table} AS (FROM stg_{table} WHERE dump_date = (SELECT min(dump_date) FROM stg_page))"
        for table in BASE_TABLES
    ),
    build_cleaning_ctes("oldest"),
    merged("resumed", "wiki", "oldest"),
    build_result_ctes("resumed"),
)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged snapshots in order, and return the rankings published for each."""
    tables = TableFolder(spark, data_dir)
    warehouse = create_loaded_warehouse(tables)
    backfill(warehouse, get_snapshot_dates(tables.staged("page")), tables.snapshot)
    return get_ranking_history(warehouse)


def mirror_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with deletes enabled and count rows added and removed per table. An updated row counts as both."""
    tables = TableFolder(spark, data_dir)
    version = postprocess(
        create_loaded_warehouse(tables), tables.newest_snapshot(), Policy(prune=True)
    )
    base_counts = build_load_report(version).select(
        "table_name",
        (col("rows_added") + col("rows_changed")).alias("rows_added"),
        (col("rows_removed") + col("rows_changed")).alias("rows_removed"),
        "rows_after",
    )
    new_outdatedness = version.table("pageoutdatedness")
    changes = diff_outdatedness(
        find_outdated_pages(tables.pages, tables.links), new_outdatedness
    )
    derived_counts = changes.unionByName(
        new_outdatedness, allowMissingColumns=True
    ).agg(
        lit("pageoutdatedness"),
        count("new_behind"),
        count("old_behind"),
        count("page_behind"),
    )
    return base_counts.union(derived_counts)


MIRROR_REFRESH_SQL = select(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name,
            (SELECT count(*) FROM (FROM mirror_{table} EXCEPT FROM wiki_{table})) AS rows_added,
            (SELECT count(*) FROM (FROM wiki_{table} EXCEPT FROM mirror_{table})) AS rows_removed,
            (SELECT count(*) FROM mirror_{table}) AS rows_after"""
        for name, table in [
            *zip(BASE_TABLES, BASE_TABLES),
            ("pageoutdatedness", "outdated"),
        ]
    ),
    WIKI_RESULT_CTES,
    LATEST_SNAPSHOT_CTES,
    _NO_TABLES,
    merged("mirror", "no", "newest"),
    build_result_ctes("mirror"),
)
