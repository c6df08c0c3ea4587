"""Registry of streaming jobs, mapping each job name to its source and warehouse destination."""

from pyspark.sql.streaming import StreamingQuery

from linkdrift.sources.tables import TableFolder
from linkdrift.sources.warehouse import Warehouse
from linkdrift.streaming.dumps import StreamedStaging
from linkdrift.streaming.links import (
    append_new_links,
    track_category_ranking,
    track_outdatedness,
)
from linkdrift.streaming.lookups import answer_lookup_stream, track_category_demand
from linkdrift.streaming.pages import track_pages
from linkdrift.streaming.snapshots import refresh_on_arrival

# Jobs that only need a single input table and a dedicated database.
_TABLE_JOBS = {
    "new_links": ("stg_pagelinks", append_new_links),
    "outdatedness": ("stg_pagelinks", track_outdatedness),
    "category_ranking": ("stg_categorylinks", track_category_ranking),
    "category_demand": ("lookup_requests", track_category_demand),
}

STREAM_JOBS = ("dumps", "snapshots", "page_state", "lookups", *_TABLE_JOBS)


def start_stream(
    job_name: str, warehouse: Warehouse, source_folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start one of `STREAM_JOBS`, or resume it from its checkpoint.

    `source_folder` contains dump files for the `dumps` job and input tables for all other jobs.
    """
    if job_name == "dumps":
        return [
            StreamedStaging(warehouse.spark, warehouse.stream_root(job_name)).watch(
                source_folder, interval=interval
            )
        ]
    tables = TableFolder(warehouse.spark, source_folder)
    if job_name == "snapshots":
        return [refresh_on_arrival(warehouse, tables.snapshot, interval=interval)]
    database = warehouse.stream_database(job_name)
    database.start_from(warehouse.production.latest())
    if job_name == "page_state":
        return track_pages(tables.stream("stg_page"), database, interval)
    if job_name == "lookups":
        return [
            answer_lookup_stream(
                tables.stream("lookup_requests"),
                warehouse.production,
                database,
                interval,
            )
        ]
    table_name, start_job = _TABLE_JOBS[job_name]
    return [start_job(tables.stream(table_name), database, interval=interval)]
