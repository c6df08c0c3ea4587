"""Tests that streaming jobs match their batch SQL with multi-file, out-of-order input and a restart after a crash."""

import os
import random
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkdrift import TableFolder, Warehouse
from linkdrift.plans.refresh import get_applied_snapshots
from linkdrift.queries import streams
from linkdrift.queries.workspace import (
    create_published_warehouse,
    create_version_with_outdatedness,
)
from linkdrift.sources.database import Database, Draft, Version
from linkdrift.sources.tables import INPUT_TABLES
from linkdrift.streaming.batches import await_all, commit_batches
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
from linkdrift.streaming.pages import read_quarantined_pages, track_pages
from linkdrift.streaming.snapshots import announce_snapshot, refresh_on_arrival
from tests.support import plain
from tests.support.dumps import write_dump, write_dump_file
from tests.support.odd_wiki import MALFORMED_LINES, SNAPSHOT_DATES, get_staged_snapshot
from tests.support.tables import (
    create_arrow_table,
    assert_same_rows,
    fetch_duckdb_rows,
    collect_sorted_rows,
    write_tables,
)
from tests.support.warehouses import (
    assert_published,
    crash,
    compute_expected_states,
    create_warehouse,
)


def append_to_log(draft, batch):
    draft.append("log", batch)


def backdate_file(path):
    os.utime(path, (time.time() - 60 * 86_400,) * 2)


@pytest.fixture
def deliver(spark, wiki, tmp_path, monkeypatch):
    """Return a function that streams a table to a job as two files, the second backdated by two months.

    The job crashes after committing the first micro-batch but before Spark checkpoints it.
    """
    original_commit = Draft.commit

    def stream_table(table, start_job):
        schema = INPUT_TABLES[table]
        rows = random.Random(1).sample(wiki[table], len(wiki[table]))
        (input_dir := tmp_path / f"{table}.parquet").mkdir()

        def write_file_and_run(file_index):
            pq.write_table(
                create_arrow_table(schema, rows[file_index::2]),
                input_dir / f"{file_index}.parquet",
            )
            if file_index:
                backdate_file(input_dir / f"{file_index}.parquet")
            queries = start_job(TableFolder(spark, str(tmp_path)).stream(table))
            await_all(queries if isinstance(queries, list) else [queries])

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            patch.setattr(Draft, "commit", commit_and_crash)
            write_file_and_run(0)
        write_file_and_run(1)

    def commit_and_crash(draft):
        version = original_commit(draft)
        return crash() if "last_batch" in draft.notes else version

    return stream_table


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, tmp_path / "database")


@pytest.fixture
def production(spark, odd_dir):
    return create_version_with_outdatedness(TableFolder(spark, odd_dir)).database


def test_replayed_batch_is_applied_exactly_once(deliver, database, wiki):
    database.create_missing({"log": INPUT_TABLES["lookup_requests"]})
    deliver(
        "lookup_requests",
        lambda requests_df: commit_batches(
            requests_df, database, "copy", append_to_log
        ),
    )
    assert_same_rows(database.latest().table("log").collect(), wiki["lookup_requests"])


def test_batches_from_new_checkpoint_are_not_treated_as_replays(
    spark, database, wiki, odd_dir, tmp_path
):
    requests_df = TableFolder(spark, odd_dir).stream("lookup_requests")
    database.create_missing({"log": requests_df.schema})
    commit_batches(requests_df, database, "copy", append_to_log).awaitTermination()
    shutil.copytree(
        tmp_path / "database",
        tmp_path / "moved",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    copied_database = Database(spark, tmp_path / "moved")
    commit_batches(
        requests_df, copied_database, "copy", append_to_log
    ).awaitTermination()
    assert copied_database.latest().table("log").count() == 2 * len(
        wiki["lookup_requests"]
    )


def test_long_running_job_stops_all_queries_when_one_fails(
    spark, database, odd_dir, monkeypatch
):
    monkeypatch.setattr(Draft, "upsert", crash)
    queries = track_pages(
        TableFolder(spark, odd_dir).stream("stg_page"), database, interval="1 second"
    )
    with pytest.raises(StreamingQueryException, match="Crash"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_long_running_job_ingests_new_files(spark, database, wiki, tmp_path):
    schema = INPUT_TABLES["lookup_requests"]
    rows = wiki["lookup_requests"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    database.create_missing({"log": schema})
    requests_df = spark.readStream.schema(schema).parquet(str(input_dir))
    query = commit_batches(
        requests_df, database, "copy", append_to_log, interval="100 milliseconds"
    )
    try:
        for file_index in range(2):
            pq.write_table(
                create_arrow_table(schema, rows[file_index::2]),
                tmp_path / "next.parquet",
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{file_index}.parquet")
            # The first call may return based on a directory listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(database.latest().table("log").collect(), rows)


def test_page_state_matches_batch_sql(deliver, database, wiki, odd_dir):
    deliver("stg_page", lambda staged_df: track_pages(staged_df, database))
    assert_same_rows(
        database.latest().table("page_state").collect(),
        fetch_duckdb_rows(odd_dir, streams.STREAM_PAGE_STATE_SQL),
    )
    assert read_quarantined_pages(database).count() == sum(
        not plain.clean_pages([row]) for row in wiki["stg_page"]
    )


def test_new_links_match_batch_sql(deliver, production, wiki, odd_dir):
    deliver("stg_pagelinks", lambda staged_df: append_new_links(staged_df, production))
    version = production.latest()
    page_ids = {page[0] for page in wiki["wiki_page"]}
    assert_same_rows(
        version.appended("pagelinks").collect(),
        fetch_duckdb_rows(odd_dir, streams.STREAM_NEW_LINKS_SQL),
    )
    cleaned_links = {
        (row[0] or 0, row[1] or 0, plain.clean_title(row[2]))
        for row in wiki["stg_pagelinks"]
    }
    assert collect_sorted_rows(version.table("pagelinks_orphans")) == sorted(
        link for link in cleaned_links if link[0] not in page_ids
    )


@pytest.mark.parametrize(
    ("table", "job"),
    [("pagelinks", append_new_links), ("categorylinks", track_category_ranking)],
)
def test_only_first_batch_reads_stored_table(
    deliver, production, monkeypatch, table, job
):
    original_read_table = Version.table

    def read_before_first_commit(version, name):
        assert not (name.startswith(table) and version.notes.get("last_batch"))
        return original_read_table(version, name)

    monkeypatch.setattr(Version, "table", read_before_first_commit)
    deliver(f"stg_{table}", lambda staged_df: job(staged_df, production))
    assert list(production.latest().notes["last_batch"].values()) == [1]


def test_outdatedness_matches_batch_sql(deliver, production, odd_dir):
    deliver(
        "stg_pagelinks", lambda staged_df: track_outdatedness(staged_df, production)
    )
    expected = [
        row[:2] for row in fetch_duckdb_rows(odd_dir, streams.STREAM_OUTDATEDNESS_SQL)
    ]
    assert_same_rows(production.latest().table("pageoutdatedness").collect(), expected)


def test_category_ranking_matches_batch_sql(deliver, production, odd_dir):
    deliver(
        "stg_categorylinks",
        lambda staged_df: track_category_ranking(staged_df, production),
    )
    expected = fetch_duckdb_rows(odd_dir, streams.STREAM_CATEGORY_RANKING_SQL)
    assert_same_rows(production.latest().table("category_ranking").collect(), expected)


def test_lookups_are_answered_and_counted_exactly_once(
    spark, deliver, database, wiki, odd_dir
):
    published_database = create_published_warehouse(
        TableFolder(spark, odd_dir)
    ).production
    deliver(
        "lookup_requests",
        lambda requests_df: answer_lookup_stream(
            requests_df, published_database, database
        ),
    )
    version = database.latest()
    assert_same_rows(
        version.table("lookup_hourly").collect(),
        fetch_duckdb_rows(odd_dir, streams.STREAM_LOOKUP_HOURLY_SQL),
    )
    assert [
        row[:4] for row in collect_sorted_rows(version.table("lookup_answers"))
    ] == sorted(set(wiki["lookup_requests"]))


def test_trending_categories_match_batch_sql(deliver, database, odd_dir):
    deliver(
        "lookup_requests",
        lambda requests_df: track_category_demand(requests_df, database),
    )
    expected = fetch_duckdb_rows(odd_dir, streams.STREAM_TRENDING_CATEGORIES_SQL)
    assert_same_rows(get_trending_categories(database.latest()).collect(), expected)


def test_each_dump_file_is_staged_exactly_once(spark, wiki, tmp_path):
    staging = StreamedStaging(spark, tmp_path / "staging")
    staged = get_staged_snapshot(wiki, SNAPSHOT_DATES[0])
    input_dir = tmp_path / "dumps"
    write_dump_file(input_dir / "damaged.sql.gz", MALFORMED_LINES[:1])
    staging.watch(input_dir).awaitTermination()
    write_dump(input_dir, staged)
    backdate_file(input_dir / "wiki-latest-pagelinks.sql.gz")
    staging.watch(input_dir, files_per_batch=2).awaitTermination()
    staging.watch(input_dir).awaitTermination()
    for table, rows in staged.items():
        assert_same_rows(staging.snapshot().tables[table].collect(), rows)
    assert collect_sorted_rows(staging.table("dump_quarantine").select("raw")) == [
        (MALFORMED_LINES[0],)
    ]


def test_applies_only_announced_snapshots_exactly_once(spark, wiki, odd_dir, tmp_path):
    warehouse = create_warehouse(spark, odd_dir, tmp_path / "warehouse")
    for _ in range(2):
        announce_snapshot(
            warehouse,
            SNAPSHOT_DATES[0],
            {
                table: len(rows)
                for table, rows in get_staged_snapshot(wiki, SNAPSHOT_DATES[0]).items()
            },
        )
        refresh_on_arrival(
            warehouse, TableFolder(spark, odd_dir).snapshot
        ).awaitTermination()
        version = warehouse.production.latest()
        assert (version.number, get_applied_snapshots(version)) == (
            2,
            {SNAPSHOT_DATES[0]: 2},
        )
    assert_published(version, compute_expected_states(wiki)[SNAPSHOT_DATES[0]])


def test_announced_snapshot_is_not_applied_until_all_rows_arrive(spark, wiki, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    staged = get_staged_snapshot(wiki, SNAPSHOT_DATES[0]) | {"categorylinks": []}
    announce_snapshot(
        warehouse,
        SNAPSHOT_DATES[0],
        {table: len(rows) for table, rows in staged.items()},
    )

    def refresh_with_links(links):
        input_tables = {
            "stg_page": wiki["stg_page"],
            "stg_pagelinks": [(*link, SNAPSHOT_DATES[0]) for link in links],
        }
        refresh_on_arrival(
            warehouse, TableFolder(spark, write_tables(tmp_path, input_tables)).snapshot
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="announced rows of pagelinks"):
        refresh_with_links(staged["pagelinks"][:-1])
    assert warehouse.production.latest().number == 0
    refresh_with_links(staged["pagelinks"])
    assert_published(
        warehouse.production.latest(), plain.ProductionState().merged(**staged)
    )


def test_snapshots_that_arrive_together_are_applied_in_order(spark, wiki, odd_dir):
    expected = compute_expected_states(wiki)[SNAPSHOT_DATES[-1]].pageoutdatedness
    assert collect_sorted_rows(
        streams.stream_snapshot_refresh(spark, odd_dir)
    ) == sorted(expected)
