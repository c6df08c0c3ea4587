"""End-to-end CLI tests, from the initial import to querying the results."""

import json
from pathlib import Path

import pytest

from linkdrift import Warehouse
from linkdrift.cli import main
from linkdrift.queries.catalog import QUERIES, get_query_description
from linkdrift.queries.streams import STREAM_OUTDATEDNESS_SQL
from linkdrift.streaming.jobs import STREAM_JOBS
from tests.support.dumps import write_dump
from tests.support.odd_wiki import SNAPSHOT_DATES, get_staged_snapshot
from tests.support.plain import ProductionState
from tests.support.tables import fetch_duckdb_rows, collect_sorted_rows


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


def test_import_query_and_restore(spark, run, wiki, tmp_path, capsys):
    snapshot = get_staged_snapshot(wiki, SNAPSHOT_DATES[0])
    warehouse_dir = tmp_path / "warehouse"
    assert run("layout", write_dump(tmp_path / "dump", snapshot)) == 0
    assert (
        run(
            "import",
            warehouse_dir,
            tmp_path / "dump",
            "--by-name",
            "--day",
            SNAPSHOT_DATES[0],
        )
        == 0
    )
    assert run("postprocess", warehouse_dir, "--places", 2, "--identity", "id") == 0
    assert (
        Warehouse(spark, warehouse_dir)
        .production.latest()
        .table("categoryoutdated")
        .count()
        == 2
    )

    assert (
        run(
            "sql",
            warehouse_dir,
            "SELECT * FROM pageoutdatedness",
            "--output",
            tmp_path / "answer",
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert collect_sorted_rows(result_df) == sorted(
        ProductionState().merged(**snapshot).pageoutdatedness
    )
    assert (
        run("run", "page_outdatedness", warehouse_dir, "--output", tmp_path / "report")
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report"))
    ) == collect_sorted_rows(result_df)
    assert (
        run("sql", warehouse_dir, "SELECT count(*) AS places FROM categoryoutdated")
        == 0
    )
    assert "|places|" in capsys.readouterr().out

    assert run("table", warehouse_dir, "staged_page_quarantine") == 0
    assert run("table", warehouse_dir, "dump_quarantine", "--database", "staging") == 0
    assert capsys.readouterr().out.count("|reason") == 2

    assert run("compare", warehouse_dir, 1) == 0
    assert (
        "|categoryoutdated|2        |2         |0           |"
        in capsys.readouterr().out
    )
    assert run("export", warehouse_dir, tmp_path / "export") == 0
    assert len(list((tmp_path / "export").rglob("*.gz"))) == 5

    assert run("restore", warehouse_dir, 1) == 0
    assert run("lookup", warehouse_dir, "Living_villagers") == 1
    assert "not in the rankings" in capsys.readouterr().err
    assert run("lookup", warehouse_dir, "Living_villagers", "--version", 2) == 0
    assert json.loads(capsys.readouterr().out)["category"] == "Living_villagers"


def test_failures_print_error_and_return_exit_code_1(run, tmp_path, capsys):
    assert run("setup", tmp_path) == 0
    assert run("refresh", tmp_path, tmp_path / "no dump") == 1
    assert "does not exist" in capsys.readouterr().err
    assert run("sql", tmp_path, "DROP TABLE page") == 1
    assert "only SELECT" in capsys.readouterr().err
    assert run("table", tmp_path, "page", "--output", tmp_path) == 1
    assert "already exists" in capsys.readouterr().err


def test_stream_updates_outdatedness_for_adopted_tables(
    spark, run, sample_dir, empty_dir, tmp_path, capsys
):
    assert run("adopt", tmp_path, sample_dir) == 0
    assert run("lookup", tmp_path, "Living_villagers") == 0
    assert run("backfill", tmp_path, empty_dir) == 0
    assert capsys.readouterr().out.endswith("is at version 1\n")

    assert run("stream", tmp_path, "outdatedness", sample_dir) == 0
    assert (
        run(
            "table",
            tmp_path,
            "pageoutdatedness",
            "--database",
            "outdatedness",
            "--output",
            tmp_path / "gaps",
        )
        == 0
    )
    expected = sorted(
        row[:2] for row in fetch_duckdb_rows(sample_dir, STREAM_OUTDATEDNESS_SQL)
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "gaps"))) == expected
    assert Warehouse(spark, tmp_path).production.latest().number == 1


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_stream_starts_on_a_new_warehouse(run, empty_dir, tmp_path, job):
    assert run("setup", tmp_path) == 0
    assert run("stream", tmp_path, job, empty_dir) == 0


def test_snapshot_announced_early_is_applied_once_staged(
    spark, run, empty_dir, odd_dir, tmp_path
):
    production = Warehouse(spark, tmp_path).production
    assert run("announce", tmp_path, SNAPSHOT_DATES[0], 1, 1, 0) == 0
    assert run("stream", tmp_path, "snapshots", empty_dir) == 1
    assert production.latest().number == 0
    assert run("stream", tmp_path, "snapshots", odd_dir) == 0
    assert production.latest().number == 1


def test_docs_list_every_query_with_its_description():
    docs = (
        Path(__file__)
        .parent.with_name("docs")
        .joinpath("queries.md")
        .read_text(encoding="utf-8")
    )
    assert [
        name
        for name in QUERIES
        if f"| `{name}` | {get_query_description(name)} |" not in docs
    ] == []


def test_built_in_queries_can_be_listed_and_run(
    spark, run, wiki, odd_dir, tmp_path, capsys
):
    assert run("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        run("run", "category_outdated", odd_dir, "--output", tmp_path / "result") == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == sorted(
        ProductionState.of(wiki).categoryoutdated
    )
