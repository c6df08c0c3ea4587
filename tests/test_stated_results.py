"""Tests that each catalog query with reference SQL returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkdrift.errors import DumpError
from linkdrift.queries.catalog import QUERIES, get_reference_sql
from linkdrift.sources.scratch import scratch_scope
from tests.support.tables import assert_same_rows, run_duckdb_query

# Maps each input dataset to its Spark session and data directory fixture names.
INPUTS = {
    "sample": ("compiled", "sample_dir"),
    "odd": ("at_scale", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}

QUERIES_REQUIRING_DUMP = ("monthly_refresh", "initial_load", "dump_import")
CASES = [
    (kind, name)
    for kind in INPUTS
    for name in QUERIES
    if get_reference_sql(name)
    and not (kind == "empty" and name in QUERIES_REQUIRING_DUMP)
]


def run(spark, name, folder):
    with scratch_scope():
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, result_df.collect()


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since a single query on small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in selected_cases:
        spark, folder = map(request.getfixturevalue, INPUTS[case["kind"]])
        futures[case["kind"], case["name"]] = folder, pool.submit(
            run, spark, case["name"], folder
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("kind", "name"), CASES)
def test_query_matches_reference_sql(results, kind, name):
    folder, future = results[kind, name]
    expected_columns, expected_rows = run_duckdb_query(folder, get_reference_sql(name))
    columns, rows = future.result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or kind == "empty"


@pytest.mark.parametrize("name", QUERIES_REQUIRING_DUMP)
def test_import_fails_when_dump_is_missing(spark, empty_dir, name):
    with pytest.raises(DumpError, match="missing dump"):
        run(spark, name, empty_dir)
