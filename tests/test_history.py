"""Tests for snapshot comparison queries over a longer history than the other fixtures provide."""

import random
from datetime import date, timedelta

import pytest

from linkdrift.operators.history import STEPS_PER_MASK
from linkdrift.queries.catalog import QUERIES, get_reference_sql
from tests.support.plain import format_timestamp
from tests.support.tables import assert_same_rows, at, fetch_duckdb_rows, write_tables


@pytest.fixture(scope="module", params=[1, 2 * STEPS_PER_MASK + 2])
def history_dir(request, tmp_path_factory):
    """Write weekly snapshots with random page and link churn and no category memberships."""
    rng = random.Random(1)
    dump_dates = [
        date(2020, 1, 1) + timedelta(weeks=week)
        for week in range(request.param)
        for _ in range(8)
    ]
    pages = [
        (
            rng.randrange(4),
            0,
            rng.choice("aaab"),
            0,
            0.0,
            format_timestamp(at(rng.randrange(3))),
            0,
            None,
            None,
            dump_date,
        )
        for dump_date in dump_dates
    ]
    links = [
        (rng.randrange(3), 0, rng.choice("abcd"), 0, dump_date)
        for dump_date in dump_dates
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"), {"stg_page": pages, "stg_pagelinks": links}
    )


@pytest.mark.parametrize(
    "name",
    [
        "link_churn",
        "snapshot_page_changes",
        "page_name_history",
        "stamp_regressions",
        "snapshot_health",
    ],
)
def test_history_queries_match_reference_sql_for_any_snapshot_count(
    spark, history_dir, name
):
    assert_same_rows(
        QUERIES[name](spark, history_dir).collect(),
        fetch_duckdb_rows(history_dir, get_reference_sql(name)),
    )
