"""Tests for the monthly refresh job: results, idempotency, failure isolation and restart recovery."""

from datetime import date

import pytest

from linkdrift import (
    Policy,
    TableFolder,
    Warehouse,
    backfill,
    postprocess,
    refresh,
    rollback,
)
from linkdrift.errors import (
    DumpError,
    IntegrityError,
    NotPublishedError,
    StaleSnapshotError,
)
from linkdrift.plans.incremental import apply_outdatedness_changes, update_outdatedness
from linkdrift.plans.loading import build_load_report
from linkdrift.plans.publishing import publish
from linkdrift.plans.refresh import (
    get_applied_snapshots,
    prepare_refresh,
    get_skipped_snapshots,
)
from linkdrift.queries.jobs import snapshot_backfill
from linkdrift.queries.workspace import create_published_warehouse
from linkdrift.schema import RESULT_TABLES
from tests.support.dumps import write_dump
from tests.support.odd_wiki import SNAPSHOT_DATES, get_staged_snapshot
from tests.support.plain import ProductionState
from tests.support.tables import create_df, collect_sorted_rows, write_tables
from tests.support.warehouses import (
    Crash,
    assert_published,
    crash,
    compute_expected_states,
    create_warehouse,
)


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    return create_warehouse(spark, odd_dir, tmp_path / "warehouse")


@pytest.fixture
def tables(spark, odd_dir):
    return TableFolder(spark, odd_dir)


def test_initial_load_populates_warehouse_and_is_idempotent(spark, wiki, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "new")
    staged = get_staged_snapshot(wiki, SNAPSHOT_DATES[0])
    dump = write_dump(tmp_path / "dump", staged)
    expected = ProductionState().merged(**staged)
    first_version = refresh(warehouse, dump)
    warehouse.set_up()
    assert_published(warehouse.production.latest(), expected)
    assert first_version.table("staged_page_quarantine").count() == len(
        staged["page"]
    ) - len(expected.page)
    assert collect_sorted_rows(
        first_version.table("pagelinks_quarantine").select("outcome").distinct()
    ) == [("orphan",)]

    second_version = refresh(warehouse, dump)
    assert_published(second_version, expected)
    assert (
        collect_sorted_rows(
            build_load_report(second_version).select(
                "rows_added", "rows_changed", "rows_removed"
            )
        )
        == [(0, 0, 0)] * 3
    )


@pytest.mark.parametrize("damage", ["missing", "truncated", "empty"])
def test_failed_import_is_not_merged(warehouse, wiki, tmp_path, damage):
    warehouse.set_up()
    initial_version_number = warehouse.production.latest().number
    staged = get_staged_snapshot(wiki, SNAPSHOT_DATES[0])
    links = {
        "missing": {},
        "truncated": {"pagelinks": staged.pop("pagelinks")},
        "empty": {"pagelinks": []},
    }[damage]
    dump = write_dump(tmp_path / "dump", staged | links)
    if damage == "truncated":
        [file] = (tmp_path / "dump").glob("*-pagelinks.*")
        file.write_bytes(file.read_bytes()[:-100])
    with pytest.raises(DumpError):
        refresh(warehouse, dump)
    with pytest.raises(NotPublishedError, match="no dump has been imported"):
        warehouse.staged_snapshot()
    assert warehouse.production.latest().number == initial_version_number


@pytest.mark.parametrize(
    ("policy", "message"),
    [
        (Policy(fail_on_conflict=True), "moved onto the name"),
        (Policy(prune=True, max_removed_share=0.1), "would remove"),
    ],
)
def test_policy_violation_leaves_production_unchanged(
    warehouse, tables, policy, message
):
    with pytest.raises(IntegrityError, match=message):
        postprocess(warehouse, tables.newest_snapshot(), policy)
    assert warehouse.production.latest().number == 1


def test_publish_rejects_foreign_key_violations(warehouse):
    with pytest.raises(IntegrityError, match="source that is no page"):
        publish(warehouse.production.begin())
    assert warehouse.production.latest().number == 1


def test_restart_publishes_persisted_merge(
    spark, warehouse, tables, wiki, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr("linkdrift.plans.refresh.publish", crash)
        postprocess(warehouse, tables.snapshot(SNAPSHOT_DATES[0]))
    assert warehouse.production.latest().number == 1

    monkeypatch.setattr("linkdrift.plans.refresh.merge_snapshot", crash)
    restarted_warehouse = Warehouse(spark, tmp_path / "warehouse")
    for mismatched_args in (
        (tables.snapshot(SNAPSHOT_DATES[1]), Policy()),
        (tables.snapshot(SNAPSHOT_DATES[0]), Policy(prune=True)),
    ):
        with pytest.raises(Crash):
            postprocess(restarted_warehouse, *mismatched_args)
    assert_published(
        postprocess(restarted_warehouse, tables.snapshot(SNAPSHOT_DATES[0])),
        compute_expected_states(wiki)[SNAPSHOT_DATES[0]],
    )


def test_backfill_resumes_at_first_unapplied_snapshot(warehouse, tables, wiki):
    with pytest.raises(Crash):
        backfill(
            warehouse,
            SNAPSHOT_DATES[:2],
            lambda day: tables.snapshot(day) if day == SNAPSHOT_DATES[0] else crash(),
        )
    version = backfill(
        warehouse,
        SNAPSHOT_DATES[:2],
        lambda day: tables.snapshot(day) if day == SNAPSHOT_DATES[1] else crash(),
    )
    assert get_applied_snapshots(version) == {
        SNAPSHOT_DATES[0]: 2,
        SNAPSHOT_DATES[1]: 3,
    }
    for day, version_number in get_applied_snapshots(version).items():
        assert_published(
            warehouse.production.version(version_number),
            compute_expected_states(wiki)[day],
        )


@pytest.mark.parametrize("day", [date(2024, 5, 1), None])
def test_backfill_skips_and_reports_snapshots_older_than_last_refresh(
    warehouse, tables, wiki, tmp_path, caplog, day
):
    refreshed_version = refresh(
        warehouse,
        write_dump(tmp_path / "dump", get_staged_snapshot(wiki, SNAPSHOT_DATES[-1])),
        day=day,
    )
    version = backfill(warehouse, SNAPSHOT_DATES[:2], crash)
    assert version.tables == refreshed_version.tables and get_skipped_snapshots(
        version
    ) == list(SNAPSHOT_DATES[:2])
    assert f"skips {SNAPSHOT_DATES[0]}, {SNAPSHOT_DATES[1]}" in caplog.text
    assert backfill(warehouse, SNAPSHOT_DATES[:2], crash).number == version.number
    with pytest.raises(StaleSnapshotError):
        postprocess(warehouse, tables.snapshot(SNAPSHOT_DATES[0]))


def test_rollback_needs_no_inputs_and_allows_reapplying_snapshots(
    spark, tables, wiki, tmp_path
):
    warehouse = create_published_warehouse(
        TableFolder(spark, write_tables(tmp_path, wiki)), copy=True
    )
    write_tables(tmp_path, {})
    backfill(warehouse, SNAPSHOT_DATES[1:2], tables.snapshot)
    for invalid_version_number in (-1, 0, 3):
        with pytest.raises(NotPublishedError):
            rollback(warehouse, invalid_version_number)
    assert rollback(warehouse, 1).number == rollback(warehouse, 1).number == 3
    assert_published(warehouse.production.latest(), ProductionState.of(wiki))
    assert_published(
        backfill(warehouse, SNAPSHOT_DATES[:2], tables.snapshot),
        compute_expected_states(wiki)[SNAPSHOT_DATES[1]],
    )


def test_backfill_retains_monthly_rankings(spark, odd_dir, wiki):
    expected = [
        (day, *row)
        for day, state in compute_expected_states(wiki).items()
        for row in state.categoryoutdated
    ]
    assert collect_sorted_rows(snapshot_backfill(spark, odd_dir)) == sorted(expected)


def test_incremental_outdatedness_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, tables, wiki
):
    draft = prepare_refresh(warehouse, tables.snapshot(SNAPSHOT_DATES[0]))
    previous_df = create_df(
        spark,
        RESULT_TABLES["pageoutdatedness"],
        ProductionState.of(wiki).pageoutdatedness,
    )
    draft.replace("pageoutdatedness", previous_df)
    expected = sorted(compute_expected_states(wiki)[SNAPSHOT_DATES[0]].pageoutdatedness)
    update_outdatedness(draft)
    assert collect_sorted_rows(draft.table("pageoutdatedness")) == expected
    apply_outdatedness_changes(draft, draft.table("outdatedness_changes"))
    assert collect_sorted_rows(draft.table("pageoutdatedness")) == expected
