"""Helpers for creating test warehouses and comparing them with the reference implementation."""

from linkdrift.plans.publishing import register_base_tables
from linkdrift.schema import PUBLISHED_TABLES
from linkdrift.sources.tables import TableFolder
from linkdrift.sources.warehouse import Warehouse
from tests.support.odd_wiki import SNAPSHOT_DATES, get_staged_snapshot
from tests.support.plain import ProductionState
from tests.support.tables import collect_sorted_rows


class Crash(Exception):
    """Raised to simulate a job being killed."""


def crash(*_arguments):
    raise Crash


def create_warehouse(spark, input_dir, warehouse_dir):
    """Create a warehouse and commit the production tables in `input_dir` as its first version."""
    warehouse = Warehouse(spark, warehouse_dir)
    register_base_tables(
        warehouse, TableFolder(spark, input_dir).production_paths
    ).commit()
    return warehouse


def compute_expected_states(wiki):
    """Apply the staged snapshots in order and return the expected production state after each, keyed by date."""
    states, state = {}, ProductionState.of(wiki)
    for snapshot_date in SNAPSHOT_DATES:
        state = states[snapshot_date] = state.merged(
            **get_staged_snapshot(wiki, snapshot_date)
        )
    return states


def assert_published(version, expected):
    for name in PUBLISHED_TABLES:
        assert collect_sorted_rows(version.table(name)) == sorted(
            getattr(expected, name)
        ), name
