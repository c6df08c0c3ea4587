"""Merge a staged snapshot into the base tables of a draft.

Each merge is written once, as an audit ledger recording the outcome of every row. For a table T, `T_ledger`
exposes all rows, T the retained rows, and `T_quarantine` the rejected or removed rows. Invalid or duplicate
staged page rows go to `staged_page_quarantine`.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from linkdrift.errors import IntegrityError
from linkdrift.frames import union_all
from linkdrift.operators.links import merge_links
from linkdrift.operators.pages import with_page_reject_reason, upsert_pages
from linkdrift.plans.policy import DEFAULT_POLICY, Policy
from linkdrift.schema import BASE_TABLES, LINK_TABLES, LinkTable
from linkdrift.session import run_concurrently
from linkdrift.sources.database import Draft, Version
from linkdrift.sources.tables import Snapshot


def merge_snapshot(
    draft: Draft, snapshot: Snapshot, policy: Policy = DEFAULT_POLICY
) -> None:
    """Upsert the pages, then merge the links and category memberships whose source page exists."""
    draft.create_missing(BASE_TABLES)
    load_pages(draft, snapshot.tables["page"], policy)
    load_tasks = [
        partial(load_links, draft, snapshot.tables[table.name], table, policy)
        for table in LINK_TABLES
    ]
    run_concurrently(draft.spark, load_tasks)
    if policy.max_removed_share < 1:
        _check_removal_limit(draft, policy.max_removed_share)


def load_pages(
    draft: Draft, staged: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Upsert the valid staged pages into `page`, and quarantine rejected rows and removed pages."""
    validated = with_page_reject_reason(staged).withColumn(
        "kept", col("reason").isNull()
    )
    _store_ledger(draft, "staged_page", validated, like="page")
    ledger = upsert_pages(
        draft.table("page"), draft.table("staged_page"), policy.identity, policy.prune
    )
    _store_ledger(draft, "page", ledger, like="page")
    if policy.fail_on_conflict:
        conflict = (
            draft.table("page_quarantine").filter(col("outcome") == "conflict").first()
        )
        if conflict:
            raise IntegrityError(
                f"page {conflict.taken_by} has moved onto the name of page {conflict.page_id}"
            )


def load_links(
    draft: Draft, staged: DataFrame, table: LinkTable, policy: Policy = DEFAULT_POLICY
) -> None:
    """Insert new staged rows into a link table, and quarantine existing or new rows with no source page."""
    ledger = merge_links(
        draft.table(table.name), staged, draft.table("page"), table, policy.prune
    )
    _store_ledger(draft, table.name, ledger, like=table.name)


def build_load_report(version: Version) -> DataFrame:
    """Count the rows that the last load added, changed and removed per base table. Only scans the ledgers."""
    outcome = col("outcome")
    was_stored = col("stored")
    is_kept = col("kept")
    ledgers = {name: version.table(f"{name}_ledger") for name in BASE_TABLES}
    ledgers["page"] = ledgers["page"].withColumn("stored", outcome != "inserted")
    return union_all(
        ledger.agg(
            lit(name).alias("table_name"),
            count_if(was_stored).alias("rows_before"),
            count_if(is_kept & ~was_stored).alias("rows_added"),
            count_if(outcome == "changed").alias("rows_changed"),
            count_if(was_stored & ~is_kept).alias("rows_removed"),
            count_if(is_kept).alias("rows_after"),
        )
        for name, ledger in ledgers.items()
    )


def _check_removal_limit(draft: Draft, max_share: float) -> None:
    violation = (
        build_load_report(draft)
        .filter(col("rows_removed") > max_share * col("rows_before"))
        .first()
    )
    if violation:
        raise IntegrityError(
            f"the load would remove {violation.rows_removed} of the {violation.rows_before} rows of {violation.table_name}; "
            f"the limit is {max_share:.1%}"
        )


def _store_ledger(draft: Draft, name: str, ledger: DataFrame, like: str) -> None:
    quarantine_table = f"{name}_quarantine"
    destination = when(col("kept"), name).otherwise(quarantine_table)
    draft.route(
        f"{name}_ledger",
        ledger,
        destination,
        {name: BASE_TABLES[like], quarantine_table: ledger.schema},
    )
