"""Jobs that update stored tables incrementally, writing only new or changed data."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkdrift.operators.outdatedness import find_outdated_pages, diff_outdatedness
from linkdrift.operators.sketches import summarize_links
from linkdrift.plans.policy import DEFAULT_POLICY, Policy
from linkdrift.schema import BIGINT, BINARY, DATE, columns
from linkdrift.sources.database import Database, Draft, Version
from linkdrift.sources.tables import get_snapshot_dates

LINK_SUMMARIES_SCHEMA = columns(dump_date=DATE, row_count=BIGINT, sketch=BINARY)


def update_outdatedness(draft: Draft, policy: Policy = DEFAULT_POLICY) -> None:
    """After a load, write the change set for `pageoutdatedness` to `outdatedness_changes` and apply it."""
    recomputed = find_outdated_pages(
        draft.table("page"), draft.table("pagelinks"), policy.direction
    )
    draft.replace(
        "outdatedness_changes",
        diff_outdatedness(draft.table("pageoutdatedness"), recomputed),
    )
    apply_outdatedness_changes(draft, draft.table("outdatedness_changes"))


def apply_outdatedness_changes(draft: Draft, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes to `pageoutdatedness`. This operation is idempotent."""
    rows = changes.withColumnRenamed("new_behind", "page_behind")
    draft.upsert(
        "pageoutdatedness", rows, ["page_id"], deleted=col("change_type") == "delete"
    )


def add_link_summaries(
    database: Database, staged: DataFrame, again: Collection[date] = ()
) -> Version:
    """Append summaries of the new snapshots in `staged` to `link_summaries`.

    Snapshots that already have a summary are filtered out at scan time. To include late-arriving rows,
    list the snapshot's date in `again` so that its summary is recomputed.
    """
    draft = database.begin()
    is_new = draft.create_missing({"link_summaries": LINK_SUMMARIES_SCHEMA})
    if again:
        draft.replace(
            "link_summaries",
            draft.table("link_summaries").filter(~col("dump_date").isin(*again)),
        )
    processed_dates = (
        [] if is_new else get_snapshot_dates(draft.table("link_summaries"))
    )
    draft.append(
        "link_summaries",
        summarize_links(staged.filter(~col("dump_date").isin(processed_dates))),
    )
    return draft.commit()
