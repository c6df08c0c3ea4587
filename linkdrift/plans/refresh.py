"""The monthly refresh job and its stages. Any failure raises, and readers keep seeing the last committed version."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linkdrift.errors import NotPublishedError, StaleSnapshotError
from linkdrift.frames import empty_frame, union_all
from linkdrift.plans.importing import import_dump
from linkdrift.plans.loading import merge_snapshot
from linkdrift.plans.policy import DEFAULT_POLICY, Policy
from linkdrift.plans.publishing import check_tables, publish
from linkdrift.schema import BASE_TABLES, PUBLISHED_TABLES, RESULT_TABLES
from linkdrift.sources.database import Draft, Version
from linkdrift.sources.files import HadoopPath
from linkdrift.sources.tables import Snapshot
from linkdrift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    dump_folder: str,
    policy: Policy = DEFAULT_POLICY,
    max_reject_share: float = 1.0,
    by_name: bool = False,
    day: date | None = None,
) -> Version:
    """Import a dump, merge it into production and publish. Initial and subsequent loads follow the same steps.

    The last three arguments are passed to `import_dump`.
    """
    import_dump(warehouse, dump_folder, max_reject_share, by_name, day)
    return postprocess(warehouse, warehouse.staged_snapshot(), policy)


def postprocess(
    warehouse: Warehouse, snapshot: Snapshot, policy: Policy = DEFAULT_POLICY
) -> Version:
    """Merge a staged snapshot, then publish all five tables and mark the snapshot as applied in one commit."""
    draft = prepare_refresh(warehouse, snapshot, policy)
    draft.notes.setdefault("applied", {})[draft.notes["as_of"]] = draft.number
    return publish(draft, policy)


def load(
    warehouse: Warehouse, snapshot: Snapshot, policy: Policy = DEFAULT_POLICY
) -> Version:
    """Merge a staged snapshot and commit the three base tables atomically, leaving the result tables unchanged."""
    draft = prepare_refresh(warehouse, snapshot, policy)
    check_tables(draft, BASE_TABLES)
    return draft.commit()


def prepare_refresh(
    warehouse: Warehouse, snapshot: Snapshot, policy: Policy = DEFAULT_POLICY
) -> Draft:
    """Merge a snapshot without publishing it. Raises `StaleSnapshotError` if production has a newer snapshot.

    The merge is the expensive part of a refresh, so it is checkpointed. A run interrupted after the merge
    resumes from the merged tables, provided that the snapshot, policy and production are unchanged.
    """
    checkpoint_key = (
        snapshot.identity and f"{snapshot.identity} {snapshot.day} {policy}"
    )
    if checkpoint_key and (
        resumed_draft := warehouse.production.resume(checkpoint_key)
    ):
        log.info("resuming version %d from its stored merge", resumed_draft.number)
        return resumed_draft
    draft = warehouse.production.begin()
    day = snapshot.day or datetime.now(UTC).date()
    if day < get_as_of_date(draft):
        raise StaleSnapshotError(
            f"the snapshot of {day} is older than production, which is as of {get_as_of_date(draft)}"
        )
    draft.notes["as_of"] = day.isoformat()
    merge_snapshot(draft, snapshot, policy)
    if checkpoint_key:
        draft.park(checkpoint_key)
    return draft


def get_as_of_date(version: Version) -> date:
    """Return the date of the latest snapshot in a version, or `date.min` if there is none."""
    return date.fromisoformat(
        max(
            [
                version.notes.get("as_of", str(date.min)),
                *version.notes.get("applied", []),
            ]
        )
    )


def get_applied_snapshots(version: Version) -> dict[date, int]:
    """Return a mapping from each published snapshot's date to its version number."""
    return {
        date.fromisoformat(day): number
        for day, number in version.notes.get("applied", {}).items()
    }


def get_skipped_snapshots(version: Version) -> list[date]:
    """Return the dates of the snapshots that `backfill` skipped because a newer one was already loaded."""
    return [date.fromisoformat(day) for day in version.notes.get("skipped", [])]


def backfill(
    warehouse: Warehouse,
    dates: Iterable[date],
    get_snapshot: Callable[[date], Snapshot],
    policy: Policy = DEFAULT_POLICY,
) -> Version:
    """Publish one version for each of `dates` that has not been applied yet, oldest first.

    Each date is recorded in the same commit as its tables, so a rerun resumes where the last run stopped.
    Snapshots older than production would overwrite newer data, so they are skipped with a warning and then
    listed by `get_skipped_snapshots`. To apply one, first `rollback` to a version before its date.
    """
    version = warehouse.production.latest()
    pending_dates = sorted(
        set(dates).difference(
            get_applied_snapshots(version), get_skipped_snapshots(version)
        )
    )
    if stale_dates := [day for day in pending_dates if day < get_as_of_date(version)]:
        log.warning(
            "production is as of %s, so it skips %s",
            get_as_of_date(version),
            ", ".join(map(str, stale_dates)),
        )
        draft = warehouse.production.begin()
        draft.notes["skipped"] = sorted(
            map(str, get_skipped_snapshots(version) + stale_dates)
        )
        version = draft.commit()
    for day in pending_dates[len(stale_dates) :]:
        version = postprocess(warehouse, replace(get_snapshot(day), day=day), policy)
    return version


def rollback(warehouse: Warehouse, number: int) -> Version:
    """Undo all later refreshes by republishing the five tables of version `number`.

    Rolled-back snapshots no longer count as applied. Raises `NotPublishedError` without making changes if
    that version does not exist or any of its five tables is missing from storage.
    """
    target = warehouse.production.version(number)
    for name in PUBLISHED_TABLES:
        if not (
            name in target.tables
            and all(
                HadoopPath(target.spark, path).exists() for path in target.paths(name)
            )
        ):
            raise NotPublishedError(
                f"table {name} of version {number} is not stored, so that version cannot be restored"
            )
    return warehouse.production.restore(number)


def get_ranking_history(warehouse: Warehouse) -> DataFrame:
    """Return the category rankings published for each applied snapshot."""
    production = warehouse.production
    rankings = {None: empty_frame(warehouse.spark, RESULT_TABLES["categoryoutdated"])}
    for day, number in get_applied_snapshots(production.latest()).items():
        rankings[day] = production.version(number).table("categoryoutdated")
    return union_all(
        df.select(lit(day).cast("date").alias("dump_date"), "*")
        for day, df in rankings.items()
    )
