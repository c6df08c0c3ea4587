"""Clean staged pages and upsert them while enforcing the page table's two unique keys, id and name."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, first, lit, struct, when

from linkdrift.functions.text import is_too_long
from linkdrift.functions.times import parse_stamp
from linkdrift.operators.ranking import Order, first_per_group, flag_first
from linkdrift.operators.skew import HotKeys
from linkdrift.schema import BASE_TABLES, PAGE_NAME_COLUMNS, PAGE_NAME_JOIN_KEY

PAGE_COLUMNS = BASE_TABLES["page"].fieldNames()


class IdentityStrategy(StrEnum):
    """Determines the id of a page that was deleted and re-created under the same name."""

    NAME = "name"
    """The name identifies the page: it keeps its old id."""
    ID = "id"
    """The id identifies the page: the new page replaces the old one."""


def newest_first() -> Order:
    """Return the sort order for deduplication: latest timestamp first, with name and id as tiebreakers."""
    return [desc("page_touched"), *PAGE_NAME_COLUMNS, "page_id"]


def parse_staged_pages(staged: DataFrame) -> DataFrame:
    """Parse timestamps, keeping the raw value in `stamp`, and add a rejection `reason` (null for valid rows)."""
    parsed = staged.withColumns(
        {"stamp": col("page_touched"), "page_touched": parse_stamp(col("page_touched"))}
    )
    reason = (
        when(
            col("page_id").isNull()
            | col("page_namespace").isNull()
            | col("page_title").isNull(),
            "null_key",
        )
        .when(is_too_long(col("page_title")), "long_title")
        .when(col("page_touched").isNull(), "bad_stamp")
    )
    return parsed.withColumn("reason", reason)


def clean_pages(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop invalid staged pages, then deduplicate each `within` group by id and then by name."""
    valid = (
        parse_staged_pages(staged)
        .filter(col("reason").isNull())
        .select(*within, *PAGE_COLUMNS)
    )
    latest_per_id = first_per_group(valid, ["page_id", *within], newest_first())
    return first_per_group(
        latest_per_id, [*PAGE_NAME_JOIN_KEY, *within], newest_first()
    )


def with_page_reject_reason(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return every staged row with the `reason` that `clean_pages` rejects it, or null if it is accepted."""
    df = parse_staged_pages(staged.select(*within, *PAGE_COLUMNS))
    for key, reason in (
        (["page_id", *within], "repeated_id"),
        ([*PAGE_NAME_JOIN_KEY, *within], "repeated_name"),
    ):
        df = flag_first(
            df, key, newest_first(), col("reason").isNull(), HotKeys(staged, key)
        )
        df = df.withColumn(
            "reason", coalesce("reason", when(~col("is_first"), reason))
        ).drop("is_first")
    return df


def upsert_pages(
    current: DataFrame,
    incoming: DataFrame,
    identity: IdentityStrategy = IdentityStrategy.NAME,
    prune: bool = False,
) -> DataFrame:
    """Upsert cleaned `incoming` pages into `current`, independently of row order, and report each page's outcome.

    Rows where `kept` is true form the merged table. `outcome` is one of:

    - inserted, changed, unchanged: kept. A page missing from the snapshot is unchanged, except as below.
    - conflict: missing from the snapshot, and page `taken_by` has been renamed to its name.
    - replaced: re-created as page `taken_by`, whose `replaced_id` references it (`IdentityStrategy.ID`).
    - pruned: missing from the snapshot and `prune` is set. Pruning makes the table mirror the snapshot,
      ids included, so it implies `IdentityStrategy.ID`.
    """
    keeps_old_id = IdentityStrategy(identity) is IdentityStrategy.NAME and not prune
    state = struct(*PAGE_NAME_COLUMNS, "page_touched")
    old, new = col("old"), col("new")
    by_id = current.select("page_id", state.alias("old")).join(
        incoming.select("page_id", state.alias("new")), "page_id", "full"
    )
    # Each name now has at most two rows: one from the snapshot, and one for a page missing from the snapshot.
    name_window = Window.partitionBy(*PAGE_NAME_JOIN_KEY)
    incoming_page = struct(
        col("page_id").alias("id"),
        old.isNull().alias("is_new"),
        new["page_touched"].alias("touched"),
    )
    by_name = by_id.withColumns(
        {name: coalesce(new, old)[name] for name in PAGE_NAME_COLUMNS}
    ).withColumns(
        {
            "claim": first(when(new.isNotNull(), incoming_page), ignorenulls=True).over(
                name_window
            ),
            "absent_id": F.min(when(new.isNull(), col("page_id"))).over(name_window),
        }
    )

    touched = coalesce(new, old)["page_touched"]
    in_snapshot = new.isNotNull()
    if keeps_old_id:
        by_name = by_name.filter(old.isNotNull() | col("absent_id").isNull())
        is_recreated = new.isNull() & col("claim.is_new").eqNullSafe(True)
        touched = when(is_recreated, col("claim.touched")).otherwise(touched)
        in_snapshot = in_snapshot | is_recreated
    outcome = (
        when(old.isNull(), "inserted")
        .when(
            in_snapshot
            & (struct(*PAGE_NAME_COLUMNS, touched.alias("page_touched")) != old),
            "changed",
        )
        .when(in_snapshot, "unchanged")
        .when(lit(prune), "pruned")
        .when(col("claim").isNull(), "unchanged")
        .when(col("claim.is_new"), "replaced")
        .otherwise("conflict")
    )
    return by_name.select(
        "page_id",
        *PAGE_NAME_COLUMNS,
        touched.alias("page_touched"),
        outcome.alias("outcome"),
        when(~in_snapshot, col("claim.id")).alias("taken_by"),
        when(new.isNotNull(), col("absent_id")).alias("replaced_id"),
    ).withColumn("kept", col("outcome").isin("inserted", "changed", "unchanged"))
