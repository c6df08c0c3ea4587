"""Detect changes between consecutive staged snapshots.

Windows are partitioned by page, so no window partition has more rows than there are dump dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from linkdrift.functions.times import parse_stamp, seconds_between
from linkdrift.operators.links import clean_links
from linkdrift.operators.outdatedness import as_targets, compute_page_gaps
from linkdrift.operators.pages import PAGE_COLUMNS, clean_pages, newest_first
from linkdrift.operators.ranking import first_per_group
from linkdrift.operators.skew import HotKeys, lookup_join
from linkdrift.schema import PAGE_NAME_COLUMNS, PAGELINKS, TARGET_JOIN_KEY, LinkTable
from linkdrift.sources.scratch import materialize_if_large
from linkdrift.sources.tables import get_snapshot_dates

# One BIGINT bitmask tracks a link's presence in 63 snapshots, which covers this many transitions.
STEPS_PER_MASK = 62

# Presence bits for each change type: the low bit is the earlier snapshot, the high bit the later one.
_CHANGE_TYPE_MASKS = {"added": 0b10, "removed": 0b01, "kept": 0b11}


class SnapshotCalendar:
    """The dump dates of a staged table, with lookups for the previous and next snapshot."""

    def __init__(self, staged: DataFrame):
        self.days: list[date] = get_snapshot_dates(staged)
        self._days = array(*map(lit, self.days)).cast("array<date>")

    def position(self, dump_date: Column) -> Column:
        """Return the zero-based index of a dump date."""
        return array_position(self._days, dump_date).cast("int") - 1

    def at(self, position: Column) -> Column:
        """Return the dump date at the given index, or null if out of range."""
        return get(self._days, position)

    def after(self, dump_date: Column) -> Column:
        return self.at(self.position(dump_date) + 1)

    def before(self, dump_date: Column) -> Column:
        return self.at(self.position(dump_date) - 1)


def get_page_versions(staged: DataFrame, *carried: str) -> DataFrame:
    """Return the most recently touched row with a name and a valid timestamp, per snapshot and page id."""
    valid_pages = staged.withColumn(
        "page_touched", parse_stamp(col("page_touched"))
    ).dropna(subset=PAGE_COLUMNS)
    versions = valid_pages.select("dump_date", *PAGE_COLUMNS, *carried)
    return first_per_group(
        versions, ["page_id", "dump_date"], [*newest_first(), *carried]
    )


def detect_page_changes(staged: DataFrame) -> DataFrame:
    """Return the pages created, deleted, moved or touched in each snapshot after the first."""
    calendar = SnapshotCalendar(staged)
    snapshot_date = col("dump_date")
    page_window = Window.partitionBy("page_id").orderBy(snapshot_date)
    state = struct(*PAGE_NAME_COLUMNS, "page_touched")
    versions = get_page_versions(staged).withColumns(
        {
            "previous": when(
                lag(snapshot_date).over(page_window) == calendar.before(snapshot_date),
                lag(state).over(page_window),
            ),
            "stays": lead(snapshot_date)
            .over(page_window)
            .eqNullSafe(calendar.after(snapshot_date)),
        }
    )

    def build_change_event(dump_date: Column, old: Column, new: Column) -> Column:
        return struct(dump_date.alias("dump_date"), old.alias("old"), new.alias("new"))

    upsert_event = when(
        calendar.before(snapshot_date).isNotNull(),
        build_change_event(snapshot_date, col("previous"), state),
    )
    delete_event = when(
        ~col("stays"),
        build_change_event(calendar.after(snapshot_date), state, lit(None)),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "created")
        .when(new.isNull(), "deleted")
        .when(old.dropFields("page_touched") != new.dropFields("page_touched"), "moved")
        .otherwise("touched")
    )
    return (
        versions.select("page_id", inline(array(upsert_event, delete_event)))
        .filter(~old.eqNullSafe(new))
        .select(
            "dump_date",
            "page_id",
            change_type.alias("change_type"),
            old["page_namespace"].alias("old_namespace"),
            old["page_title"].alias("old_title"),
            new["page_namespace"].alias("new_namespace"),
            new["page_title"].alias("new_title"),
        )
    )


def build_name_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive snapshots in which a page has the same name."""
    calendar = SnapshotCalendar(staged)
    dump_date = col("dump_date")
    page_window = Window.partitionBy("page_id").orderBy(dump_date)
    name = struct(*PAGE_NAME_COLUMNS)
    is_same_run = (lag(dump_date).over(page_window) == calendar.before(dump_date)) & (
        lag(name).over(page_window) == name
    )
    return (
        get_page_versions(staged)
        .withColumn("run_start", when(is_same_run, None).otherwise(dump_date))
        .withColumn("valid_from", F.max("run_start").over(page_window))
        .groupBy("page_id", "valid_from", *PAGE_NAME_COLUMNS)
        .agg(
            calendar.after(F.max(dump_date)).alias("valid_to"),
            F.max("page_touched").alias("last_touched"),
        )
        .select("page_id", "valid_from", "valid_to", *PAGE_NAME_COLUMNS, "last_touched")
    )


def find_backdated_pages(staged: DataFrame) -> DataFrame:
    """Find pages whose timestamp in a snapshot precedes the `latest_known` timestamp from earlier snapshots."""
    preceding_window = (
        Window.partitionBy("page_id")
        .orderBy("dump_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_page_versions(staged)
        .select(
            "dump_date",
            "page_id",
            "page_touched",
            F.max("page_touched").over(preceding_window).alias("latest_known"),
        )
        .filter(col("page_touched") < col("latest_known"))
        .withColumn("seconds_back", seconds_between("page_touched", "latest_known"))
    )


def compute_link_churn(staged: DataFrame, table: LinkTable, by: str) -> DataFrame:
    """Count added, removed and kept links per `by` value in each snapshot after the first, omitting unchanged groups.

    Each link's presence is encoded as a bitmask so that all snapshots are compared in one aggregation.
    """
    calendar = SnapshotCalendar(staged)
    mask_start = col("first")
    step = col("step")
    position = col("position")
    current_mask_start = position - position % STEPS_PER_MASK
    # Masks overlap: the first snapshot of each mask is also the last snapshot of the previous one.
    boundary_starts = when(
        (position == current_mask_start) & (position > 0),
        array(current_mask_start - STEPS_PER_MASK, current_mask_start),
    )
    presence_masks = (
        staged.dropna(subset=table.key)
        .withColumn("position", calendar.position(col("dump_date")))
        .withColumn(
            "first", explode(boundary_starts.otherwise(array(current_mask_start)))
        )
        .groupBy(*table.key, mask_start)
        .agg(bit_or(expr("shiftleft(1L, position - first)")).alias("seen"))
    )
    steps = lit(list(range(min(STEPS_PER_MASK, len(calendar.days) - 1)))).cast(
        "array<int>"
    )
    return (
        presence_masks.withColumn("step", explode(steps))
        .withColumns(
            {
                "dump_date": calendar.at(mask_start + step + 1),
                "bits": expr("shiftright(seen, step) & 3"),
            }
        )
        .filter(col("dump_date").isNotNull() & (col("bits") != 0))
        .groupBy("dump_date", by)
        .agg(
            *(
                count_if(col("bits") == bits).alias(change_type)
                for change_type, bits in _CHANGE_TYPE_MASKS.items()
            )
        )
        .filter(col("added") + col("removed") > 0)
    )


def compute_removed_link_impact(
    pages: DataFrame, links: DataFrame, staged_links: DataFrame
) -> DataFrame:
    """Return the outdated pages whose gap would shrink if links missing from the snapshot were removed."""
    live_links = (
        clean_links(staged_links, PAGELINKS).distinct().withColumn("live", lit(True))
    )
    flagged_links = links.join(live_links, PAGELINKS.key, "left")
    source_stats = (
        lookup_join(
            flagged_links,
            as_targets(pages),
            TARGET_JOIN_KEY,
            "left",
            HotKeys(links, TARGET_JOIN_KEY),
        )
        .groupBy(col("pl_from").alias("page_id"))
        .agg(
            F.min("target_touched").alias("oldest"),
            F.min(when(col("live"), col("target_touched"))).alias("oldest_live"),
            count_if(col("live").isNull()).alias("dead_links"),
        )
    )
    return (
        pages.join(source_stats, "page_id")
        .select(
            "page_id",
            seconds_between("oldest", "page_touched").alias("page_behind"),
            greatest(seconds_between("oldest_live", "page_touched"), lit(0)).alias(
                "live_behind"
            ),
            "dead_links",
        )
        .filter(col("page_behind") > col("live_behind"))
    )


def compute_namespace_trend(
    staged_pages: DataFrame, staged_links: DataFrame
) -> DataFrame:
    """Compute outdatedness per snapshot and namespace, evaluating snapshots independently in a single pass."""
    partition_cols = ["dump_date"]
    pages = materialize_if_large(clean_pages(staged_pages, partition_cols))
    links = clean_links(staged_links, PAGELINKS, *partition_cols)
    return (
        compute_page_gaps(pages, links, within=partition_cols)
        .groupBy("dump_date", "page_namespace")
        .agg(
            count("*").alias("pages"),
            count("page_behind").alias("outdated"),
            avg("page_behind").alias("mean_behind"),
            F.max("page_behind").alias("max_behind"),
        )
    )
