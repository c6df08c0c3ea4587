"""Incremental table updates from streams of page links and category memberships.

Duplicate links can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
Instead, all keys are kept in Spark's state store, which the first batch seeds from the target table.
Later batches never read that table, so their cost scales with batch size.
Each job is the only writer to its database and treats the `page` table as static.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from linkdrift.operators.categories import get_most_outdated_per_category, most_outdated
from linkdrift.operators.keys import anti_join
from linkdrift.operators.links import clean_links, flag_orphans
from linkdrift.operators.outdatedness import find_outdated_pages
from linkdrift.schema import BASE_TABLES, CATEGORYLINKS, PAGELINKS, LinkTable
from linkdrift.session import run_concurrently
from linkdrift.sources.database import Database, Draft
from linkdrift.sources.files import HadoopPath, stream_parquet, write_new_folder
from linkdrift.sources.scratch import materialize, materialize_if_large
from linkdrift.streaming.batches import (
    BatchHandler,
    upsert_aggregates,
    checkpoint_folder,
    commit_batches,
)


def append_new_links(
    staged: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Append new, deduplicated links to `pagelinks`. Links with no matching source page go to `pagelinks_orphans`."""
    return _append_absent(staged, database, PAGELINKS, "new_links", interval)


def track_outdatedness(
    staged: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Upsert pages into `pageoutdatedness` when a streamed link increases their outdatedness. Duplicates are no-ops."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        outdated_df = find_outdated_pages(
            draft.table("page"), clean_links(batch_df, PAGELINKS)
        )
        existing_df = draft.table("pageoutdatedness").withColumnRenamed(
            "page_behind", "stored"
        )
        updates_df = outdated_df.join(existing_df, "page_id", "left").filter(
            col("page_behind") > coalesce("stored", lit(0))
        )
        draft.upsert("pageoutdatedness", updates_df, ["page_id"])

    return commit_batches(
        staged.select(PAGELINKS.key), database, "outdatedness", apply_batch, interval
    )


def track_category_ranking(
    staged: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Maintain each category's size and most outdated member in `category_ranking`, seeded from `categorylinks`."""

    def update_ranking(draft: Draft, appended_df: DataFrame) -> None:
        batch_ranking_df = get_most_outdated_per_category(
            appended_df, draft.table("pageoutdatedness")
        )
        most_outdated_page = most_outdated(behind="page_outdatedness")
        upsert_aggregates(
            draft,
            "category_ranking",
            batch_ranking_df,
            ["category"],
            members=F.sum("members"),
            page_id=most_outdated_page["page_id"],
            page_outdatedness=most_outdated_page["page_outdatedness"],
        )

    initial_draft = database.begin()
    if "category_ranking" not in initial_draft.tables:
        flagged_df = flag_orphans(
            initial_draft.table("categorylinks"),
            initial_draft.table("page"),
            CATEGORYLINKS,
        )
        members_df = (
            flagged_df.filter(~col("is_orphan")).select(CATEGORYLINKS.key).distinct()
        )
        initial_draft.replace(
            "category_ranking",
            get_most_outdated_per_category(
                members_df, initial_draft.table("pageoutdatedness")
            ),
        )
        initial_draft.commit()
    return _append_absent(
        staged, database, CATEGORYLINKS, "category_ranking", interval, update_ranking
    )


def _append_absent(
    staged: DataFrame,
    database: Database,
    table: LinkTable,
    job_name: str,
    interval: str | None,
    on_appended: BatchHandler | None = None,
) -> StreamingQuery:
    """Append new rows to `table` or its orphans table, and pass the appended non-orphan rows to `on_appended`."""
    orphans_table = f"{table.name}_orphans"
    database.create_missing({orphans_table: BASE_TABLES[table.name]})

    def apply_batch(draft: Draft, batch_df: DataFrame, is_first: bool = False) -> None:
        incoming_df = materialize(batch_df.filter(~col("stored")).drop("stored"))
        flagged_df = materialize_if_large(
            flag_orphans(incoming_df, draft.table("page"), table)
        )

        def append_rows(table_name: str, is_orphan: bool) -> DataFrame:
            links_df = flagged_df.filter(col("is_orphan") == is_orphan)
            # Anti-join the first batch, where a streamed duplicate may reach the state store before its seed row.
            return draft.append(
                table_name,
                (
                    anti_join(links_df, draft.table(table_name), table.key)
                    if is_first
                    else links_df
                ),
            )

        append_tasks = [
            partial(append_rows, table.name, False),
            partial(append_rows, orphans_table, True),
        ]
        appended_df, _ = run_concurrently(draft.spark, append_tasks)
        if on_appended:
            on_appended(draft, appended_df)

    seed_df = _create_seed_stream(database, table, orphans_table, job_name).withColumn(
        "stored", lit(True)
    )
    deduplicated_df = (
        clean_links(staged, table)
        .withColumn("stored", lit(False))
        .unionByName(seed_df)
        .dropDuplicates(table.key)
    )
    return commit_batches(
        deduplicated_df,
        database,
        job_name,
        apply_batch,
        interval,
        apply_first=partial(apply_batch, is_first=True),
    )


def _create_seed_stream(
    database: Database, table: LinkTable, orphans_table: str, job_name: str
) -> DataFrame:
    """Stream the non-orphan rows of `table` and all rows of `orphans_table` as of checkpoint creation.

    The rows are copied into the checkpoint folder because a query must resume with the same sources.
    """
    checkpoint_path = checkpoint_folder(database.root, job_name)
    marker_file = HadoopPath(database.spark, f"{checkpoint_path}/seed.txt")
    if not marker_file.exists():
        version = database.latest()
        seed_name = f"seed-{uuid4().hex}"
        valid_df = flag_orphans(
            version.table(table.name), version.table("page"), table
        ).filter(~col("is_orphan"))
        write_new_folder(
            valid_df.select(table.key).unionByName(version.table(orphans_table)),
            f"{checkpoint_path}/{seed_name}",
        )
        marker_file.create_once(seed_name)
    return stream_parquet(
        database.spark,
        f"{checkpoint_path}/{marker_file.read_text()}",
        BASE_TABLES[table.name],
    )
