"""Rebuild a draft's result tables, validate its key constraints and publish it to readers."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, count_if, inline, lit, struct

from linkdrift.frames import union_all
from linkdrift.operators.categories import TieStrategy, rank_categories
from linkdrift.operators.keys import check_integrity
from linkdrift.operators.outdatedness import find_outdated_pages
from linkdrift.plans.policy import DEFAULT_POLICY, Policy
from linkdrift.schema import BASE_TABLES, PUBLISHED_TABLES, RESULT_TABLES
from linkdrift.session import run_concurrently
from linkdrift.sources.database import Draft, Version
from linkdrift.sources.scratch import scratch_scope
from linkdrift.sources.warehouse import Warehouse


def register_base_tables(
    warehouse: Warehouse, paths: Mapping[str, list[str]], copy: bool = False
) -> Draft:
    """Begin a draft that uses existing Parquet tables as its base tables.

    The files are referenced in place. With `copy`, the version can be read and restored without the originals.
    """
    draft = warehouse.production.begin()
    for name, schema in BASE_TABLES.items():
        draft.adopt(name, schema, paths[name])
    if copy:
        run_concurrently(
            draft.spark,
            [partial(draft.replace, name, draft.table(name)) for name in BASE_TABLES],
        )
    return draft


def check_tables(version: Version, names: Iterable[str]) -> None:
    """Raise `IntegrityError` if the stored data of any named table violates a key constraint."""
    check_integrity({name: version.table(name) for name in names})


def rebuild_outdatedness(draft: Draft, policy: Policy = DEFAULT_POLICY) -> None:
    """Derive `pageoutdatedness` from the draft's pages and links."""
    draft.replace(
        "pageoutdatedness",
        find_outdated_pages(
            draft.table("page"), draft.table("pagelinks"), policy.direction
        ),
    )


def rebuild_results(draft: Draft, policy: Policy = DEFAULT_POLICY) -> None:
    """Derive both result tables from the draft's base tables and validate their key constraints."""
    rebuild_outdatedness(draft, policy)
    tie_strategy = TieStrategy.ERROR if policy.fail_on_tie else TieStrategy.ONE
    memberships, outdatedness, pages = map(
        draft.table, ("categorylinks", "pageoutdatedness", "page")
    )
    with scratch_scope():
        draft.replace(
            "categoryoutdated",
            rank_categories(
                memberships, outdatedness, pages, policy.places, tie_strategy
            ),
        )
    check_tables(draft, RESULT_TABLES)


def publish(draft: Draft, policy: Policy = DEFAULT_POLICY) -> Version:
    """Rebuild the results, validate the key constraints of all five tables, and commit them atomically."""
    run_concurrently(
        draft.spark,
        [
            partial(rebuild_results, draft, policy),
            partial(check_tables, draft, BASE_TABLES),
        ],
    )
    return draft.commit()


def compare_versions(base: Version, others: Mapping[str, Version]) -> DataFrame:
    """Count distinct rows, and rows added and removed since `base`, per `label` in `others` and published table.

    All versions of a table are compared in a single aggregation, and versions with identical files are read once.
    """

    def compare_table(name: str) -> DataFrame:
        versions = [base, *others.values()]
        file_lists = [version.tables.get(name) for version in versions]
        canonical_indices = [file_lists.index(files) for files in file_lists]
        tagged = (
            versions[i].table(name).withColumn("holders", lit(1 << i))
            for i in set(canonical_indices)
        )
        distinct_rows = (
            union_all(tagged)
            .groupBy(PUBLISHED_TABLES[name].names)
            .agg(bit_or("holders").alias("holders"))
        )
        in_base, *in_others = (
            col("holders").bitwiseAND(1 << i) != 0 for i in canonical_indices
        )
        counts = (
            struct(
                lit(label),
                lit(name),
                *map(count_if, (in_other, in_other & ~in_base, in_base & ~in_other))
            )
            for label, in_other in zip(others, in_others)
        )
        column_names = "label", "table_name", "row_count", "rows_added", "rows_removed"
        return distinct_rows.select(inline(array(*counts))).toDF(*column_names)

    return union_all(map(compare_table, PUBLISHED_TABLES))


def build_page_stats(version: Version) -> DataFrame:
    """Return each published page with its `links`, `categories` and `categories_won` counts and its `page_behind`."""
    page_ids_by_metric = {
        "links": version.table("pagelinks").select("pl_from"),
        "categories": version.table("categorylinks").select("cl_from"),
        "categories_won": version.table("categoryoutdated").select("page_id"),
    }
    pages = version.table("page")
    for metric, page_ids in page_ids_by_metric.items():
        pages = pages.join(
            page_ids.groupBy(page_ids.columns).count().toDF("page_id", metric),
            "page_id",
            "left",
        )
    return pages.fillna(0, list(page_ids_by_metric)).join(
        version.table("pageoutdatedness"), "page_id", "left"
    )
