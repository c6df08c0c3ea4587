"""Tests for upserting pages and inserting missing links."""

import random

import pytest

from linkdrift.operators.links import audit_merge, clean_links, merge_links
from linkdrift.operators.pages import (
    PAGE_COLUMNS,
    IdentityStrategy,
    clean_pages,
    with_page_reject_reason,
    upsert_pages,
)
from linkdrift.schema import BASE_TABLES, PAGELINKS, STAGING_TABLES
from tests.support import plain
from tests.support.tables import at, create_df, collect_sorted_rows

OLD, NEW = at(0), at(60)
CURRENT_PAGES = [
    (1, 0, "A", OLD),
    (2, 0, "B", OLD),
    (3, 0, "C", OLD),
    (5, 0, "E", OLD),
    (7, 0, "G", OLD),
]
INCOMING_PAGES = [
    (1, 0, "A2", NEW),
    (20, 0, "B", NEW),
    (4, 0, "D", NEW),
    (7, 0, "C", NEW),
]


def upsert(spark, current, incoming, **options):
    """Run the page upsert and return the merged pages and the (ID, outcome, successor ID) of each dropped page."""
    input_dfs = (
        create_df(spark, BASE_TABLES["page"], rows) for rows in (current, incoming)
    )
    result_rows = upsert_pages(*input_dfs, **options).collect()
    dropped = sorted(
        (row.page_id, row.outcome, row.taken_by) for row in result_rows if not row.kept
    )
    return sorted(row[:4] for row in result_rows if row.kept), dropped


def test_upsert_keeps_recreated_page_id_and_flags_displaced_page_as_conflict(spark):
    pages, dropped = upsert(spark, CURRENT_PAGES, INCOMING_PAGES)
    assert pages == [
        (1, 0, "A2", NEW),
        (2, 0, "B", NEW),
        (4, 0, "D", NEW),
        (5, 0, "E", OLD),
        (7, 0, "C", NEW),
    ]
    assert dropped == [(3, "conflict", 7)]


def test_upsert_by_id_uses_incoming_id_for_recreated_page(spark):
    pages, dropped = upsert(
        spark, CURRENT_PAGES, INCOMING_PAGES, identity=IdentityStrategy.ID
    )
    assert pages == sorted([*INCOMING_PAGES, (5, 0, "E", OLD)])
    assert dropped == [(2, "replaced", 20), (3, "conflict", 7)]


def test_upsert_with_prune_matches_incoming_snapshot(spark):
    assert upsert(spark, CURRENT_PAGES, INCOMING_PAGES, prune=True)[0] == sorted(
        INCOMING_PAGES
    )


def test_upsert_allows_swapped_titles_and_older_timestamps(spark):
    swapped = [(1, 0, "B", at(-60)), (2, 0, "A", NEW)]
    assert upsert(spark, CURRENT_PAGES[:2], swapped) == (swapped, [])


@pytest.mark.parametrize("seed", range(2))
def test_upsert_with_key_collisions_matches_reference_and_is_idempotent(spark, seed):
    rng = random.Random(seed)
    page_ids = rng.sample(range(300), 150)
    titles = rng.sample(range(300), 150)
    current = [
        (page_id, 0, str(title), OLD) for page_id, title in zip(page_ids, titles)
    ]
    staged_rows = [
        (
            rng.randrange(300),
            0,
            str(rng.randrange(300)),
            0,
            0.0,
            plain.format_timestamp(at(rng.randrange(3))),
            0,
            None,
            None,
        )
        for _ in range(400)
    ]
    staged_df = create_df(spark, STAGING_TABLES["page"], staged_rows)
    incoming = collect_sorted_rows(clean_pages(staged_df))
    assert incoming == collect_sorted_rows(
        with_page_reject_reason(staged_df).filter("reason IS NULL").select(PAGE_COLUMNS)
    )
    merged, _ = upsert(spark, current, incoming)
    assert merged == sorted(
        plain.ProductionState(set(current)).merged(staged_rows, [], []).page
    )
    assert upsert(spark, merged, incoming) == (merged, [])


@pytest.mark.parametrize("session", ["spark", "at_scale"])
@pytest.mark.parametrize(("prune", "unlisted"), [(False, "present"), (True, "pruned")])
def test_merge_links_reports_outcomes_and_audit_counts(
    request, session, prune, unlisted
):
    spark = request.getfixturevalue(session)
    current = [(1, 0, "A"), (1, 0, "Old"), (3, 0, "A")]
    staged = [
        (1, 0, "A"),
        (1, 0, "B"),
        (1, 0, "B"),
        (99, 0, "A"),
        (2, None, "C"),
        (2, 0, "x" * 300),
    ]
    input_dfs = [
        create_df(spark, BASE_TABLES["pagelinks"], rows) for rows in (current, staged)
    ]
    result_df = merge_links(
        *input_dfs,
        create_df(spark, BASE_TABLES["page"], CURRENT_PAGES[:2]),
        PAGELINKS,
        prune
    )
    assert collect_sorted_rows(result_df.select(*PAGELINKS.key, "outcome")) == [
        (1, 0, "A", "present"),
        (1, 0, "B", "inserted"),
        (1, 0, "Old", unlisted),
        (2, 0, "C", "inserted"),
        (2, 0, "x" * 255, "inserted"),
        (3, 0, "A", "orphan"),
        (99, 0, "A", "orphan"),
    ]
    expected_audit = {
        "rows_in": 6,
        "defaulted": 1,
        "clipped": 1,
        "repeats": 1,
        "orphans": 1,
        "present": 1,
        "inserted": 3,
    }
    assert audit_merge(result_df).first().asDict() == expected_audit


def test_binary_titles_are_truncated_by_byte_length(spark):
    staged_df = create_df(
        spark,
        "pl_from bigint, pl_namespace int, pl_title binary",
        [(1, 0, b"\xff" * 300), (None, 0, None)],
    )
    assert collect_sorted_rows(clean_links(staged_df, PAGELINKS)) == [
        (0, 0, b""),
        (1, 0, b"\xff" * 255),
    ]
