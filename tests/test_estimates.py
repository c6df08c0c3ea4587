"""Tests for sketch error bounds and for the precision and recall of similarity search."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from linkdrift import TableFolder
from linkdrift.operators import similarity
from linkdrift.operators.similarity import find_similar_sets
from linkdrift.operators.sketches import estimate_link_growth
from linkdrift.plans.incremental import add_link_summaries
from linkdrift.queries import estimates
from linkdrift.sources.database import Database
from tests.support.odd_wiki import SNAPSHOT_DATES
from tests.support.tables import (
    assert_same_rows,
    at,
    fetch_duckdb_rows,
    create_df,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_wiki():
    """Generate a wiki whose cardinality is too high for the sketches to be exact.

    Includes duplicates, nulls and heavy hitters on both sides of the reporting threshold.
    """
    rng = random.Random(1)
    hub_titles = [
        f"Hub:{link_count}"
        for link_count in (150, 199, 260, 15_000)
        for _ in range(link_count)
    ]
    staged_rows = [
        (rng.choice([*range(4), None]), -1, title, 0, snapshot_date)
        for snapshot_date in SNAPSHOT_DATES
        for title in [
            *hub_titles,
            None,
            *(str(rng.randrange(40_000)) for _ in range(35_000)),
        ]
    ]
    links = [
        (source, 0, str(target))
        for source in range(3000)
        for target in rng.sample(range(40_000), 40)
    ]
    members_by_category = {
        "No_links": [-1],
        "Small": [0],
        "Medium": range(100),
        "Large": range(3000),
    }
    return {
        "wiki_page": [
            (page_id, page_id % 2, str(page_id), at(rng.randrange(10**7)))
            for page_id in range(40_000)
        ],
        "wiki_pagelinks": links,
        "wiki_categorylinks": [
            (page_id, category)
            for category, page_ids in members_by_category.items()
            for page_id in page_ids
        ],
        "stg_pagelinks": staged_rows,
    }


@pytest.fixture(scope="module")
def wide_dir(wide_wiki, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("wide"), wide_wiki)


def test_category_reach_is_within_error_bounds(spark, wide_wiki, wide_dir):
    targets_by_source = defaultdict(list)
    targets_by_category = defaultdict(list)
    for source, _, title in wide_wiki["wiki_pagelinks"]:
        targets_by_source[source].append(title)
    for page_id, category in wide_wiki["wiki_categorylinks"]:
        targets_by_category[category] += targets_by_source[page_id]
    expected = [
        (name, len(links), pytest.approx(len(set(links)), rel=0.05))
        for name, links in targets_by_category.items()
    ]
    assert collect_sorted_rows(
        estimates.approx_category_reach(spark, wide_dir)
    ) == sorted(expected)


def test_outdatedness_quantiles_are_within_error_bounds(spark, wide_wiki, wide_dir):
    pages = wide_wiki["wiki_page"]
    gaps = defaultdict(list)
    for source, namespace, title in wide_wiki["wiki_pagelinks"]:
        gap = (pages[source][3] - pages[int(title)][3]).total_seconds()
        if pages[int(title)][1] == namespace and gap > 0:
            gaps[pages[source][1]].append(gap)
    rows = collect_sorted_rows(estimates.approx_outdatedness_quantiles(spark, wide_dir))
    assert [row[:3] for row in rows] == [
        (ns, pct, len(gaps[ns])) for ns in (0, 1) for pct in (50, 90, 99)
    ]
    for namespace, pct, edge_count, gap in rows:
        sorted_gaps = sorted(gaps[namespace])
        assert gap in sorted_gaps
        assert 100 * bisect_right(sorted_gaps, gap) >= (pct - 1) * edge_count
        assert 100 * bisect_left(sorted_gaps, gap) <= (pct + 1) * edge_count


def test_hot_targets_are_within_error_bounds(spark, wide_wiki, wide_dir):
    rows = collect_sorted_rows(estimates.approx_hot_targets(spark, wide_dir))
    for snapshot_date in SNAPSHOT_DATES:
        exact_counts = Counter(
            row[1:3]
            for row in wide_wiki["stg_pagelinks"]
            if row[-1] == snapshot_date and row[2] is not None
        )
        estimated_counts, total = {
            row[1:3]: row[3] for row in rows if row[0] == snapshot_date
        }, exact_counts.total()
        assert {
            target for target, count in exact_counts.items() if count >= 0.005 * total
        } <= estimated_counts.keys()
        for target, estimate in estimated_counts.items():
            assert exact_counts[target] >= 0.004 * total
            assert estimate == pytest.approx(exact_counts[target], abs=0.001 * total)


def assert_growth(growth_df, staged_rows):
    expected, seen = [], set()
    for snapshot_date in SNAPSHOT_DATES:
        links = [
            row[:3]
            for row in staged_rows
            if row[-1] == snapshot_date and None not in row
        ]
        seen.update(links)
        expected.append(
            (
                snapshot_date,
                len(links),
                *(
                    pytest.approx(len(set(link_keys)), rel=0.03)
                    for link_keys in (links, seen)
                ),
            )
        )
    assert collect_sorted_rows(growth_df) == expected


def test_link_growth_is_within_error_bounds(spark, wide_wiki, wide_dir):
    assert_growth(
        estimates.approx_link_growth(spark, wide_dir), wide_wiki["stg_pagelinks"]
    )


def test_link_summaries_are_incremental_and_idempotent(
    spark, wide_wiki, wide_dir, tmp_path
):
    database = Database(spark, tmp_path)
    staged_df = TableFolder(spark, wide_dir).staged("pagelinks")
    for batch_dates in (SNAPSHOT_DATES[:2], SNAPSHOT_DATES[1:]):
        version = add_link_summaries(
            database, staged_df.filter(col("dump_date").isin(batch_dates))
        )
    assert_growth(
        estimate_link_growth(version.table("link_summaries")),
        wide_wiki["stg_pagelinks"],
    )


def test_recomputing_monthly_summary_includes_late_arriving_rows(
    spark, wide_wiki, wide_dir, tmp_path
):
    database = Database(spark, tmp_path)
    staged_df = TableFolder(spark, wide_dir).staged("pagelinks")
    add_link_summaries(
        database,
        staged_df.filter(
            (col("dump_date") != SNAPSHOT_DATES[1]) | (col("pl_from") == 0)
        ),
    )
    version = add_link_summaries(database, staged_df, again=[SNAPSHOT_DATES[1]])
    assert_growth(
        estimate_link_growth(version.table("link_summaries")),
        wide_wiki["stg_pagelinks"],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_similar_pages_has_high_recall_and_exact_scores(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    approx_pairs = collect_sorted_rows(estimates.approx_similar_pages(spark, input_dir))
    exact_pairs = fetch_duckdb_rows(input_dir, estimates.ALL_SIMILAR_PAGES_SQL)
    assert (
        {pair for pair in exact_pairs if pair[2] == 1}
        <= set(approx_pairs)
        <= set(exact_pairs)
    )
    assert len(set(approx_pairs)) == len(approx_pairs) >= 0.9 * len(exact_pairs)


def test_lsh_finds_known_pairs_and_prunes_candidates_sharing_only_frequent_items(
    compiled, monkeypatch
):
    rng = random.Random(1)
    original_count_shared = similarity._count_shared
    candidate_counts = []
    sets = [rng.sample(range(100), 10) for _ in range(4000)]
    sets += [items[:7] for items in sets[:200]] + sets[200:250]

    def count_shared_spy(pairs_df, ordered_df):
        candidate_counts.append(pairs_df.count())
        return original_count_shared(pairs_df, ordered_df)

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    items_df = create_df(
        compiled,
        "set int, item int",
        [(set_id, item) for set_id, set_items in enumerate(sets) for item in set_items],
    )
    actual_pairs = {
        row[:2]
        for row in find_similar_sets(items_df, Fraction(7, 10), recall=0.995).collect()
    }
    known_pair_hits = [(set_id, 4000 + set_id) in actual_pairs for set_id in range(250)]
    assert sum(known_pair_hits[:200]) >= 195 and all(known_pair_hits[200:])
    assert candidate_counts[0] < 8000


def test_lsh_skips_bands_that_sampled_only_hot_items(compiled, monkeypatch):
    original_count_shared = similarity._count_shared
    candidate_counts = []
    sets = [[-1, -2, -3, item, item + 1000] for item in range(0, 2000, 4)]
    sets += [[*items, -4] for items in sets[:50]]

    def count_shared_spy(pairs_df, ordered_df):
        candidate_counts.append(pairs_df.count())
        return original_count_shared(pairs_df, ordered_df)

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    items_df = create_df(
        compiled,
        "set int, item int",
        [(set_id, item) for set_id, set_items in enumerate(sets) for item in set_items],
    )
    actual_pairs = {
        row[:2]
        for row in find_similar_sets(items_df, Fraction(7, 10), recall=0.995).collect()
    }
    assert actual_pairs == {(set_id, 500 + set_id) for set_id in range(50)}
    assert candidate_counts[0] < len(sets)


@pytest.mark.parametrize(
    ("threshold", "min_shared"),
    [(Fraction(1, 2), 3), (Fraction(7, 10), 2), (Fraction(1, 3), 1)],
)
def test_similar_sets_match_brute_force_comparison(at_scale, threshold, min_shared):
    rng = random.Random(1)
    sets = [{0, *rng.sample(range(1, 14), rng.randrange(9))} for _ in range(150)]
    sets += [set(range(500)), set(range(100, 550)), *[{0, 1, 2}] * 30]
    expected = [
        (
            id_a,
            id_b,
            len(set_a),
            len(set_b),
            len(set_a & set_b),
            len(set_a & set_b) / len(set_a | set_b),
        )
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= max(min_shared, threshold * len(set_a | set_b))
    ]
    items_df = create_df(
        at_scale,
        "set int, item int",
        [(set_id, item) for set_id, set_items in enumerate(sets) for item in set_items],
    )
    assert_same_rows(
        find_similar_sets(items_df, threshold, min_shared=min_shared).collect(),
        expected,
    )
