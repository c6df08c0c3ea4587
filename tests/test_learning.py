"""Tests for the machine learning models, evaluated on held-out data."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from linkdrift import TableFolder
from linkdrift.graph.network import link_edges
from linkdrift.learning.age_clusters import AGE_BANDS, cluster_profiles
from linkdrift.learning.link_suggestion import (
    HALF_WEIGHT_SECONDS,
    OUTDATED_WEIGHT,
    suggest_links,
)
from linkdrift.learning.touch_forecast import forecast_touches
from linkdrift.operators.outdatedness import find_outdated_pages
from linkdrift.queries import estimates, graph
from linkdrift.queries.reports import RESOLVE_LINKS_SQL
from linkdrift.schema import BASE_TABLES, RESULT_TABLES
from tests.support.odd_wiki import SNAPSHOT_DATES
from tests.support.plain import parse_timestamp
from tests.support.tables import (
    assert_same_rows,
    at,
    fetch_duckdb_rows,
    create_df,
    collect_sorted_rows,
)


def fetch_resolved_edges(data_dir):
    return [edge[:2] for edge in fetch_duckdb_rows(data_dir, RESOLVE_LINKS_SQL)]


def group_suggestions_by_page(df):
    """Group (page, rank, suggestion, score) rows into a set of suggestions per page, asserting their rank order."""
    suggestions_by_page = {}
    for page, group in groupby(collect_sorted_rows(df), key=lambda row: row[0]):
        _, ranks, suggestions, scores, *_ = zip(*group)
        assert ranks == tuple(range(1, len(set(suggestions)) + 1))
        assert list(scores) == sorted(scores, reverse=True)
        suggestions_by_page[page] = set(suggestions)
    return suggestions_by_page


def test_touch_forecast_beats_random_baseline_on_holdout_month(spark, sample_dir):
    rows = estimates.touch_forecast(spark, sample_dir).collect()
    positive_scores, negative_scores = (
        np.array([row.score for row in rows if row.touched is label])
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert all(0 <= row.score <= 1 for row in rows)


def test_latest_snapshot_determines_labels_without_leaking_into_forecast(
    spark, wiki, odd_dir
):
    tables = TableFolder(spark, odd_dir)
    is_latest = col("dump_date") == SNAPSHOT_DATES[-1]
    pages_df = tables.staged("page")
    links_df = tables.staged("pagelinks")
    all_touched_df = pages_df.withColumn(
        "page_touched", coalesce(when(is_latest, b"20300101000000"), "page_touched")
    )
    original = forecast_touches(pages_df, links_df).collect()
    altered = forecast_touches(
        all_touched_df.repartition(3), links_df.filter(~is_latest)
    ).collect()
    assert original and {row[:2] for row in original} <= {row[:2] for row in altered}
    assert all(row.touched for row in altered)

    timestamps = sorted(
        (row[-1], row[0], row[5])
        for row in wiki["stg_page"]
        if None not in row[:3] and parse_timestamp(row[5])
    )
    before, after = (
        {
            page: timestamp
            for dump_date, page, timestamp in timestamps
            if dump_date == day
        }
        for day in SNAPSHOT_DATES[-2:]
    )
    expected_labels = [
        (page, after[page] > before[page]) for page in before if page in after
    ]
    assert sorted((row.page_id, row.touched) for row in original) == expected_labels


def test_category_suggestions_beat_popularity_baseline(spark, sample_dir):
    held_out = defaultdict(set)
    category_sizes = Counter()
    for page, category in fetch_duckdb_rows(
        sample_dir, "FROM wiki_categorylinks ORDER BY cl_to"
    ):
        if page % 5:
            category_sizes[category] += 1
        else:
            held_out[page].add(category)
    source_ids = {
        source_id
        for (source_id,) in fetch_duckdb_rows(
            sample_dir, "SELECT pl_from FROM wiki_pagelinks"
        )
    }
    suggestions = group_suggestions_by_page(
        estimates.category_suggestion(spark, sample_dir)
    )
    assert suggestions.keys() == held_out.keys() & source_ids
    assert all(
        len(categories & category_sizes.keys()) == 3
        for categories in suggestions.values()
    )
    baseline = {category for category, _ in category_sizes.most_common(3)}
    assert (
        np.mean(
            [
                bool(suggestions[page] & held_out[page])
                - bool(baseline & held_out[page])
                for page in suggestions
            ]
        )
        >= 0.05
    )


def test_category_suggestions_are_ranked_by_neighbour_votes(at_scale, wiki, odd_dir):
    page_ids, source_ids, member_ids = (
        {row[0] for row in wiki[f"wiki_{name}"]} for name in BASE_TABLES
    )
    held_out = {page for page in page_ids & source_ids & member_ids if page % 5 == 0}
    train_memberships = [
        row for row in wiki["wiki_categorylinks"] if row[0] not in held_out
    ]
    edges = fetch_resolved_edges(odd_dir)
    category_sizes = Counter(category for _, category in train_memberships)
    expected = []
    for page in held_out:
        neighbours = [
            src + dst - page for src, dst in edges if page in (src, dst) and src != dst
        ]
        votes = Counter(
            category
            for neighbour in neighbours
            for member, category in train_memberships
            if member == neighbour
        )
        ranked = sorted(
            (-votes[category] - size / len(train_memberships), category)
            for category, size in category_sizes.items()
        )
        expected += [
            (page, rank, category, -score)
            for rank, (score, category) in enumerate(ranked[:3], start=1)
        ]
    assert expected
    assert_same_rows(
        estimates.category_suggestion(at_scale, odd_dir).collect(), expected
    )


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def run_reference_k_means(points, seed):
    labels = np.random.default_rng(seed).integers(4, size=len(points))
    for _ in range(30):
        centroids = np.array([points[labels == label].mean(0) for label in set(labels)])
        labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    return labels


def assert_near_optimal_inertia(rows):
    points = np.array([[row[name] for name in AGE_BANDS] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    assert compute_inertia(points, labels) <= 1.2 * min(
        compute_inertia(points, run_reference_k_means(points, seed))
        for seed in range(100)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_age_clusters_have_near_optimal_inertia(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = estimates.category_age_clusters(spark, data_dir).collect()
    age_distribution_sql = """
        SELECT cl_to, avg((days < 30)::INT), avg((days >= 30 AND days < 180)::INT),
            avg((days >= 180 AND days < 730)::INT), avg((days >= 730)::INT)
        FROM (SELECT page_id, epoch(max(page_touched) OVER () - page_touched) / 86400 AS days FROM wiki_page)
        JOIN wiki_categorylinks ON cl_from = page_id GROUP BY 1 HAVING count(*) >= 5"""
    assert_same_rows(
        [row[:5] for row in rows], fetch_duckdb_rows(data_dir, age_distribution_sql)
    )
    assert_near_optimal_inertia(rows)


def create_profiles_df(spark, profiles):
    return create_df(spark, ", ".join(f"{name} double" for name in AGE_BANDS), profiles)


def test_clustering_separates_similar_profiles_despite_outlier_and_repartitioning(
    spark,
):
    profiles_df = create_profiles_df(
        spark,
        [
            *np.random.default_rng(1).dirichlet([10**6] * 4, size=900).tolist(),
            [1.0, 0, 0, 0],
        ],
    )
    clustered_rows = cluster_profiles(profiles_df).collect()
    assert_near_optimal_inertia(clustered_rows)
    assert sorted(cluster_profiles(profiles_df.repartition(7)).collect()) == sorted(
        clustered_rows
    )


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark, distinct):
    profiles = np.eye(4)[:distinct].tolist()
    clustered_df = cluster_profiles(
        create_profiles_df(spark, profiles + profiles[-1:] * 60)
    )
    assert set(collect_sorted_rows(clustered_df)) == {
        (*profile, cluster_id) for cluster_id, profile in enumerate(profiles)
    }


def test_suggests_only_new_links_between_distinct_existing_pages(spark, wiki, odd_dir):
    suggestions = group_suggestions_by_page(estimates.link_suggestion(spark, odd_dir))
    links = {(page, dst) for page in suggestions for dst in suggestions[page]}
    page_ids = {row[0] for row in wiki["wiki_page"]}
    assert links and links.isdisjoint(fetch_resolved_edges(odd_dir))
    assert all(src != dst and {src, dst} <= page_ids for src, dst in links)


def test_link_suggestions_are_fresh_and_diverse_and_recover_held_out_links(
    compiled, sample_dir
):
    tables = TableFolder(compiled, sample_dir)
    is_held_out = pmod(xxhash64("pl_from", "pl_title"), lit(10)) == 0
    pages_df = tables.pages
    train_links_df = tables.links.filter(~is_held_out)
    train_edges, test_edges = (
        set(collect_sorted_rows(link_edges(pages_df, split_df)))
        for split_df in (train_links_df, tables.links.filter(is_held_out))
    )
    suggestions = group_suggestions_by_page(
        suggest_links(
            pages_df,
            link_edges(pages_df, train_links_df),
            find_outdated_pages(pages_df, train_links_df),
        )
    )
    assert not any(
        page == target or (page, target) in train_edges
        for page in suggestions
        for target in suggestions[page]
    )
    assert len(suggestions) >= 0.99 * pages_df.count()

    outdated_ids = {
        page for page, _ in find_outdated_pages(pages_df, train_links_df).collect()
    }
    suggestion_counts = Counter(
        target for targets in suggestions.values() for target in targets
    )
    assert (
        np.mean([target in outdated_ids for target in suggestion_counts.elements()])
        < len(outdated_ids) / pages_df.count() - 0.1
    )
    assert max(suggestion_counts.values()) < 0.25 * len(suggestions)

    # Links to wiki-wide hubs are trivial suggestions, so exclude them when scoring both the model and the baseline.
    in_degrees = Counter(dst for _, dst in sorted(train_edges))
    popular_targets = [
        target
        for target, count in in_degrees.most_common()
        if count < 0.05 * len(suggestions)
    ]
    test_edges = [
        (src, dst)
        for src, dst in test_edges
        if in_degrees[dst] <= in_degrees[popular_targets[0]]
    ]
    baseline = {
        src: [
            dst
            for dst in popular_targets
            if dst != src and (src, dst) not in train_edges
        ][:5]
        for src, _ in test_edges
    }
    model_hits, baseline_hits = (
        sum(dst in predictions.get(src, ()) for src, dst in test_edges)
        for predictions in (suggestions, baseline)
    )
    assert model_hits > 1.5 * baseline_hits


def test_link_suggestions_match_exact_top_k(at_scale, monkeypatch):
    monkeypatch.setattr(
        "linkdrift.learning.link_suggestion.detect_communities",
        lambda nodes, _edges: nodes.withColumn("community", col("node") % 2),
    )
    ages = {page: page % 7 * 10**7 for page in range(60)}
    edges = {
        (int(src), int(dst))
        for src, dst in np.random.default_rng(1).integers(55, size=(80, 2))
    }
    edges |= {(0, dst) for dst in range(57)} | {(src, 1) for src in range(50)}
    in_degrees = Counter(dst for src, dst in edges if src != dst)
    expected = []
    freshness = {
        page: HALF_WEIGHT_SECONDS / (HALF_WEIGHT_SECONDS + age)
        for page, age in ages.items()
    }
    freshness[2] = (
        OUTDATED_WEIGHT * HALF_WEIGHT_SECONDS / (HALF_WEIGHT_SECONDS + ages[2] + 10**9)
    )
    for page in ages:
        community_in_degrees = Counter(
            dst for src, dst in edges if src != dst and src % 2 == page % 2
        )
        candidates = sorted(
            dst
            for dst in community_in_degrees
            if dst != page and (page, dst) not in edges
        )
        candidates.sort(
            key=lambda dst: -community_in_degrees[dst]
            / 30
            * (community_in_degrees[dst] / in_degrees[dst])
            * freshness[dst]
        )
        expected += [
            (page, rank, dst) for rank, dst in enumerate(candidates[:5], start=1)
        ]
    suggestions_df = suggest_links(
        create_df(
            at_scale,
            BASE_TABLES["page"],
            [(page, 0, str(page), at(-age)) for page, age in ages.items()],
        ),
        create_df(at_scale, "tail bigint, head bigint", edges),
        create_df(at_scale, RESULT_TABLES["pageoutdatedness"], [(2, 10**9)]),
    )
    assert (
        collect_sorted_rows(suggestions_df.select("page_id", "place", "target_id"))
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.touch_forecast,
        estimates.category_suggestion,
        estimates.category_age_clusters,
        estimates.link_suggestion,
        graph.link_communities,
    ],
)
def test_model_queries_return_no_rows_for_empty_wiki(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
