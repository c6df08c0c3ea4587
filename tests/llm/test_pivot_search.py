"""Tests for pivot-based vector search against a brute-force search."""

import math

import numpy as np
import pytest

from linkdrift.llm.pivot_search import Block, PivotTable, quantize
from tests.llm.corpora import with_conflicting_columns
from tests.support.tables import create_df, collect_sorted_rows


def run_pivot_search(spark, rows, k=5):
    vectors = quantize(
        with_conflicting_columns(
            create_df(spark, "vec_id long, embedding array<double>", rows)
        )
    )
    return collect_sorted_rows(
        PivotTable.build(vectors, pivot_count=6).search(
            vectors.filter("vec_id % 5 = 0"), k
        )
    )


def brute_force_search(rows, k=5):
    valid_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in {row for row in valid_rows if row[0] % 5 == 0}:
        scores = [
            (min(math.sumprod(query[: len(x)], x[: len(query)]), 2**63 - 1), -vec_id)
            for vec_id, x in valid_rows
        ]
        top_k = sorted(
            (score for score in scores if score[1] != -query_id), reverse=True
        )[:k]
        hits += [
            (query_id, rank, -vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(hits)


def test_search_matches_brute_force_across_blocks(at_scale, monkeypatch):
    monkeypatch.setattr("linkdrift.llm.pivot_search.MAX_BLOCK_VECTORS", 50)
    rng = np.random.default_rng(1)
    vectors = [
        *(rng.normal(size=(150, 6)) * rng.uniform(0.1, 3, (150, 1))).tolist(),
        *[[2.0] * 6] * 100,
    ]
    edge_cases = [
        None,
        [],
        [1.0, None],
        [math.nan],
        [0.0] * 6,
        [-math.inf],
        [4.0, -1.0],
        [0.5] * 9,
        [-0.001] * 6,
        [-9e7] * 6,
    ]
    rows = [
        *enumerate(vectors),
        *((1000 + 5 * n, vector) for n, vector in enumerate(edge_cases)),
        (2001, [-9e7] * 6),
    ]
    rows += [*rows[:7], (None, [9.0] * 6)]
    assert run_pivot_search(at_scale, rows) == brute_force_search(rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, None)],
        [(0, [1.0])],
        [(1, [1.0]), (2, [1.0])],
        [(0, [1.0]), (1, [-1.0])],
    ],
)
def test_search_handles_fewer_than_k_vectors(spark, rows):
    assert run_pivot_search(spark, rows) == brute_force_search(rows)


def test_prunes_most_clustered_vectors_before_scoring():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (20, 32))
    vectors = centroids[np.arange(4000) % 20] + rng.integers(-30, 30, (4000, 32))
    distances = np.linalg.norm(vectors[:, None] - vectors[:20], axis=2)
    block = Block(np.arange(4000), vectors, distances)
    for query_id in range(100, 120):
        _, scores, num_scored = block.best(
            query_id, vectors[query_id], distances[query_id], 5
        )
        assert (
            list(scores)
            == sorted(np.delete(vectors @ vectors[query_id], query_id), reverse=True)[
                :5
            ]
        )
        assert num_scored < 400
