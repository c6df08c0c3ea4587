"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkdrift.llm.minhash import MinHashScheme, sketch_distances
from linkdrift.llm.near_dedup import _LinkSearch, find_near_duplicates
from tests.llm.corpora import make_documents, generate_text, generate_words
from tests.support.plain import compute_shortest_distances
from tests.support.tables import collect_sorted_rows


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_dedup(rows):
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        and 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    edges += [edge[::-1] for edge in edges]
    groups = {}
    for doc_id in sorted(shingles):
        if doc_id not in groups:
            groups |= dict.fromkeys(compute_shortest_distances(edges, doc_id), doc_id)
    return sorted(
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    )


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = f"x{rng.random()}"
    return " ".join(edited)


def make_edge_case_texts():
    rng = random.Random(1)
    vocab = [f"w{i}" for i in range(400)]
    original = generate_words(rng, 120)
    passage = generate_text(2, 60)
    long_original = generate_words(rng, 60_000)
    return [
        *(None, None, "", " \t\n", "one", "ONE ", "one two", "É", "é"),
        *("a b c d e", "A\x0bB\x0cc\rd\te", "a b\xa0c d e"),
        # Jaccard similarities of 30/40 (exactly at the threshold) and 29/39 (just below it).
        *(
            " ".join(vocab[:34]),
            " ".join(vocab[:44]),
            " ".join(vocab[50:83]),
            " ".join(vocab[50:93]),
        ),
        # A transitive chain of near duplicates whose endpoints share no shingles.
        *(" ".join(vocab[start : start + 80]) for start in range(100, 300, 8)),
        # Variants with pairwise similarity near the threshold; the original text is excluded.
        *(apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)),
        *(
            f"{passage} {generate_text(seed, rng.randint(8, 60))}"
            for seed in range(10, 70)
        ),
        *[generate_text(3, 40)] * 100,
        *(
            apply_random_edits(rng, long_original, num_edits)
            for num_edits in (0, 500, 4000)
        ),
    ]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_groups_match_brute_force(request, session, monkeypatch):
    if session == "at_scale":
        monkeypatch.setattr("linkdrift.llm.near_dedup.TILE_SIDE", 16)
        monkeypatch.setattr("linkdrift.llm.near_dedup.MIN_SHARD_BYTES", 1000)
    texts = make_edge_case_texts()
    rows = list(zip(random.Random(2).sample(range(-500, 500), len(texts)), texts))
    duplicate_rows = [
        *rows[:30],
        (rows[40][0], "a shorter text under the same id"),
        (None, rows[41][1]),
    ]
    groups_df = find_near_duplicates(
        make_documents(request.getfixturevalue(session), rows + duplicate_rows)
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_dedup(rows)


def test_large_group_and_shared_passage_need_few_exact_comparisons(
    compiled, monkeypatch
):
    rng = random.Random(1)
    original = generate_text(1, 150).split()
    passage = generate_text(2, 100)
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(3000)
    ] + [" ".join(original)]
    overlapping_texts = [
        f"{passage} {generate_text(seed, 25)}" for seed in range(10, 3010)
    ]
    original_confirm = _LinkSearch._confirm
    comparison_counts = []

    def spy_confirm(search, candidates_df, texts):
        comparison_counts.append(candidates_df.selectExpr("explode(hosts)").count())
        return original_confirm(search, candidates_df, texts)

    monkeypatch.setattr(_LinkSearch, "_confirm", spy_confirm)
    actual = collect_sorted_rows(
        find_near_duplicates(
            make_documents(compiled, enumerate(near_duplicates + overlapping_texts))
        )
    )
    assert [row[2] for row in actual] == [0] * 3001 + list(range(3001, 6001))
    assert sum(comparison_counts) < 0.01 * (
        math.comb(len(near_duplicates), 2) + math.comb(len(overlapping_texts), 2)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_odd_sketches_keep_pairs_at_threshold_and_reject_half_similar_pairs():
    scheme = MinHashScheme()

    def compute_distances(num_shared, num_unique):
        texts = [
            " ".join(
                f"{pair}:{i}" for i in range(start, start + num_shared + num_unique + 4)
            ).encode()
            for pair in range(200)
            for start in (0, num_unique)
        ]
        [batch] = scheme.sketch(
            [pa.record_batch({"doc_id": range(400), "text": texts})]
        )
        sketches = np.array(batch["sketch"].to_pylist())
        return sketch_distances(sketches[::2], sketches[1::2]).diagonal()

    assert compute_distances(num_shared=100, num_unique=0).max() == 0
    assert (
        compute_distances(num_shared=300, num_unique=50).max()
        <= scheme.max_sketch_distance()
    )
    assert (
        compute_distances(num_shared=200, num_unique=100) > scheme.max_sketch_distance()
    ).mean() > 0.9
