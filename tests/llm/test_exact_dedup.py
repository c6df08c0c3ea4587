"""Tests for exact deduplication and the underlying minimal perfect hash."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from linkdrift.llm.exact_dedup import (
    DigestIndex,
    find_incremental_duplicates,
    find_exact_duplicates,
)
from linkdrift.llm.perfect_hash import build_levels, find_slots
from tests.llm.corpora import make_documents, generate_text
from tests.support.tables import collect_sorted_rows

TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a b",
        "ab",
        "a\nb",
        "A b",
        "a\xa0b",
        "😀 😀",
        "😀😀",
        "😀  😀",
    ),
    *(generate_text(seed % 150, 6) + " " * (seed % 4) for seed in range(400)),
    *["a text with very many copies"] * 300,
    *(
        generate_text(1, 200_000),
        generate_text(1, 200_000) + "\n",
        generate_text(1, 200_000) + "!",
    ),
]
ROWS = list(zip(random.Random(1).sample(range(2000), len(TEXTS)), TEXTS))


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256(
            re.sub("[\x20\x09-\x0d]", "", text or "").encode()
        ).digest()
        groups[digest].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        for digest, group in groups.items()
        for _, doc_id in group
    )


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr("linkdrift.llm.exact_dedup.MIN_SHARD_DIGESTS", 10)
    monkeypatch.setattr("linkdrift.llm.exact_dedup.MAX_SHARD_DIGESTS", 40)


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 4), dtype=np.uint64
    )
    keys[:, :3] = keys[:1, :3]
    levels = build_levels(keys)
    assert sorted(find_slots(levels, keys)) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 4 * count + 512


@pytest.mark.parametrize("historical", [None, "false", "doc_id % 3 > 0"])
def test_matches_full_corpus_dedup_for_any_historical_split(at_scale, historical):
    docs_df = make_documents(at_scale, [*ROWS, *ROWS[:5], (None, "a b")])
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df, historical and expr(historical))
    ) == reference_exact_dedup(ROWS + ROWS[:5])


def test_saved_index_deduplicates_new_documents_without_historical_text(
    spark, tmp_path
):
    first_df, second_df, new_df = (
        make_documents(spark, ROWS[offset::3]) for offset in range(3)
    )
    DigestIndex.of(first_df).extended(second_df).write(str(tmp_path / "index"))
    result_df = find_incremental_duplicates(
        new_df, DigestIndex.read(spark, str(tmp_path / "index"))
    )
    assert collect_sorted_rows(result_df) == [
        row for row in reference_exact_dedup(ROWS) if row[0] in dict(ROWS[2::3])
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
