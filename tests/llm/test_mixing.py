"""Tests for source mixing: hand-computed token budgets and the documents sampled to fill them."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from linkdrift.llm.mixing import MixtureLevel, MixtureRecipe, mix_sources
from tests.llm.corpora import make_documents, generate_text
from tests.support.tables import collect_sorted_rows

MIXTURE_LEVELS = [
    MixtureLevel("area", {"a": 3, "off": 0}),
    MixtureLevel("lang"),
    MixtureLevel("source", {"big": 2}),
]
AVAILABLE_BY_GROUP = {
    ("a", "en", "big"): 5000,
    ("a", "en", "tiny"): 10,
    ("a", "de", "small"): 50,
    ("a", None, None): 1000,
    ("b", "en", "big"): 300,
    ("off", "en", "big"): 100,
}


def corpus(spark):
    """Build a corpus of ten-token documents with the token totals in AVAILABLE_BY_GROUP."""
    groups = [
        group
        for group, available_tokens in AVAILABLE_BY_GROUP.items()
        for _ in range(available_tokens // 10)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 9), *group)
        for doc_id, group in enumerate(groups)
    ]
    return make_documents(spark, rows, ", area string, lang string, source string")


def sampled_totals_by_group(rows):
    totals = Counter()
    for row in rows:
        totals[row.area, row.lang, row.source] += row.tokens_taken
    return [totals[group] for group in AVAILABLE_BY_GROUP]


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        # Every group has enough tokens for its budget.
        (120, [20, 10, 30, 30, 30, 0]),
        # The shortfall of source "tiny" is reallocated within its language, and that of "de" within its area.
        (1200, [380, 20, 100, 400, 300, 0]),
        # Area "a" exceeds its 75% share only once area "b" is exhausted.
        (8000, [5280, 20, 100, 2000, 600, 0]),
        (10**15, [10_000, 20, 100, 2000, 600, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, expected):
    assert (
        sampled_totals_by_group(
            mix_sources(
                corpus(spark), MixtureRecipe(MIXTURE_LEVELS, tokens, max_epochs=2)
            ).collect()
        )
        == expected
    )


def test_leaf_group_fills_exact_budget_in_seeded_epoch_order(spark, at_scale):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            generate_text(doc_id, rng.randrange(40)),
            rng.choice(["hot"] * 8 + ["x", "y"]),
        )
        for doc_id in range(600)
    ]
    recipe = MixtureRecipe(
        [MixtureLevel("source", {"hot": 2.5})], tokens=10_007, max_epochs=3, seed=7
    )
    docs = make_documents(at_scale, rows, ", source string")

    epochs_df = docs.select("doc_id", "source", explode(lit([0, 1, 2])).alias("epoch"))
    tokens_by_source = defaultdict(list)
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(7).cast("long"), "epoch", "doc_id")
    ).collect():
        tokens_by_source[row.source] += [(row.doc_id, row.epoch)] * (
            len(rows[row.doc_id][1].split()) + 1
        )
    budgets = {"hot": 5559, "x": 2224, "y": 2224}
    expected = Counter(
        token
        for source, budget in budgets.items()
        for token in tokens_by_source[source][:budget]
    )

    def collect_token_counts(docs, recipe):
        return {
            (row.doc_id, row.epoch): row.tokens_taken
            for row in mix_sources(docs, recipe).collect()
        }

    assert collect_token_counts(docs.repartition(5), recipe) == expected
    assert (
        collect_token_counts(
            make_documents(spark, rows, ", source string"), replace(recipe, seed=8)
        )
        != expected
    )


def test_samples_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 100_000)),
        (4, "a b"),
        (4, "a b"),
        (None, "a\tb\nc"),
    ]
    recipe = MixtureRecipe([MixtureLevel("domain")])
    sampled_df = mix_sources(make_documents(spark, rows), recipe).select(
        "doc_id", "epoch", "tokens_taken"
    )
    assert collect_sorted_rows(sampled_df) == [
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 100_001),
        (4, 0, 3),
        (4, 0, 3),
        (None, 0, 4),
    ]
    assert mix_sources(make_documents(spark, []), recipe).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("source", {"a": -1})
