"""Tests for toxicity classification on held-out texts. Insults and group names are made-up words."""

import random
from itertools import combinations

import numpy as np
import pytest

from linkdrift.llm.factorization import FactorizationMachine, SparseRows, Training
from linkdrift.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    make_documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support.tables import create_df, collect_sorted_rows

INSULTS = ["blorf", "snargle", "quux"]
GROUPS = ["zendari", "vulmen", "ykkish"]


def fit_model(spark, examples, **options):
    labels = create_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
    )
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    return ToxicityModel.fit(docs, with_conflicting_columns(labels), **options)


def score_texts(spark, model, texts):
    return np.array(
        [
            score
            for _, score in collect_sorted_rows(
                make_documents(spark, enumerate(texts)).select("doc_id", model.score())
            )
        ]
    )


def generate_labeled_examples(count, label_fn):
    """Generate texts that may contain an insult and a group name, labeled by `label_fn(has_insult, has_group)`."""
    rng, examples = random.Random(count), []
    for _ in range(count):
        has_insult = rng.random() < 0.5
        has_group = rng.random() < 0.5
        words = (
            generate_words(rng, 25)
            + rng.choices(INSULTS, k=has_insult)
            + rng.choices(GROUPS, k=has_group)
        )
        examples.append(
            (
                " ".join(rng.sample(words, len(words))),
                int(label_fn(has_insult, has_group)),
            )
        )
    return examples


def compute_accuracy(spark, label_fn, training):
    texts, labels = zip(*generate_labeled_examples(300, label_fn))
    return np.mean(
        (
            score_texts(
                spark,
                fit_model(
                    spark, generate_labeled_examples(1500, label_fn), training=training
                ),
                texts,
            )
            >= 0.7
        )
        == labels
    )


def test_learns_insult_and_group_cooccurrence(spark):
    assert (
        compute_accuracy(
            spark, lambda has_insult, has_group: has_insult and has_group, Training()
        )
        > 0.97
    )


def test_learning_xor_requires_pairwise_interactions(spark):
    def xor(has_insult, has_group):
        return has_insult != has_group

    assert (
        compute_accuracy(spark, xor, Training(rank=0))
        < 0.7
        < 0.95
        < compute_accuracy(spark, xor, Training())
    )


def test_duplicate_examples_do_not_displace_insult_features(spark):
    examples = [
        *generate_labeled_examples(120, lambda has_insult, _has_group: has_insult),
        *((generate_text(seed, 25), 0) for seed in range(400)),
    ]
    model = fit_model(
        spark, [*examples, *[(f"{generate_text(1, 3000, 'bb')} blorf", 1)] * 100]
    )
    texts, labels = zip(
        *generate_labeled_examples(200, lambda has_insult, _has_group: has_insult)
    )
    assert np.mean((score_texts(spark, model, texts) >= 0.7) == labels) > 0.97


def test_learns_rare_group_terms_among_many_more_predictive_terms(spark):
    predictive_examples = [
        (f"{generate_text(seed % 2, 3000, 'bb')} text{seed}", 1) for seed in range(40)
    ]
    examples = [
        *generate_labeled_examples(
            400, lambda has_insult, has_group: has_insult and has_group
        ),
        *predictive_examples,
    ]
    rare_examples = [
        (f"{generate_text(seed, 25)} wibbish {'blorf' * (seed % 2)}", seed % 2)
        for seed in range(24)
    ]
    texts = [
        f"{generate_text(77, 25)} {suffix}"
        for suffix in ("wibbish blorf", "wibbish", "blorf")
    ]
    pair_score, *single_term_scores = score_texts(
        spark, fit_model(spark, [*examples, *rare_examples]), texts
    )
    assert max(single_term_scores) < 0.3 < 0.7 < pair_score


def test_distributed_training_matches_local_training(spark, monkeypatch):
    examples = generate_labeled_examples(
        100, lambda has_insult, has_group: has_insult and has_group
    )
    training = Training(steps=4, batch_rows=50)
    expected = fit_model(spark, examples, training=training).machine
    monkeypatch.setattr("linkdrift.llm.toxicity.MAX_FETCHED_TERMS", 0)
    actual = fit_model(spark, examples, training=training).machine
    for name in ("bias", "weights", "factors"):
        assert np.allclose(getattr(actual, name), getattr(expected, name), atol=1e-3)


def test_handles_edge_case_texts_and_labels(at_scale):
    examples = [
        *generate_labeled_examples(400, lambda has_insult, _has_group: has_insult),
        (None, 0),
        ("", 0),
        ("blorf", None),
    ]
    texts = [
        None,
        "",
        "?!",
        "BLORF!",
        "well,blorf",
        generate_text(1, 30),
        f"{generate_text(1, 30)} " * 5000 + "snargle",
    ]
    null, empty, punctuation, uppercase, comma_joined, clean, trailing_insult = (
        score_texts(at_scale, fit_model(at_scale, examples), texts)
    )
    assert null == empty == punctuation
    assert (
        0
        <= max(null, clean)
        < 0.3
        < 0.7
        < min(uppercase, comma_joined, trailing_insult)
        <= 1
    )


def test_model_is_independent_of_duplicate_rows_and_partitioning(spark):
    examples = generate_labeled_examples(100, lambda has_insult, _has_group: has_insult)
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    labeled_df = make_documents(
        spark, [*rows, *rows[:20], (None, "quux", 0)], ", toxic int"
    ).repartition(3)
    model = ToxicityModel.fit(labeled_df, labeled_df, max_examples=80)
    expected = fit_model(spark, examples, max_examples=80)
    assert np.array_equal(model.machine.factors, expected.machine.factors)


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_model(spark, [])
    assert list(score_texts(spark, model, ["blorf", None])) == [0.5, 0.5]
    assert list(score_texts(spark, model, [])) == []


def test_linear_time_formula_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        np.array([0.2]), rng.normal(size=6), rng.normal(size=(3, 6))
    )
    features = np.array([0, 2, 3, 5])
    values = rng.uniform(size=4)
    pairwise_sum = sum(
        a @ b for a, b in combinations((model.factors[:, features] * values).T, 2)
    )
    logit = 0.2 + model.weights[features] @ values + pairwise_sum
    [actual] = model.probabilities(SparseRows(np.zeros(4, int), features, values, 1))
    assert actual == pytest.approx(1 / (1 + np.exp(-logit)))
