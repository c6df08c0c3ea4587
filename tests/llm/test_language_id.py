"""Tests for language identification on held-out texts in synthetic languages."""

import random

import pytest

from linkdrift.llm.language_id import LanguageFilters
from tests.llm.corpora import SYLLABLES, make_documents, generate_text
from tests.support.tables import collect_sorted_rows

LABELLED_EXAMPLES = [
    (generate_text(seed, 60, language), language)
    for language in [*SYLLABLES, "aa"]
    for seed in range(20)
]


def train_filters(spark, examples, **options):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return LanguageFilters.learn(
        make_documents(spark, rows, ", lang string"), **options
    )


def predict_languages(spark, filters, texts):
    predictions_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", filters.verdict(spark)
    )
    return [tuple(prediction) for _, prediction in collect_sorted_rows(predictions_df)]


def test_identifies_languages_despite_noisy_and_missing_labels(spark):
    noisy_examples = [
        (generate_text(1, 200, "bb"), "aa"),
        (generate_text(1, 900, "cc"), None),
        (None, "bb"),
        ("123", "digits"),
        ("x", "und"),
    ]
    filters = train_filters(spark, LABELLED_EXAMPLES + noisy_examples)
    assert sorted(filters.languages) == sorted(SYLLABLES)
    texts = [
        generate_text(seed, 8, language).upper()
        for language in SYLLABLES
        for seed in range(100, 110)
    ]
    predictions = predict_languages(spark, filters, texts)
    assert [language for language, _ in predictions] == [
        language for language in SYLLABLES for _ in range(10)
    ]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_handles_edge_case_texts(spark):
    mixed_language_text = (
        f"{generate_text(1, 20_000, 'aa')} {generate_text(1, 80_000, 'bb')}"
    )
    texts = [None, "", " \n", "12 + 3² = 😀 _", "漢字かな", "да", mixed_language_text]
    *no_letter_preds, unseen_script_pred, short_pred, long_pred = predict_languages(
        spark, train_filters(spark, LABELLED_EXAMPLES), texts
    )
    assert no_letter_preds == [("und", 0.0)] * 4
    assert unseen_script_pred[0] in SYLLABLES and unseen_script_pred[1] < 0.2
    assert (short_pred[0], long_pred[0]) == ("cc", "bb")


def test_saturated_filter_false_positives_do_not_skew_prediction(spark):
    rng = random.Random(1)
    large_vocab_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=6)) for _ in range(1500)
    )
    filters = train_filters(
        spark, [*LABELLED_EXAMPLES, (large_vocab_text, "rich")], max_bytes=8192
    )
    assert max(filters.false_positive_rates()) > 0.8
    unseen_script_text = " ".join(
        "".join(rng.choices("აბგდევზთიკლმნოპჟრსტ", k=6)) for _ in range(1000)
    )
    [(language, score)] = predict_languages(
        spark, filters, [f"{generate_text(7, 1200)} {unseen_script_text}"]
    )
    assert (language, score) == ("aa", pytest.approx(0.5, abs=0.05))


def test_handles_more_than_eight_languages_and_breaks_ties(spark):
    alphabets = {
        f"l{index:02}": "".join(chr(0x4E00 + 5 * index + offset) for offset in range(5))
        for index in range(20)
    }
    filters = train_filters(
        spark,
        [
            *((text, language) for language, text in alphabets.items()),
            (alphabets["l19"], "twin"),
        ],
    )
    assert predict_languages(spark, filters, alphabets.values()) == [
        (language, 1.0) for language in alphabets
    ]


def test_empty_training_set_predicts_undetermined(spark):
    filters = train_filters(spark, [])
    assert predict_languages(spark, filters, ["some text"]) == [("und", 0.0)]
    assert predict_languages(spark, filters, []) == []
