"""Tests for each corpus pipeline stage, using documents with known data quality issues."""

import pyarrow.parquet as pq

import corpus_pipeline
from linkdrift.sources.scratch import materialize
from tests.llm.corpora import make_documents, generate_text
from tests.support.tables import create_arrow_table, collect_sorted_rows

LANGUAGES = {"en": "aa", "de": "bb"}
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60, LANGUAGES[lang]), lang, f"src{doc_id % 7}")
    for doc_id, lang in enumerate(["en", "en", "en", "de"] * 60)
]
EDGE_CASE_DOCS = [
    (500, generate_text(500, 60), None, None),
    (501, generate_text(501, 60, "bb"), "en", "src1"),
    (502, generate_text(502, 30_000), "en", None),
]
UNREADABLE_DOCS = [
    (600 + i, text, None, "src0")
    for i, text in enumerate([None, "", "1 2 3", "漢字 かな"])
]
EXACT_DUPLICATES = [
    (700, CLEAN_DOCS[0][1].replace(" ", "\n"), "en", "src3"),
    CLEAN_DOCS[1],
    (None, generate_text(700, 60), "en", "src0"),
]
NEAR_DUPLICATES = [
    (800, CLEAN_DOCS[2][1] + " kalo", "en", "src0"),
    (801, CLEAN_DOCS[3][1].title().replace("Ä", "ä"), "de", "src0"),
]


def get_sorted_ids(rows):
    return sorted((row[0] for row in rows), key=str)


def test_each_stage_drops_only_expected_rows(spark):
    rows = (
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + NEAR_DUPLICATES
        + EXACT_DUPLICATES
        + UNREADABLE_DOCS
    )
    docs = make_documents(spark, rows, ", lang string, source string")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, "unused"))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs, outputs[name] = result, result.collect()

    assert get_sorted_ids(outputs["language_id"]) == get_sorted_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + NEAR_DUPLICATES + EXACT_DUPLICATES
    )
    assert sorted(
        row.lang for row in outputs["language_id"] if row.doc_id in (500, 501)
    ) == ["de", "en"]
    assert get_sorted_ids(outputs["exact_dedup"]) == get_sorted_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + NEAR_DUPLICATES
    )
    assert get_sorted_ids(outputs["near_dedup"]) == get_sorted_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS
    )
    unsampled_rows = set(outputs["near_dedup"]) - set(outputs["mixing"])
    assert unsampled_rows and set(outputs["mixing"]) < set(outputs["near_dedup"])
    assert {row.doc_id for row in outputs["packing"]} == {
        row.doc_id for row in outputs["mixing"]
    }


def test_exact_dedup_keeps_one_complete_row_for_skewed_id(at_scale):
    docs = make_documents(
        at_scale,
        [*[(1, "the same row")] * 300, (1, "short"), (2, "the samerow"), (3, None)],
    )
    expected = make_documents(at_scale, [(1, "the same row"), (3, None)])
    assert collect_sorted_rows(
        corpus_pipeline.drop_exact_duplicates(at_scale, docs, "unused")
    ) == collect_sorted_rows(expected)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    empty_table = create_arrow_table(
        "doc_id long, text string, lang string, source string", []
    )
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = make_documents(
        spark, [(1, "é", None), (2, "42", None), (3, None, None)], ", lang string"
    )
    assert get_sorted_ids(
        corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ) == [1]
