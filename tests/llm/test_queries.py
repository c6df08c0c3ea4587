"""Tests for the built-in corpus queries on the sample tables."""

import html
import re
from pathlib import Path

import pytest

from linkdrift.llm import queries
from linkdrift.llm.settings import read_table
from tests.llm.corpora import run_reference_sql
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.near_duplicate_groups, "documents", queries.NEAR_DUPLICATE_GROUPS_SQL),
        (
            queries.exact_duplicate_groups,
            "documents",
            queries.EXACT_DUPLICATE_GROUPS_SQL,
        ),
        (queries.nearest_embeddings, "embeddings", queries.NEAREST_EMBEDDINGS_SQL),
        (queries.language_model_scores, "documents", queries.UNIGRAM_SCORES_SQL),
    ],
    ids=["near duplicates", "exact duplicates", "embeddings", "unigrams"],
)
def test_query_matches_reference_sql(compiled, sample_dir, query, table, sql):
    columns, rows = run_reference_sql(sample_dir, table, sql)
    result = query(compiled, sample_dir)
    assert result.columns[: len(columns)] == columns
    assert_same_rows(result.select(columns).collect(), rows)


def test_identifies_languages_of_held_out_documents(compiled, sample_dir):
    docs = read_table(compiled, sample_dir, "documents")
    predictions_df = queries.document_languages(compiled, sample_dir).join(
        docs, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.99
    )


def test_detects_toxicity_in_held_out_documents(compiled, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions_df = queries.toxicity_scores(compiled, large_sample_dir).join(
        read_table(compiled, large_sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[0] <= 0.005 and positive_rates[1] >= 0.8


def test_extracted_main_text_matches_article_content(compiled, sample_dir):
    expected = []
    for page_id, url, markup in read_table(compiled, sample_dir, "pages").collect():
        article = markup.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in article.split("<p>")
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(compiled, sample_dir).collect(), expected)


def test_mixture_matches_domain_weights(compiled, sample_dir):
    tokens = dict(
        queries.source_mixture(compiled, sample_dir)
        .groupBy("domain")
        .sum("tokens_taken")
        .collect()
    )
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(queries.MIXTURE.levels[0].weights, abs=1e-5)


def test_packs_sample_with_under_one_percent_padding(compiled, sample_dir):
    mean_length_df = queries.packed_pieces(compiled, sample_dir).selectExpr(
        "sum(length) / count(DISTINCT sequence_id)"
    )
    assert 0.99 * 1024 < mean_length_df.first()[0] <= 1024
