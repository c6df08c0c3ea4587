"""Turn raw documents into packed training sequences in five stages, materializing the output of each.

Each stage is a function of `(spark, docs, sf_dir)`. All but the last return a subset of the rows in `docs` and
preserve every input column. Texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from linkdrift.llm.documents import (
    filter_kept_documents,
    deduplicate_by_id,
    filter_by_ids,
)
from linkdrift.llm.exact_dedup import find_exact_duplicates
from linkdrift.llm.language_id import LanguageFilters
from linkdrift.llm.mixing import mix_sources
from linkdrift.llm.near_dedup import find_near_duplicates
from linkdrift.llm.packing import assemble_sequences, pack_documents
from linkdrift.llm.settings import (
    MIXTURE,
    SEQUENCE_TOKENS,
    read_table,
    resolve_tokenizer_path,
    with_domain,
)
from linkdrift.session import build_session
from linkdrift.sources.scratch import Saved, materialize, scratch_scope

# Low enough to accept a text that mixes two or three of the known languages.
MIN_LANGUAGE_SCORE = 0.3

# Mixing follows deduplication, so reach the target weights by downsampling rather than repeating documents.
SINGLE_EPOCH_MIXTURE = replace(MIXTURE, corpus_share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no language, and set `lang` to the detected language.

    Languages are learned from rows with a `lang` label. If there are none, all texts containing a letter are kept.
    Classification uses only the text, so duplicate rows and null ids get no special handling.
    """
    filters = LanguageFilters.learn(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = docs.withColumn("lang", filters.verdict(spark))
    return scored.filter(col("lang.score") >= MIN_LANGUAGE_SCORE).withColumn(
        "lang", col("lang.lang_pred")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty. Null ids are dropped first, and only the longest row per id is considered.
    """
    docs = deduplicate_by_id(docs)
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates, keep the smallest id. Texts without words are in no group and stay.

    Rows without an id go, and of rows that share one, only the longest takes part.
    """
    docs = deduplicate_by_id(docs)
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents to match the mixture weights. A document that crosses a token budget is kept in full.

    A null `lang` or `source` forms its own group, and null text counts as one token. Rows with a null id are
    dropped, and rows with the same id are kept or dropped together.
    """
    sampled = mix_sources(with_domain(docs), SINGLE_EPOCH_MIXTURE)
    return filter_by_ids(docs, Saved(sampled.select("doc_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the chunks into sequences with `pack_documents`, adding a checksum per chunk."""
    return pack_documents(docs, resolve_tokenizer_path(), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table in `sf_dir`, writing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    with scratch_scope():
        chunks = run(build_session("corpus pipeline"), args.tables)
        assemble_sequences(chunks, SEQUENCE_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
