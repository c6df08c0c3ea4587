"""Predefined queries that run the corpus operators on a directory of `<table>.parquet` inputs.

Each query is a function of `(spark, data_dir)`. Where SQL can express a result, or some of its columns, the
function is followed by a straightforward DuckDB reference query, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower

from linkdrift.llm.documents import in_fold
from linkdrift.llm.exact_dedup import find_exact_duplicates
from linkdrift.llm.language_id import LanguageFilters
from linkdrift.llm.lm_scoring import LanguageModel
from linkdrift.llm.mixing import mix_sources
from linkdrift.llm.near_dedup import find_near_duplicates
from linkdrift.llm.packing import pack_documents
from linkdrift.llm.pivot_search import PivotTable, quantize
from linkdrift.llm.settings import (
    MIXTURE,
    SEQUENCE_TOKENS,
    read_table,
    resolve_tokenizer_path,
    with_domain,
)
from linkdrift.llm.toxicity import ToxicityModel
from linkdrift.llm.wrappers import extract_main_text

TOXICITY_THRESHOLD = 0.7

_WORDS_SQL = r"""regexp_extract_all(
  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one that stays."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
    AS shingle
  FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared >= 75 * (x.n + y.n - shared)),
reach(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each embedding whose id is a multiple of 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return PivotTable.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = LanguageModel.train(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    score_columns = ["base_score", "score", "bits_per_byte"]
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        *score_columns,
    )


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
  SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append({_WORDS_SQL}, ' end')) AS token
  FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
  sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mixture the size of the corpus, with target weights for domains, languages and sources."""
    return mix_sources(with_domain(read_table(spark, data_dir, "documents")), MIXTURE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = LanguageFilters.learn(docs.filter(~held_out)).verdict(spark)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", held_out.alias("held_out"), "verdict.*"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document is kept."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
  SELECT doc_id, length(coalesce(text, '')) AS size,
    sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
  count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(),
        SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
