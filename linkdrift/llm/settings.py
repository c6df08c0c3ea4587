"""Corpus table locations and settings for the built-in queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from linkdrift.llm.mixing import MixtureLevel, MixtureRecipe

SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"

# Sources by domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
}

MIXTURE = MixtureRecipe(
    levels=[
        MixtureLevel("domain", {"web": 0.4, "books": 0.35, "news": 0.25}),
        MixtureLevel(
            "lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, default=0.05
        ),
        MixtureLevel("source"),
    ],
    max_epochs=3,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def with_domain(docs: DataFrame) -> DataFrame:
    domain_cases = (
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))
