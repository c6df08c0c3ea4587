"""Helpers for building small synthetic test corpora from random syllables."""

import random
import zlib

import duckdb

from tests.support.tables import create_df

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "zer schu grö pfä witz dach bel".split(),
    "cc": "да ко ми ру же ло ва".split(),
}

# Column names that the operators use in their intermediate and final results.
CONFLICTING_COLUMN_NAMES = (
    "bucket copy count digest domain entries epoch host ids kept key label lang_pred length n_tokens path rank row "
    "salt score shard size start vector"
).split()


def generate_words(rng, num_words, language="aa"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, language="aa"):
    return " ".join(generate_words(random.Random(seed), num_words, language))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_documents(spark, rows, extra_schema=""):
    """Create a DataFrame with `doc_id`, `text`, any `extra_schema` columns and all `CONFLICTING_COLUMN_NAMES`."""
    return with_conflicting_columns(
        create_df(spark, f"doc_id long, text string{extra_schema}", rows)
    )


def run_reference_sql(folder, table, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
