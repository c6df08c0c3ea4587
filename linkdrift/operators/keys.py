"""Key constraints. Parquet enforces none, so they are checked with aggregations and joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, to_json, xxhash64

from linkdrift.errors import IntegrityError
from linkdrift.frames import is_small, union_all
from linkdrift.operators.skew import lookup_join
from linkdrift.schema import LINK_TABLES, UNIQUE_KEYS
from linkdrift.sources.scratch import Saved

# Maps each production unique key to its staged table and the columns holding its id, namespace and title.
STAGED_KEYS = {
    "page_id": ("page", {"key_id": "page_id"}),
    "page_name": (
        "page",
        {"key_namespace": "page_namespace", "key_title": "page_title"},
    ),
    "pagelinks": (
        "pagelinks",
        {"key_id": "pl_from", "key_namespace": "pl_namespace", "key_title": "pl_title"},
    ),
    "categorylinks": ("categorylinks", {"key_id": "cl_from", "key_title": "cl_to"}),
}
KEY_COLUMNS = ("key_id", "key_namespace", "key_title")


def find_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return duplicate `key` values with their row count as `copies`. As in SQL, keys with nulls are ignored."""
    return (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def find_staged_key_violations(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values in each `staged` snapshot that would violate a production unique key."""
    return union_all(
        find_duplicate_keys(staged[table], ["dump_date", *mapping.values()]).select(
            "dump_date",
            lit(key_name).alias("key_name"),
            *(
                (col(mapping[name]) if name in mapping else lit(None)).alias(name)
                for name in KEY_COLUMNS
            ),
            "copies",
        )
        for key_name, (table, mapping) in STAGED_KEYS.items()
    )


def anti_join(df: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows of `df` whose `key` is not in `existing`. Both inputs must be unique on `key`.

    Spark can only broadcast the right side of an anti join. Filtering `existing` with a semi join
    first means that a large table is only scanned, not shuffled, when `df` is small.
    """
    existing_keys = (
        existing
        if is_small(existing)
        else existing.select(key).join(df.select(key), key, "left_semi")
    )
    return df.join(existing_keys, key, "left_anti")


def check_integrity(tables: Mapping[str, DataFrame]) -> None:
    """Raise `IntegrityError` if a table has a duplicate key or a link whose source is not in `page`."""
    violations = [
        _format_violations(
            find_duplicate_keys(_find_duplicate_candidates(df, key), key),
            f"{name} repeats a key",
        )
        for name, df in tables.items()
        for key in UNIQUE_KEYS[name]
    ]
    for table in LINK_TABLES:
        if table.name in tables:
            sources = (
                tables[table.name].select(col(table.source).alias("page_id")).distinct()
            )
            missing = sources.join(tables["page"], "page_id", "left_anti")
            violations.append(
                _format_violations(
                    missing, f"{table.name} has a source that is no page"
                )
            )
    example, count = union_all(violations).agg(F.min("breach"), F.count("*")).first()
    if count:
        raise IntegrityError(f"{count} key violation(s), such as: {example}")


def _find_duplicate_candidates(df: DataFrame, key: list[str]) -> DataFrame:
    """Filter a large, key-only table to rows with a duplicate key hash, so that only hashes are shuffled."""
    if key != df.columns or is_small(df):
        return df
    hashed = df.withColumn("key_hash", xxhash64(*key))
    duplicate_hashes = Saved(find_duplicate_keys(hashed, ["key_hash"]))
    if duplicate_hashes.count:
        return lookup_join(hashed, duplicate_hashes.rows, ["key_hash"], "left_semi")
    duplicate_hashes.discard()
    return df.limit(0)


def _format_violations(violations: DataFrame, message: str) -> DataFrame:
    return violations.select(
        concat(lit(f"{message} "), to_json(struct("*"))).alias("breach")
    )
