"""Helpers for the document schema that all operators expect: an integer `doc_id` and a `text`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from linkdrift.llm.shards import size_aware_join
from linkdrift.operators.ranking import first_per_group
from linkdrift.sources.scratch import Saved

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the longest text and breaking ties by sort order.

    Only the ids are shuffled unless there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = Saved(
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.count:
        return docs
    duplicate_docs = filter_by_ids(docs, duplicate_ids).select(
        "doc_id", "text", struct("*").alias("row")
    )
    order = [length("text").desc_nulls_last(), "text", col("row").cast("string")]
    deduped_docs = first_per_group(duplicate_docs, ["doc_id"], order).select("row.*")
    return filter_by_ids(docs, duplicate_ids, wanted=False).union(deduped_docs)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose `kept` is false in `decisions`. Most are kept, so this anti-joins on the rejected ids."""
    return filter_by_ids(
        docs, Saved(decisions.filter(~col("kept")).select("doc_id")), wanted=False
    )


def filter_by_ids(docs: DataFrame, ids: Saved, wanted: bool = True) -> DataFrame:
    """Semi-join `docs` to `ids` on `doc_id`, or anti-join if `wanted` is false. Preserves columns regardless of name."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    return size_aware_join(
        packed, ids, ["doc_id"], "left_semi" if wanted else "left_anti"
    ).select("row.*")
