"""Clean staged links and category memberships, and merge them into existing tables."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, substring, when

from linkdrift.frames import is_small
from linkdrift.functions.text import clip_title, is_too_long
from linkdrift.operators.skew import HotKeys, lookup_join
from linkdrift.schema import BINARY, MAX_TITLE_BYTES, LinkTable

# Limits memory use: a merge task buffers its rows several times, for the aggregation, join and write.
MAX_TASK_LINKS = 400_000


def clean_links(staged: DataFrame, table: LinkTable, *carried: str) -> DataFrame:
    """Select the table's columns, filling null numbers with 0 and null titles with "", and truncating long titles."""
    return staged.select(*_clean_columns(staged, table), *carried)


def merge_links(
    current: DataFrame,
    staged: DataFrame,
    pages: DataFrame,
    table: LinkTable,
    prune: bool = False,
) -> DataFrame:
    """Merge `staged` into `current` and return every distinct row of either with its merge outcome.

    Rows where `kept` is true form the merged table. `outcome` is orphan (its source is not in `pages`),
    inserted, present, or pruned (missing from the snapshot and `prune` is set). `stored` indicates whether
    the row was in `current`. `copies` counts the staged rows deduplicated into it; `defaulted` and `clipped`
    count those that had a null filled or a title truncated, respectively.

    A single aggregation merges and deduplicates both inputs. The task count scales with table size to bound task size.
    """
    has_null = reduce(operator.or_, (col(name).isNull() for name in table.key))
    incoming = staged.select(
        *_clean_columns(staged, table),
        lit(False).alias("stored"),
        has_null.alias("defaulted"),
        is_too_long(col(table.title)).alias("clipped"),
    )
    combined = incoming.unionByName(
        current.select(*table.key, lit(True).alias("stored")), allowMissingColumns=True
    )
    hot_keys = HotKeys(combined, [table.source])
    if hot_keys:
        flagged = _merge_with_salting(combined, pages, table, hot_keys)
    else:
        if not (is_small(combined) and is_small(pages)):
            # Without hot keys, every source (and so every group of duplicates) fits in one task. The aggregation
            # and the join can therefore share a single shuffle by source.
            combined = combined.repartition(_task_count(combined, pages), table.source)
        flagged = flag_orphans(
            _deduplicate_links(combined, table.key),
            _with_shuffle_hash_hint(pages),
            table,
            hot_keys,
        )
    outcome = (
        when(col("is_orphan"), "orphan")
        .when(~col("stored"), "inserted")
        .when(lit(prune) & (col("copies") == 0), "pruned")
        .otherwise("present")
    )
    classified = flagged.withColumn("outcome", outcome)
    return classified.withColumn(
        "kept", col("outcome").isin("inserted", "present")
    ).drop("is_orphan")


def flag_orphans(
    links: DataFrame,
    pages: DataFrame,
    table: LinkTable,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `is_orphan`, which is true if the row's source is not in `pages`."""
    sources = pages.select(
        col("page_id").alias(table.source), lit(True).alias("is_page")
    )
    joined = lookup_join(links, sources, [table.source], "left", hot_keys)
    return joined.withColumn("is_orphan", col("is_page").isNull()).drop("is_page")


def find_orphans(staged: DataFrame, pages: DataFrame, table: LinkTable) -> DataFrame:
    """Return the distinct cleaned rows whose source is not in `pages`, with their staged row count as `copies`."""
    sources = pages.select(col("page_id").alias(table.source))
    orphaned = lookup_join(
        clean_links(staged, table), sources, [table.source], "left_anti"
    )
    return orphaned.groupBy(table.key).agg(count("*").alias("copies"))


def audit_merge(merge_result: DataFrame) -> DataFrame:
    """Return one row of counts reconciling a `merge_links` result: rows_in = repeats + orphans + present + inserted."""

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    return merge_result.filter(col("copies") > 0).agg(
        sum_or_zero("copies").alias("rows_in"),
        sum_or_zero("defaulted").alias("defaulted"),
        sum_or_zero("clipped").alias("clipped"),
        (sum_or_zero("copies") - count("*")).alias("repeats"),
        count_if(col("outcome") == "orphan").alias("orphans"),
        count_if(col("outcome") == "present").alias("present"),
        count_if(col("outcome") == "inserted").alias("inserted"),
    )


def _task_count(links: DataFrame, pages: DataFrame) -> int:
    """Return a task count that uses all cores and bounds the number of links and page ids per task."""
    cores = links.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(max(links.count(), pages.count()) / MAX_TASK_LINKS))


def _with_shuffle_hash_hint(pages: DataFrame) -> DataFrame:
    """Hint a shuffle hash join unless `pages` is small, to avoid sorting the links."""
    return pages if is_small(pages) else pages.hint("shuffle_hash")


def _deduplicate_links(links: DataFrame, keys: list[str]) -> DataFrame:
    return links.groupBy(keys).agg(
        F.max("stored").alias("stored"),
        count_if(~col("stored")).alias("copies"),
        count_if("defaulted").alias("defaulted"),
        count_if("clipped").alias("clipped"),
    )


def _merge_with_salting(
    links: DataFrame, pages: DataFrame, table: LinkTable, hot_keys: HotKeys
) -> DataFrame:
    """Deduplicate links and add `is_orphan` within each salt bucket, then combine the partial aggregates."""
    num_tasks = _task_count(links, pages)
    salted_key = [table.source, "salt"]
    partials = _deduplicate_links(
        hot_keys.deal(links, [table.source]).repartition(num_tasks, *salted_key),
        [*table.key, "salt"],
    )
    sources = pages.select(
        col("page_id").alias(table.source), lit(True).alias("is_page")
    ).distinct()
    joined = partials.join(
        _with_shuffle_hash_hint(hot_keys.copy(sources, [table.source])),
        salted_key,
        "left",
    )
    counts = (F.sum(name).alias(name) for name in ("copies", "defaulted", "clipped"))
    by_link = joined.repartition(num_tasks, *table.key).groupBy(table.key)
    return by_link.agg(
        F.max("stored").alias("stored"),
        *counts,
        F.max("is_page").isNull().alias("is_orphan"),
    )


def _clean_columns(staged: DataFrame, table: LinkTable) -> list[Column]:
    title = col(table.title)
    if staged.schema[table.title].dataType == BINARY:
        title = coalesce(substring(title, 1, MAX_TITLE_BYTES), lit(b""))
    else:
        title = coalesce(clip_title(title), lit(""))
    return [
        (title if name == table.title else coalesce(name, lit(0))).alias(name)
        for name in table.key
    ]
