"""Salted joins for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only when both sides of a join come directly from a
shuffle, which rules out joining rows to their own group totals or to a cached edge list. Hot keys are
therefore detected up front and salted: their rows are distributed across salt buckets, and the matching rows of
the other side are replicated to each bucket. Which keys count as hot affects only performance, never the result.
"""

import math
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from linkdrift.frames import estimate_input_bytes, is_small
from linkdrift.session import get_shuffle_partitions

# Any key beyond this limit accounts for under 0.1% of the rows and is left to AQE.
MAX_HOT_KEYS = 1000

# Keys are counted in a sample of about this size, or the minimum fraction if that is larger or the size is unknown.
SAMPLE_BYTES = 8 * 1024 * 1024
MIN_SAMPLE_FRACTION = 0.0001
MIN_SAMPLED_ROWS = 20

# Salt buckets are much smaller than a partition, so several can hash to the same partition without causing skew.
SALT_BUCKETS_PER_PARTITION = 16


class HotKeys:
    """The values of `keys` that would overload a single task if `rows` were shuffled by them.

    They are detected lazily and cached. Hot keys detected on a stored table can be reused for DataFrames
    derived from it, even if the key columns have been renamed.
    """

    def __init__(self, rows: DataFrame, keys: list[str]):
        self._rows = rows.select(keys)

    def __bool__(self) -> bool:
        return bool(self._slices)

    def holds(self, keys: list[str]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._digest(keys).isin(list(self._slices))

    def deal(
        self,
        rows: DataFrame,
        keys: list[str],
        salt_col: str = "salt",
        by: list[str] | None = None,
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the `by` columns (all columns by default).

        The hash includes the input partition id, so identical rows are distributed too.
        """
        row_hash = xxhash64(spark_partition_id(), *(by or rows.columns))
        return rows.withColumn(
            salt_col, pmod(row_hash, self._slice_count(keys)).cast("int")
        )

    def copy(
        self, rows: DataFrame, keys: list[str], salt_col: str = "salt"
    ) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return rows.withColumn(
            salt_col, explode(sequence(lit(0), self._slice_count(keys) - 1))
        )

    def _digest(self, keys: list[str]) -> Column:
        return xxhash64(
            *(
                col(key).try_cast(field.dataType)
                for key, field in zip(keys, self._rows.schema)
            )
        )

    def _slice_count(self, keys: list[str]) -> Column:
        bucket_counts = expr(
            "map({})".format(
                ", ".join(
                    f"{key_hash}L, {count}" for key_hash, count in self._slices.items()
                )
            )
        )
        return when(self.holds(keys), bucket_counts[self._digest(keys)]).otherwise(1)

    @cached_property
    def _slices(self) -> dict[int, int]:
        if is_small(self._rows):
            return {}
        size_bytes = estimate_input_bytes(self._rows)
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        return _estimate_salt_buckets(
            _KeySource(
                self._rows.semanticHash(), size_bytes, num_partitions, self._rows
            )
        )


@dataclass(frozen=True)
class _KeySource:
    """Cache key for hot key detection. Key columns derived from the same tables by the same plan compare equal."""

    plan_hash: int
    size: int
    partitions: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _estimate_salt_buckets(source: _KeySource) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets. Results are cached because sampling scans all files."""
    sample = source.rows.sample(
        max(SAMPLE_BYTES / max(SAMPLE_BYTES, source.size), MIN_SAMPLE_FRACTION), seed=1
    )
    counts = (
        sample.select(xxhash64(*sample.columns).alias("digest"))
        .rollup("digest")
        .count()
    )
    top_counts = dict(
        counts.orderBy(desc("count"), "digest").limit(MAX_HOT_KEYS + 1).collect()
    )
    rows_per_partition = top_counts.pop(None, 0) / source.partitions
    return {
        key_hash: math.ceil(SALT_BUCKETS_PER_PARTITION * count / rows_per_partition)
        for key_hash, count in top_counts.items()
        if count >= max(MIN_SAMPLED_ROWS, rows_per_partition / 2)
    }


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `lookup` table with few rows per key.

    `how` is inner, left, left_semi or left_anti. Pass `hot` when `rows` is expensive to compute and
    its hot keys can be detected on a stored table instead.
    """
    hot = HotKeys(rows, on) if hot is None else hot
    if is_small(lookup) or not hot:
        return rows.join(lookup, on, how)
    return (
        hot.deal(rows, on).join(hot.copy(lookup, on), [*on, "salt"], how).drop("salt")
    )


def grid_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, salting each side to spread hot keys across tasks."""
    hot_left = HotKeys(left, on)
    hot_right = HotKeys(right, on)
    salt_cols = []
    if hot_left:
        left = hot_left.deal(left, on, "left_salt")
        right = hot_left.copy(right, on, "left_salt")
        salt_cols.append("left_salt")
    if hot_right:
        left = hot_right.copy(left, on, "right_salt")
        right = hot_right.deal(right, on, "right_salt")
        salt_cols.append("right_salt")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)
