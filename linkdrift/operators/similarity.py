"""Jaccard similarity self-joins of sets given as (`set`, `item`) rows.

Sets are never collected into arrays, and each group of identical sets has one representative. Candidate pairs
are generated by one of two methods, and their overlap is then verified exactly:

- Prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
  has no false negatives, but generates many candidates if even the sets' rarest items are frequent.
- MinHash LSH pairs sets by similarity, regardless of item frequency, and may have a few false negatives.
  Many sets can collide in a band that sampled only frequent items, so these must also share a prefix item.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from linkdrift.operators.ranking import running_total
from linkdrift.operators.skew import HotKeys, grid_join, lookup_join
from linkdrift.sources.scratch import materialize, materialize_if_large

# MinHash values per LSH band. Two sets collide in a band with probability similarity ** BAND_SAMPLES.
BAND_SAMPLES = 5

# An item is frequent if it appears in more sets than this. Affects performance only, not results.
MAX_RARE_HOLDERS = 32


def group_identical_sets(items: DataFrame, min_size: int = 1) -> DataFrame:
    """Return each `set` with its `size`, and the minimum id (`leader`) and count (`twins`) of sets with the same items.

    `items` must be distinct. Sets are compared by size and by an order-independent 128-bit fingerprint.
    """
    hashes = (
        bit_xor(xxhash64(lit(seed), "item")).alias(f"hash{seed}") for seed in (1, 2)
    )
    sets = materialize_if_large(
        items.groupBy("set")
        .agg(count("*").alias("size"), *hashes)
        .filter(col("size") >= min_size)
    )
    fingerprint_columns = ["size", "hash1", "hash2"]
    groups = sets.groupBy(fingerprint_columns).agg(
        F.min("set").alias("leader"), count("*").alias("twins")
    )
    return lookup_join(sets, groups, fingerprint_columns).select(
        "set", "size", "leader", "twins"
    )


def find_similar_sets(
    items: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    min_shared: int = 1,
    recall: float = 1.0,
) -> DataFrame:
    """Return pairs `set_a` < `set_b` whose `jaccard` is at least `threshold`, with `size_a`, `size_b` and `shared`.

    A `recall` below 1 enables MinHash LSH and sets the probability of finding a pair exactly at the threshold.
    More similar pairs are more likely to be found, and identical sets are always found.
    """
    items = materialize_if_large(items.select("set", "item").distinct())
    sets = materialize(group_identical_sets(items, max(min_size, min_shared)))
    representatives = sets.filter(col("set") == col("leader"))
    ordered = materialize(
        _order_items_by_frequency(items, representatives.select("set", "size"))
    )
    if recall < 1 and threshold < 1:
        candidates = _lsh_candidates(ordered, threshold, recall)
    else:
        candidates = _prefix_candidates(ordered, threshold, min_shared)
    pairs = _count_shared(candidates, ordered.filter(col("holders") > 1))
    pairs = pairs.filter(
        (col("shared") >= min_shared)
        & _meets_jaccard_threshold(col("shared"), threshold)
    )
    self_pairs = representatives.filter(col("twins") > 1).select(
        *(
            col(name).alias(f"{name}_{side}")
            for side in "ab"
            for name in ("set", "size")
        ),
        col("size").alias("shared"),
    )
    return _expand_identical_sets(pairs.unionByName(self_pairs), sets)


def _meets_jaccard_threshold(shared: Column, threshold: Fraction) -> Column:
    union_size = col("size_a") + col("size_b") - shared
    return shared * threshold.denominator >= union_size * threshold.numerator


def _suffix_columns(rows: DataFrame, side: str, *names: str) -> DataFrame:
    return rows.select("item", *(col(name).alias(f"{name}_{side}") for name in names))


def _order_items_by_frequency(items: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each set's items with their frequency (`holders`) and rank by descending frequency (`remaining`)."""
    hot_sets = HotKeys(items, ["set"])
    hot_items = HotKeys(items, ["item"])
    set_items = materialize_if_large(lookup_join(items, sets, ["set"], hot=hot_sets))
    frequencies = set_items.groupBy("item").agg(count("*").alias("holders"))
    with_frequency = lookup_join(set_items, frequencies, ["item"], hot=hot_items)
    ranked = running_total(
        with_frequency, ["set"], [desc("holders"), "item"], lit(1), hot_sets
    )
    return ranked.select(
        "set", "size", "item", "holders", col("running_total").alias("remaining")
    )


def _select_prefix_items(
    ordered: DataFrame, min_overlap: Fraction, extra_items: int = 0
) -> DataFrame:
    """Return the shared items in each set's rarest-first prefix for a `min_overlap` ratio, extended by `extra_items`."""
    in_prefix = (col("remaining") + extra_items) * min_overlap.denominator >= col(
        "size"
    ) * min_overlap.numerator
    return ordered.filter(in_prefix & (col("holders") > 1))


def _prefix_candidates(
    ordered: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return pairs, smaller set first, whose `min_shared` rarest shared items pass the prefix and positional filters.

    Prefixes are extended by `min_shared - 1` items, so a candidate needs `min_shared` matches rather than just one.
    """
    extra_items = min_shared - 1

    def select_prefix(min_overlap: Fraction, side: str) -> DataFrame:
        return _suffix_columns(
            _select_prefix_items(ordered, min_overlap, extra_items),
            side,
            "set",
            "size",
            "remaining",
        )

    smaller = select_prefix(2 * threshold / (1 + threshold), "a")
    larger = select_prefix(threshold, "b")
    return (
        grid_join(smaller, larger, ["item"])
        .filter(struct("size_a", "set_a") < struct("size_b", "set_b"))
        .filter(
            _meets_jaccard_threshold(
                least(least("remaining_a", "remaining_b") + extra_items, "size_a"),
                threshold,
            )
        )
        .groupBy("set_a", "size_a", "set_b", "size_b")
        .count()
        .filter(col("count") > extra_items)
        .drop("count")
    )


def _lsh_candidates(
    ordered: DataFrame, threshold: Fraction, recall: float
) -> DataFrame:
    """Return pairs, smaller set first, that collide in at least one MinHash band and pass the size filter.

    If a band sampled a rare item, that item's frequency bounds the bucket size. Other buckets are split by each
    set's prefix items. Sets that meet the threshold always share a prefix item, so splitting loses no matches.
    """
    prefix = _select_prefix_items(ordered, threshold)
    hot_sets = HotKeys(ordered, ["set"])
    hashed = ordered.selectExpr(
        "set",
        "size",
        "xxhash64(item) AS hash",
        f"holders > {MAX_RARE_HOLDERS} AS popular",
    )
    eligible = lookup_join(
        hashed, prefix.select("set").distinct(), ["set"], "left_semi", hot_sets
    )
    bands = materialize(
        _compute_minhash_signatures(eligible, threshold, recall)
    ).select("set", "size", explode("keys").alias("key"))
    is_frequent = col("key").bitwiseAND(1) == 1
    prefix_hashes = prefix.select("set", xxhash64("item").alias("part"))
    split_bands = lookup_join(
        prefix_hashes, bands.filter(is_frequent), ["set"], hot=hot_sets
    )
    bucket_keys = bands.filter(~is_frequent).union(
        materialize(split_bands.select("set", "size", xxhash64("key", "part")))
    )
    buckets = bucket_keys.withColumnRenamed("key", "item")
    return (
        grid_join(
            _suffix_columns(buckets, "a", "set", "size"),
            _suffix_columns(buckets, "b", "set", "size"),
            ["item"],
        )
        .filter(
            (struct("size_a", "set_a") < struct("size_b", "set_b"))
            & _meets_jaccard_threshold(col("size_a"), threshold)
        )
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _compute_minhash_signatures(
    hashed: DataFrame, threshold: Fraction, recall: float
) -> DataFrame:
    """Compute each set's band `keys`. The lowest bit of a MinHash value or key is 1 if all its items are frequent."""
    num_bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**BAND_SAMPLES))
    minhashes = [
        f"min((xxhash64(hash, {seed}) & -2) | bigint(popular))"
        for seed in range(num_bands * BAND_SAMPLES)
    ]
    bands = (minhashes[i::num_bands] for i in range(num_bands))
    keys = array(
        [
            expr(f"(xxhash64({', '.join(band)}) & -2) | ({' & '.join(band)} & 1)")
            for band in bands
        ]
    )
    return hashed.groupBy("set", "size").agg(keys.alias("keys"))


def _count_shared(candidates: DataFrame, ordered: DataFrame) -> DataFrame:
    probes = grid_join(
        materialize_if_large(candidates),
        _suffix_columns(ordered, "a", "set"),
        ["set_a"],
    )
    matched = probes.join(
        _suffix_columns(ordered, "b", "set"), ["set_b", "item"], "left_semi"
    )
    return matched.groupBy(candidates.columns).agg(count("*").alias("shared"))


def _expand_identical_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of all the sets they represent."""
    pairs = pairs.withColumnsRenamed({"set_a": "leader_a", "set_b": "leader_b"})
    for side in "ab":
        members = sets.select(
            col("leader").alias(f"leader_{side}"), struct("set", "size").alias(side)
        )
        pairs = grid_join(materialize_if_large(pairs), members, [f"leader_{side}"])
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.filter(
        (col("leader_a") != col("leader_b")) | (col("a") < col("b"))
    ).select(
        first["set"].alias("set_a"),
        second["set"].alias("set_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
        (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
            "jaccard"
        ),
    )
