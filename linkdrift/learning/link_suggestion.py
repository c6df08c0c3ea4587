"""Suggests new links for a page from the targets that its community commonly links to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    when,
)

from linkdrift.functions.times import seconds_between
from linkdrift.graph.communities import detect_communities
from linkdrift.graph.network import page_nodes
from linkdrift.operators.ranking import running_total
from linkdrift.operators.skew import HotKeys, lookup_join
from linkdrift.schema import SECONDS_PER_DAY
from linkdrift.sources.scratch import materialize, materialize_if_large

# A target's weight is halved when its age plus its outdatedness reaches this value.
HALF_WEIGHT_SECONDS = 10 * 365 * SECONDS_PER_DAY

# Additional penalty factor applied to any outdated target.
OUTDATED_WEIGHT = 0.5

# Smaller communities have too few links to learn from, so their pages fall back to wiki-wide statistics.
MIN_COMMUNITY_SIZE = 10
_GLOBAL_COMMUNITY = "all"


def suggest_links(
    pages: DataFrame, edges: DataFrame, outdatedness: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return up to `top_n` new link targets per page, ranked by descending `score`, the product of:

    - `affinity`: the fraction of the community's pages that link to the target, times the fraction of the
      target's inbound links that come from the community, which discounts globally popular hubs;
    - `freshness`: 1 for a target that was just touched and is not outdated, lower otherwise.

    Targets are ranked once per community, and each page takes the highest-ranked ones it does not link to yet.
    This gives the exact top N at a cost linear in the edge count, without cross joining pages and candidates.
    """
    edges = materialize(
        edges.select("tail", "head").filter(col("tail") != col("head")).distinct()
    )
    members = materialize_if_large(
        _reassign_small_communities(
            materialize_if_large(detect_communities(page_nodes(pages), edges))
        )
    )
    existing_links = materialize_if_large(
        lookup_join(edges.toDF("page_id", "target_id"), members, ["page_id"])
    )
    ranked = materialize(
        _rank_targets(existing_links, members, _compute_freshness(pages, outdatedness))
    )
    excluded = existing_links.unionByName(
        members.withColumn("target_id", col("page_id"))
    )
    selected_ranks = materialize_if_large(
        _first_available_ranks(excluded, ranked, top_n)
    )
    suggestions = lookup_join(selected_ranks, ranked, ["community", "rank"])
    return suggestions.select(
        "page_id", "place", "target_id", "score", "affinity", "freshness"
    )


def _reassign_small_communities(communities: DataFrame) -> DataFrame:
    with_sizes = lookup_join(
        communities, communities.groupBy("community").count(), ["community"]
    )
    label = when(
        col("count") >= MIN_COMMUNITY_SIZE, col("community").cast("string")
    ).otherwise(_GLOBAL_COMMUNITY)
    return with_sizes.select(col("node").alias("page_id"), label.alias("community"))


def _count_with_global_rollup(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows per `community` and `keys`, also rolling all rows up into the global community."""
    rollup_community = explode(
        array_union(array("community"), array(lit(_GLOBAL_COMMUNITY)))
    )
    return (
        df.withColumn("community", rollup_community).groupBy("community", *keys).count()
    )


def _compute_freshness(pages: DataFrame, outdatedness: DataFrame) -> DataFrame:
    age = seconds_between("page_touched", pages.select(F.max("page_touched")).scalar())
    penalty_factor = when(col("page_behind").isNull(), 1.0).otherwise(OUTDATED_WEIGHT)
    freshness = (
        penalty_factor
        * HALF_WEIGHT_SECONDS
        / (HALF_WEIGHT_SECONDS + age + coalesce("page_behind", lit(0)))
    )
    return (
        pages.join(outdatedness, "page_id", "left")
        .select("page_id", freshness)
        .toDF("target_id", "freshness")
    )


def _rank_targets(
    existing_links: DataFrame, members: DataFrame, freshness: DataFrame
) -> DataFrame:
    community_sizes = _count_with_global_rollup(members).withColumnRenamed(
        "count", "pages"
    )
    targets = materialize_if_large(
        _count_with_global_rollup(existing_links, "target_id").withColumnRenamed(
            "count", "linkers"
        )
    )
    global_counts = targets.filter(col("community") == _GLOBAL_COMMUNITY).select(
        "target_id", col("linkers").alias("overall")
    )
    hot_keys = HotKeys(targets, ["community"])
    enriched = lookup_join(
        targets, global_counts.join(freshness, "target_id"), ["target_id"]
    )
    scored = (
        lookup_join(enriched, community_sizes, ["community"], hot=hot_keys)
        .withColumn(
            "affinity",
            col("linkers") / col("pages") * (col("linkers") / col("overall")),
        )
        .withColumn("score", col("affinity") * col("freshness"))
    )
    ranked = running_total(
        scored, ["community"], [desc("score"), "target_id"], lit(1), hot_keys
    )
    return ranked.withColumnRenamed("running_total", "rank").drop(
        "linkers", "overall", "pages"
    )


def _first_available_ranks(
    excluded: DataFrame, ranked: DataFrame, top_n: int
) -> DataFrame:
    """Return the community `rank` for each page and `place`, skipping the page's `excluded` targets."""
    ranks = ranked.select("community", "target_id", "rank")
    excluded_ranks = lookup_join(
        excluded, ranks, ["community", "target_id"], "left"
    ).fillna({"rank": 0})
    rank = col("rank")
    running_counts = running_total(
        excluded_ranks,
        ["page_id"],
        [rank],
        (rank > 0).cast("int"),
        HotKeys(excluded, ["page_id"]),
    )
    # An excluded rank shifts a place by one if fewer than `place` available ranks precede it.
    available_before = rank - col("running_total")
    available_ranks = array(
        *(
            place + count_if((rank > 0) & (available_before < place))
            for place in range(1, top_n + 1)
        )
    )
    per_page = running_counts.groupBy("page_id", "community").agg(
        available_ranks.alias("free")
    )
    exploded = per_page.select(
        "page_id", "community", posexplode("free").alias("position", "rank")
    )
    return exploded.withColumn("place", col("position") + 1).drop("position")
