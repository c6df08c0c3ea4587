"""Topic community detection: groups of pages that link to each other far more than to other pages."""

import copy
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    pmod,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from linkdrift.frames import bind_to_session
from linkdrift.graph.network import Network, symmetrize_edges
from linkdrift.operators.categories import most_outdated
from linkdrift.operators.skew import lookup_join
from linkdrift.session import fork_session
from linkdrift.sources.scratch import Saved, materialize, materialize_if_large

# Above this degree, a page's total vote weight is capped and split across its edges, so hubs cannot merge topics.
FULL_VOTE_ITERATIONS = 30

# Weights are scaled to integers so that sums do not depend on summation order.
VOTE_SCALE = 1000

# Updating all nodes at once would make labels oscillate between neighbours.
MAX_MOVE_FRACTION = 0.8

# Cached vote counts are refreshed once deltas have been sent for this fraction of the nodes.
# This and the limits below affect only performance, not results.
RECOUNT_SHARE = 0.7

# A delta is about a third larger than a vote, so above this fraction of the nodes a full recount is cheaper.
MAX_INCREMENTAL_FRACTION = 0.75

# Each incremental update nests the previous query plan, so limit the number of consecutive updates.
MAX_INCREMENTAL_UPDATES = 4

# Aggregation needs about 250 bytes of memory per vote. A task with less spills on every recount.
MAX_TASK_VOTES = 1_000_000

# Iterations set their own partitioning. AQE would replan after every stage and, with hot nodes, have two jobs
# populate the vote cache concurrently. On separate executors, that cache is then dropped and recomputed.
_ITERATION_CONF = {"spark.sql.adaptive.enabled": "false"}


def detect_communities(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return all `nodes` with their `community`, identified by the node its label originated from.

    Uses label propagation (Raghavan et al., "Near linear time algorithm to detect community structures", 2007):
    nodes adopt the highest-weighted neighbouring label until the fraction that would change is at most `tolerance`.

    Each iteration updates a random fraction of the nodes. It is accepted only if it increases the total weight
    of intra-community edges or, on a tie, the sum of label hashes; otherwise it is retried with half as many
    nodes. This prevents oscillation. Sampling is hash-based, so the result is deterministic for a given graph.
    """
    weight = ceil(VOTE_SCALE * least(lit(1.0), FULL_VOTE_ITERATIONS / count("*")))
    with Network(symmetrize_edges(edges), MAX_TASK_VOTES) as network:
        node_weights = network.edges.groupBy(col("tail").alias("node")).agg(
            weight.alias("weight")
        )
        node_weights = bind_to_session(
            fork_session(edges.sparkSession, _ITERATION_CONF), node_weights
        ).coalesce(network.task_count())
        poll = _Poll(network, node_weights.withColumn("community", col("node")))
        state, move_fraction, seeds = (
            poll.outcome(),
            MAX_MOVE_FRACTION,
            itertools.count(),
        )
        try:
            while state.metrics["restless"] > tolerance * poll.size:
                is_sampled = (
                    pmod(xxhash64("node", lit(str(next(seeds)))), 2**30)
                    < move_fraction * 2**30
                )
                changes = state.rows.withColumn(
                    "community",
                    when(is_sampled, col("best")).otherwise(col("community")),
                )
                poll.corrections += state.count
                is_stale = poll.corrections > RECOUNT_SHARE * poll.size
                trial_poll = poll.renewed(changes, state.count) if is_stale else poll
                trial_state = trial_poll.outcome(None if is_stale else changes)
                if trial_state.metrics["harmony"] > state.metrics["harmony"]:
                    state, trial_state, poll, trial_poll = (
                        trial_state,
                        state,
                        trial_poll,
                        poll,
                    )
                    move_fraction = min(MAX_MOVE_FRACTION, 2 * move_fraction)
                elif any(
                    trial_state.metrics[name] != state.metrics[name]
                    for name in ("harmony", "restless")
                ):
                    move_fraction /= 2
                trial_state.discard()
                if is_stale:
                    trial_poll.discard(kept=poll)
            labels = materialize(poll.labels_after(state.rows).drop("weight"))
        finally:
            state.discard()
            poll.discard()
    return nodes.join(labels, "node", "left").withColumn(
        "community", coalesce("community", "node")
    )


class _Poll:
    """Weighted vote counts per node and label, aggregated once and cached on the executors.

    Label changes are evaluated incrementally by sending deltas along the edges of only the changed nodes.
    A hot node's votes are salted, with one row per salt bucket. The cache is backed by saved tables.
    """

    def __init__(self, network: Network, labels: DataFrame):
        saved = Saved(labels)
        self._sources = [saved]
        self.size = saved.count
        self.corrections = 0
        self._network, self._hot = network, network.hot
        self._keys = ["node", "salt"] if self._hot else ["node"]
        node_labels = saved.rows.withColumnRenamed("community", "counted")
        node_labels = self._to_all_slices(node_labels).repartition(
            network.task_count(), *self._keys
        )
        votes = self._gathered(self._delivered(saved.rows), "votes")
        self._counted = (
            node_labels.join(votes, self._keys, "left")
            .withColumn("top", _top_vote(col("votes")))
            .persist()
        )

    def outcome(self, changes: DataFrame | None = None) -> Saved:
        """Compute the label agreement score and count the nodes that do not have their `best` label.

        Saves the nodes whose `community` differs from `best` or `counted`. `changes` holds rows of the same form.
        """
        df = (
            self._counted.withColumn("community", col("counted"))
            if changes is None
            else self._corrected(changes)
        )
        node_cols = ["node", "weight", "counted", "community"]
        nodes = df.select(
            *node_cols, "top", try_element_at("votes", "community").alias("support")
        )
        if self._hot:
            is_hot = self._hot.holds(["node"])
            num_partitions = self._network.task_count()
            salted_votes = df.filter(is_hot).select(*node_cols, explode("votes"))
            totals = (
                salted_votes.groupBy(*node_cols, "key")
                .agg(F.sum("value").alias("value"))
                .coalesce(num_partitions)
            )
            support = F.sum(when(col("key") == col("community"), col("value")))
            nodes = nodes.filter(~is_hot).union(
                totals.groupBy(node_cols)
                .agg(F.max(_vote_sort_key(totals)), support)
                .coalesce(num_partitions)
            )
        agreement = col("weight") * coalesce("support", lit(0))
        nodes = nodes.withColumn("best", col("top.label"))
        is_unstable = col("best") != col("community")
        objective_terms = (
            F.sum(term.cast("decimal(20)"))
            for term in (agreement, xxhash64("community"))
        )
        return Saved(
            nodes.drop("top"),
            is_unstable | (col("community") != col("counted")),
            harmony=struct(*objective_terms),
            restless=count_if(is_unstable),
        )

    def renewed(self, changes: DataFrame, change_count: int) -> "_Poll":
        """Return a new poll with `changes` (`change_count` rows) applied, leaving this one unchanged."""
        if (
            change_count > MAX_INCREMENTAL_FRACTION * self.size
            or len(self._sources) > MAX_INCREMENTAL_UPDATES
        ):
            return _Poll(self._network, self.labels_after(changes))
        updated = copy.copy(self)
        moved_nodes = Saved(_filter_moved_nodes(changes))
        updated._sources, updated.corrections = [*self._sources, moved_nodes], 0
        nonzero_votes = map_filter("votes", lambda _, votes: votes != 0)
        df = self._corrected(moved_nodes.rows).withColumns(
            {"counted": col("community"), "votes": nonzero_votes}
        )
        updated._counted = df.select(self._counted.columns).persist()
        return updated

    def labels_after(self, changes: DataFrame) -> DataFrame:
        df = self._relabelled(changes)
        return (df.filter(col("salt") == 0) if self._hot else df).select(
            "node", "weight", "community"
        )

    def discard(self, kept: "_Poll | None" = None) -> None:
        """Unpersist the cache and drop the saved tables, except those `kept` needs to recompute lost partitions."""
        self._counted.unpersist()
        for source in self._sources:
            if kept is None or source not in kept._sources:
                source.discard()

    def _relabelled(self, changes: DataFrame) -> DataFrame:
        df = self._counted.join(
            self._to_all_slices(changes.select("node", "community")), self._keys, "left"
        )
        return df.withColumn("community", coalesce("community", "counted"))

    def _corrected(self, changes: DataFrame) -> DataFrame:
        moved_nodes = _filter_moved_nodes(changes)
        retraction = struct(
            col("counted").alias("community"), (-col("weight")).alias("weight")
        )
        deltas = inline(array(struct("community", "weight"), retraction))
        messages = self._delivered(moved_nodes).select(*self._keys, deltas)
        df = self._relabelled(moved_nodes).join(
            self._gathered(messages, "shifts"), self._keys, "left"
        )
        is_unchanged = col("shifts").isNull()
        totals = map_zip_with(
            "votes",
            "shifts",
            lambda _, votes, delta: coalesce(votes + delta, votes, delta),
        )
        df = df.withColumn(
            "votes",
            when(is_unchanged, col("votes")).otherwise(coalesce(totals, "shifts")),
        )
        return df.withColumn(
            "top", when(is_unchanged, col("top")).otherwise(_top_vote(col("votes")))
        )

    def _delivered(self, values: DataFrame) -> DataFrame:
        # Salt by voter so that a delta lands in the same bucket as the vote it retracts.
        messages = self._network.send(values.withColumn("voter", col("node")))
        salted = (
            self._hot.deal(messages, ["node"], by=["voter"]) if self._hot else messages
        )
        return salted.drop("voter").repartition(self._network.task_count(), *self._keys)

    def _gathered(self, messages: DataFrame, output_col: str) -> DataFrame:
        """Aggregate messages into a map of label to total weight for each node and salt bucket."""
        totals = messages.groupBy(*self._keys, "community").agg(
            F.sum("weight").alias("weight")
        )
        votes = map_from_entries(collect_list(struct("community", "weight")))
        return totals.groupBy(self._keys).agg(votes.alias(output_col))

    def _to_all_slices(self, df: DataFrame) -> DataFrame:
        return self._hot.copy(df, ["node"]) if self._hot else df


def _filter_moved_nodes(changes: DataFrame) -> DataFrame:
    return changes.filter(col("community") != col("counted")).select(
        "node", "weight", "counted", "community"
    )


def _vote_sort_key(entry: Column | DataFrame) -> Column:
    """Wrap a vote entry's `label` in a struct that sorts by vote count, then by label hash."""
    return struct(
        entry["value"].alias("votes"),
        xxhash64(entry["key"]).alias("hash"),
        entry["key"].alias("label"),
    )


def _top_vote(votes: Column) -> Column:
    return array_max(transform(map_entries(votes), _vote_sort_key))


def community_report(communities: DataFrame, outdatedness: DataFrame) -> DataFrame:
    """Return each page with its community's id (the smallest page id) and outdatedness statistics."""
    members = materialize_if_large(
        communities.withColumnRenamed("node", "page_id").join(
            outdatedness, "page_id", "left"
        )
    )
    community_stats = members.groupBy("community").agg(
        F.min("page_id").alias("community_id"),
        count("*").alias("community_pages"),
        count("page_behind").alias("community_outdated"),
        avg("page_behind").alias("mean_behind"),
        F.max("page_behind").alias("max_behind"),
        most_outdated()["page_id"].alias("most_outdated_id"),
    )
    return lookup_join(
        members.drop("page_behind"), community_stats, ["community"]
    ).drop("community")
