"""Mix sources to target weights using hierarchical token budgets.

Documents are grouped into a tree, for example by domain, language and source, and a token budget is allocated
top-down by weight. Budget that exceeds a node's capacity is redistributed to its siblings first, and to its
parent's siblings only once those are all exhausted. Each leaf then samples its documents epoch by epoch, in a
seeded order, until its budget is spent. Texts are read once, to count their tokens, and are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from linkdrift.llm.documents import WHITE_SPACE, document_id, sanitize_text
from linkdrift.llm.shards import size_aware_join
from linkdrift.operators.ranking import running_total
from linkdrift.operators.skew import HotKeys
from linkdrift.sources.scratch import Saved, materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: a column and the weight of each of its values relative to its siblings.

    Unlisted values get the `default` weight, as does null, which is treated as a regular value.
    A weight of 0 excludes a node and its descendants.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"the weights of {self.column} must not be negative")

    def weight(self, value: Column) -> Column:
        keys = lit(list(self.weights)).cast("array<string>")
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in self.weights.values()])
        )
        return coalesce(try_element_at(weight_map, value), lit(float(self.default)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture configuration: the `levels` of the tree, from the top down, and the token budget.

    The budget is `tokens` if set, otherwise `corpus_share` times the corpus token count. No leaf is sampled for
    more than `max_epochs` epochs, even if that leaves part of the budget unspent.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def mix_sources(
    docs: DataFrame, recipe: MixtureRecipe, tokens: Column | None = None
) -> DataFrame:
    """Sample `docs` according to `recipe`, producing one row per sampled document and epoch.

    Returns `doc_id`, the level columns as strings, `epoch` (from 0), `draw` (the sort key within that epoch),
    `n_tokens` and `tokens_taken`. The last two differ only for the document that exhausts a leaf's budget,
    so `tokens_taken` sums exactly to each budget.

    `tokens` gives a document's token count, clamped to at least 1. It defaults to the word count plus one end
    token, so null and empty texts count as 1. Duplicate rows are separate documents, ordering ties go to the
    smaller id, and a null id is sampled like any other. A text longer than its leaf's budget is partially
    taken. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    n_tokens = (
        regexp_count(sanitize_text(), lit(f"[^{WHITE_SPACE}]+")) + 1
        if tokens is None
        else tokens
    )
    path = array([col(level.column).cast("string") for level in recipe.levels])
    doc_sizes = materialize(
        docs.select(
            document_id(),
            path.alias("path"),
            greatest(n_tokens.cast("long"), lit(1)).alias("n_tokens"),
        )
    )
    leaves = Saved(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("supply")),
        supply=F.sum("supply"),
    )
    epoch_plans = leaves.rows.join(
        _compute_leaf_budgets(leaves, recipe), "path"
    ).select(
        "path",
        expr("int(budget div supply)").alias("full_epochs"),
        (col("budget") % col("supply")).alias("rest"),
    )

    def build_sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(recipe.seed).cast("long"), epoch_col, "doc_id")

    # Full epochs include every document, so only the final partial epoch needs sorting.
    joined = size_aware_join(doc_sizes, Saved(epoch_plans), ["path"]).withColumn(
        "last_draw", build_sort_key("full_epochs")
    )
    order_cols = ["last_draw", "doc_id", "n_tokens"]
    with_totals = running_total(
        joined, ["path"], order_cols, col("n_tokens"), HotKeys(doc_sizes, ["path"])
    )
    remaining = col("rest") - (col("running_total") - col("n_tokens"))
    tokens_taken = when(col("epoch") < col("full_epochs"), col("n_tokens")).otherwise(
        least("n_tokens", remaining)
    )
    doc_epochs = with_totals.withColumn(
        "epoch", explode(sequence(lit(0), "full_epochs"))
    )
    return doc_epochs.filter(tokens_taken > 0).select(
        "doc_id",
        *(
            col("path")[depth].alias(level.column)
            for depth, level in enumerate(recipe.levels)
        ),
        "epoch",
        build_sort_key("epoch").alias("draw"),
        "n_tokens",
        tokens_taken.alias("tokens_taken"),
    )


def _compute_leaf_budgets(leaves: Saved, recipe: MixtureRecipe) -> DataFrame:
    """Compute the `budget` of each leaf `path` that is not excluded by a zero weight.

    A node's capacity is the sum over its leaves, so its budget never exceeds what its children can supply.
    """
    weights = [
        level.weight(col("path")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    eligible_leaves = leaves.rows.filter(array_min(array(weights)) > 0)
    total = (
        recipe.tokens
        if recipe.tokens is not None
        else round(recipe.corpus_share * (leaves.metrics["supply"] or 0))
    )
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(F.sum(floor(col("supply") * recipe.max_epochs)).alias("capacity"))
        siblings = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if budgets is None:
            budgets = _allocate_budget(
                siblings.withColumn("pool", lit(total).cast("long"))
            )
        else:
            budgets = _allocate_budget(
                siblings.join(budgets.toDF("parent", "pool"), "parent")
            )
    return budgets


def _allocate_budget(siblings: DataFrame) -> DataFrame:
    """Allocate each parent's `pool` to its children by `weight`, capping each at its `capacity` (water-filling).

    Children saturate in order of capacity-to-weight ratio. Saturated children get their capacity, and the others
    split the remainder. Rounding the running total instead of each share keeps the sum exact.
    """
    window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "path"
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_pool = col("pool") - coalesce(
        F.sum("capacity").over(preceding_window), lit(0)
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    flagged = siblings.withColumn(
        "dry", col("capacity") * remaining_weight <= remaining_pool * col("weight")
    )

    remainder = col("pool") - F.sum(
        when(col("dry"), col("capacity")).otherwise(0)
    ).over(full_window)
    active_weight = when(col("dry"), 0.0).otherwise(col("weight"))
    cumulative_share = try_divide(
        F.sum(active_weight).over(running_window),
        F.sum(active_weight).over(full_window),
    )
    with_totals = flagged.withColumn(
        "reached", F.round(remainder * cumulative_share).cast("long")
    )
    allocation = col("reached") - lag("reached", 1, 0).over(window)
    return with_totals.select(
        "path", when(col("dry"), col("capacity")).otherwise(allocation).alias("budget")
    )
