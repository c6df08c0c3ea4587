"""PageRank over the link graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from linkdrift.graph.network import Network
from linkdrift.operators.skew import lookup_join
from linkdrift.sources.scratch import Saved, materialize_if_large


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return all `nodes` with their PageRank `score`. Dangling nodes redistribute theirs uniformly; scores sum to 1.

    The state holds only each node's inflow along edges. The uniform base score is a scalar derived from the
    total inflow, collected while the state is written, so each iteration needs one join and one aggregation.
    """
    node_count = max(1, nodes.count())
    edges = materialize_if_large(edges)
    out_degrees = edges.groupBy("tail").agg(count("*").alias("degree"))

    def sum_inflow(messages: DataFrame, score: Column) -> DataFrame:
        return messages.groupBy("node").agg(
            F.sum(score / col("degree")).alias("inflow")
        )

    def compute_score(state: Saved) -> Column:
        base_score = (1 - damping * (state.metrics["total"] or 0.0)) / node_count
        return base_score + damping * coalesce("inflow", lit(0.0))

    with Network(lookup_join(edges, out_degrees, ["tail"])) as network:
        initial_inflow = sum_inflow(
            network.edges.withColumnRenamed("head", "node"), lit(1 / node_count)
        )
        state = Saved(initial_inflow, total=F.sum("inflow"))
        for _ in range(iterations - 1):
            state = state.replace(
                sum_inflow(network.send(state.rows, "left"), compute_score(state)),
                total=F.sum("inflow"),
            )
    return (
        nodes.join(state.rows, "node", "left")
        .withColumn("score", compute_score(state))
        .drop("inflow")
    )
