"""Distributed weighted k-means over the full dataset.

Seeded runs are batched, so each iteration is one aggregation regardless of the number of runs. Sampling
uses hashes of the points and sums use exact decimals, so results do not depend on partitioning.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    from_json,
    inline,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from linkdrift.sources.scratch import Saved

# K-means can converge to a poor local optimum, so keep the best of several runs.
NUM_RUNS = 12

# A run has converged once an iteration reduces its cost by less than this fraction.
TOLERANCE = 1e-3

_EXACT_DECIMAL_TYPE = "decimal(38, 24)"

type Centres = list[list[float]]


def fit_centroids(points: DataFrame, num_clusters: int) -> Centres:
    """Fit up to `num_clusters` centroids to distinct (`point`, `weight`) rows. With that many or fewer, each is a centroid."""
    saved = Saved(points)
    active_runs = _init_centroids(saved.rows, num_clusters)
    costs = {}
    converged = []
    while active_runs:
        for run, (cost, centroids) in _lloyd_step(saved.rows, active_runs).items():
            if cost < (1 - TOLERANCE) * costs.get(run, math.inf):
                active_runs[run], costs[run] = centroids, cost
            else:
                converged.append((cost, centroids))
                del active_runs[run]
    saved.discard()
    return min(converged, default=(0, []))[1]


def nearest_centroid(point: Column, centroids: Centres) -> Column:
    """Return the index of the centroid nearest to `point`, breaking ties by lowest index."""
    return _nearest_with_distance(point, _literal(centroids, "array<array<double>>"))[
        "cluster"
    ]


def _init_centroids(points: DataFrame, num_clusters: int) -> dict[int, Centres]:
    """Initialize centroids with k-means++, sampling by weight times squared distance using exponential keys."""
    runs: dict[int, Centres] = {run: [] for run in range(NUM_RUNS)}
    for cluster in range(num_clusters):
        uniform_sample = (
            shiftrightunsigned(xxhash64("run", lit(cluster), "point"), 12) + 0.5
        ) / 2**52
        sampling_key = -log(uniform_sample) / (col("weight") * col("distance"))
        candidates = (
            _assign_clusters(points, runs)
            .fillna({"distance": 1.0})
            .filter(col("distance") > 0)
        )
        for run, point in (
            candidates.groupBy("run")
            .agg(F.min(struct(sampling_key, "point"))["point"])
            .collect()
        ):
            runs[run].append(point)
    return {run: centroids for run, centroids in runs.items() if centroids}


def _lloyd_step(
    points: DataFrame, runs: dict[int, Centres]
) -> dict[int, tuple[float, Centres]]:
    """Run one Lloyd iteration, returning each run's current cost and updated centroids."""

    def weighted_sum(value: Column) -> Column:
        return F.sum((col("weight") * value).cast(_EXACT_DECIMAL_TYPE)).cast("double")

    dimensions = len(next(iter(runs.values()))[0])
    mean = array(
        [
            weighted_sum(col("point")[axis]) / F.sum("weight")
            for axis in range(dimensions)
        ]
    )
    cluster_stats = (
        _assign_clusters(points, runs)
        .groupBy("run", "cluster")
        .agg(weighted_sum(col("distance")), mean)
    )
    results = {run: (0.0, []) for run in runs}
    for run, _, cost, centroid in sorted(cluster_stats.collect()):
        results[run] = results[run][0] + cost, [*results[run][1], centroid]
    return results


def _assign_clusters(points: DataFrame, runs: dict[int, Centres]) -> DataFrame:
    run_records = [
        {"run": run, "centres": centroids} for run, centroids in runs.items()
    ]
    points_by_run = points.select(
        "*",
        inline(
            _literal(
                run_records, "array<struct<run: int, centres: array<array<double>>>>"
            )
        ),
    )
    return points_by_run.select(
        "run",
        "point",
        "weight",
        inline(array(_nearest_with_distance(col("point"), col("centres")))),
    )


def _nearest_with_distance(point: Column, centroids: Column) -> Column:
    def compute_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("distance"), index.alias("cluster"))

    return array_min(transform(centroids, compute_distance))


def _literal(value: list, schema: str) -> Column:
    """Encode nested values as a single literal so that Spark can reuse its generated code across iterations."""
    return from_json(lit(json.dumps(value)), schema)
