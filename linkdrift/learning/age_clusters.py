"""Clusters categories by how recently their members were touched, to separate maintained areas from abandoned ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from linkdrift.functions.times import seconds_between
from linkdrift.learning.k_means import fit_centroids, nearest_centroid
from linkdrift.operators.skew import lookup_join
from linkdrift.schema import SECONDS_PER_DAY
from linkdrift.sources.scratch import materialize

# The [start, end) range of each age band, in days.
AGE_BANDS = {
    "share_fresh": (0, 30),
    "share_recent": (30, 180),
    "share_aging": (180, 730),
    "share_old": (730, float("inf")),
}


def age_profiles(
    pages: DataFrame, memberships: DataFrame, min_members: int = 5
) -> DataFrame:
    """Return the fraction of each category's pages in each age band. Ages are relative to the wiki's latest change."""
    age = seconds_between("page_touched", pages.select(F.max("page_touched")).scalar())
    page_ages = pages.select(
        col("page_id").alias("cl_from"), (age / SECONDS_PER_DAY).alias("days")
    )
    band_shares = (
        (count_if((col("days") >= start) & (col("days") < end)) / count("*")).alias(
            name
        )
        for name, (start, end) in AGE_BANDS.items()
    )
    return (
        lookup_join(memberships, page_ages, ["cl_from"])
        .groupBy(col("cl_to").alias("category"))
        .agg(count("*").alias("members"), *band_shares)
        .filter(col("members") >= min_members)
        .drop("members")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profile the `cluster_id` of its nearest k-means centroid; cluster 0 has the highest `share_fresh`."""
    profiles = materialize(profiles)
    features = array(*AGE_BANDS)
    points = profiles.groupBy(features.alias("point")).agg(count("*").alias("weight"))
    centroids = sorted(fit_centroids(points, num_clusters), reverse=True)
    return profiles.withColumn("cluster_id", nearest_centroid(features, centroids))
