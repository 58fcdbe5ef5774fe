"""Cluster regular voters into segments by their hourly activity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from votemart.operators.skew import join_dimension
from votemart.session import submit_in_background, materialize, materialize_with_metric

_HOURS = range(24)

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


@dataclass(frozen=True)
class Segmentation:
    """Each user's segment and distance (``members``), and each segment's size and mean profile (``segments``)."""

    members: DataFrame
    segments: DataFrame


def build_hourly_profiles(votes: DataFrame, min_votes: int) -> DataFrame:
    """Compute ``total_votes`` and a ``profile`` of 24 hourly vote shares for each user with at least ``min_votes``."""
    hourly_counts = array(*(count_if(col("hour") == hour) for hour in _HOURS))
    return (
        votes.select("user_id", F.hour("voted_at").alias("hour"))
        .groupBy("user_id")
        .agg(F.count("*").alias("total_votes"), hourly_counts.alias("profile"))
        .filter(col("total_votes") >= min_votes)
        .withColumn(
            "profile", transform("profile", lambda count: count / col("total_votes"))
        )
    )


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _fit_best_centroids(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    features = profiles.select(array_to_vector(col("profile")).alias("features"))
    fit_tasks = (
        partial(KMeans(k=num_segments, seed=seed, tol=1e-3).fit, features)
        for seed in _SEEDS
    )
    futures = [submit_in_background(profiles.sparkSession, task) for task in fit_tasks]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def segment_voters(votes: DataFrame, num_segments: int, min_votes: int) -> Segmentation:
    """Cluster hourly profiles with k-means. ``distance`` is to the exact mean profile of the user's final segment."""
    profiles, profiles_differ = materialize_with_metric(
        build_hourly_profiles(votes, min_votes), F.min("profile") != F.max("profile")
    )
    nearest_segment = lit(0)
    if profiles_differ:
        distances = array(
            *(
                _euclidean_distance(lit(centroid))
                for centroid in _fit_best_centroids(profiles, num_segments)
            )
        )
        nearest_segment = (array_position(distances, array_min(distances)) - 1).cast(
            "int"
        )
    assigned = materialize(profiles.withColumn("segment", nearest_segment))
    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias(
        "mean_profile"
    )
    means = materialize(
        assigned.groupBy("segment").agg(F.count("*").alias("users"), mean_profile)
    )
    members = join_dimension(
        assigned,
        means,
        "segment",
        spread_by="user_id",
        dimension_rows=num_segments * len(_HOURS),
    )
    distance = _euclidean_distance(col("mean_profile")).alias("distance")
    return Segmentation(
        members.select("user_id", "total_votes", "segment", distance), means
    )
