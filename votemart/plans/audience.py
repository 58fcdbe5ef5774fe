"""Batch jobs for voter and uploader analytics and the upvote graph."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from votemart.operators import audience, graph, similarity
from votemart.plans.layers import get_live_votes
from votemart.sources.mart import Mart


def uploader_metrics(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Aggregate metrics across each uploader's images: pooled votes and score, self-votes and distinct voters."""
    mart = Mart(spark, input_dir, mart_dir)
    return audience.aggregate_uploader_metrics(
        mart.read("users"), mart.read("images"), get_live_votes(mart)
    )


def voter_profiles(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Profile every user's voting: volume, leniency, active period, and agreement with an image's other voters."""
    mart = Mart(spark, input_dir, mart_dir)
    return audience.voters(mart.read("users"), get_live_votes(mart))


def voter_retention_cohorts(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Count the active voters of each monthly sign-up cohort in the sign-up month and each subsequent month."""
    mart = Mart(spark, input_dir, mart_dir)
    return audience.retention(mart.read("users"), get_live_votes(mart))


def voting_sessions(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    max_pause_minutes: int = 30,
) -> DataFrame:
    """Group each user's votes into numbered sessions. A gap of exactly ``max_pause_minutes`` does not end a session."""
    return audience.sessionize_votes(
        get_live_votes(Mart(spark, input_dir, mart_dir)),
        timedelta(minutes=max_pause_minutes),
    )


def image_early_reception(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    early_hours: int = 168,
) -> DataFrame:
    """Compare each image's votes and score during and after its first ``early_hours``, ignoring pre-upload votes."""
    mart = Mart(spark, input_dir, mart_dir)
    return audience.compute_early_reception(
        mart.read("images"), get_live_votes(mart), timedelta(hours=early_hours)
    )


def voting_rings(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    min_upvotes: int = 2,
    min_members: int = 3,
) -> DataFrame:
    """Find groups of uploaders who inflate their scores through reciprocal upvoting.

    Two users are connected if each has upvoted at least ``min_upvotes`` of the other's images. A ring is a connected
    component of that graph, identified by its smallest user id. Returns one row per member.
    """
    mart = Mart(spark, input_dir, mart_dir)
    return graph.find_voting_rings(
        graph.build_upvote_edges(get_live_votes(mart), mart.read("images")),
        min_upvotes,
        min_members,
    )


def uploader_reputation(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Rank all users by PageRank on the upvote graph, so upvotes from high-reputation users carry more weight."""
    mart = Mart(spark, input_dir, mart_dir)
    edges = graph.build_upvote_edges(get_live_votes(mart), mart.read("images"))
    return graph.page_rank(mart.read("users"), edges, steps, damping)


def similar_images_by_voters(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    min_jaccard: float = 0.5,
    min_shared: int = 3,
) -> DataFrame:
    """Find all image pairs with similar upvoter sets, a sign of related content or coordinated voting."""
    return similarity.find_similar_images(
        get_live_votes(Mart(spark, input_dir, mart_dir)), min_jaccard, min_shared
    )
