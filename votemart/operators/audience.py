"""Audience analytics: uploader and voter metrics, cohort retention, sessionization and early image reception."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    months_between,
    to_date,
    when,
)

from votemart.functions.calendar import to_epoch_micros, month_start
from votemart.functions.scoring import COUNTERS, overall_score, compute_score
from votemart.operators.frames import select_with_id_as
from votemart.operators.skew import join_dimension
from votemart.operators.tallies import aggregate_tallies, counter_aggs, votes_to_tallies


def add_owner_id(votes: DataFrame, images: DataFrame) -> DataFrame:
    """Add the ``owner_id`` of each vote's image. Votes on unknown images are dropped."""
    return join_dimension(
        votes,
        select_with_id_as(images, "image_id", owner_id="user_id"),
        "image_id",
        spread_by="user_id",
    )


def aggregate_uploader_metrics(
    users: DataFrame, images: DataFrame, votes: DataFrame
) -> DataFrame:
    """Aggregate image counts, votes received, self-votes and distinct voters for each uploader."""
    voted_images = votes.select("image_id", lit(True).alias("is_voted")).distinct()
    image_counts = (
        select_with_id_as(images, "image_id", "user_id")
        .join(voted_images, "image_id", "left")
        .groupBy("user_id")
        .agg(count("*").alias("image_count"), count("is_voted").alias("voted_images"))
    )
    by_voter = aggregate_tallies(
        add_owner_id(votes_to_tallies(votes), images), "owner_id", "user_id"
    )
    self_votes = when(col("owner_id") == col("user_id"), col("total_votes"))
    votes_received = by_voter.groupBy("owner_id").agg(
        *counter_aggs(),
        F.sum(self_votes).alias("self_votes"),
        count("*").alias("voters"),
    )
    uploaders = (
        select_with_id_as(users, "user_id", "username")
        .join(image_counts, "user_id")
        .join(
            votes_received.withColumnRenamed("owner_id", "user_id"), "user_id", "left"
        )
        .fillna(0, [*COUNTERS, "self_votes", "voters"])
    )
    metric_cols = (*COUNTERS, overall_score().alias("score"), "self_votes", "voters")
    return uploaders.select(
        "user_id", "username", "image_count", "voted_images", *metric_cols
    )


def voters(users: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute each user's vote counts, score, active days and agreement with the majority of other voters per image."""
    net_votes = votes.groupBy("image_id").agg(F.sum("value").alias("net"))
    votes_with_net = join_dimension(
        votes_to_tallies(votes), net_votes, "image_id", spread_by="user_id"
    )
    agreement = col("value") * (col("net") - col("value"))
    daily_stats = votes_with_net.groupBy("user_id", to_date("voted_at")).agg(
        *counter_aggs(),
        F.min("voted_at").alias("first"),
        F.max("voted_at").alias("last"),
        count_if(agreement > 0).alias("agreeing"),
        count_if(agreement < 0).alias("dissenting"),
    )
    user_stats = daily_stats.groupBy("user_id").agg(
        *counter_aggs(),
        count("*").alias("active_days"),
        F.min("first").alias("first_voted_at"),
        F.max("last").alias("last_voted_at"),
        F.sum("agreeing").alias("agreeing_votes"),
        F.sum("dissenting").alias("dissenting_votes"),
    )
    all_users = (
        select_with_id_as(users, "user_id")
        .join(user_stats, "user_id", "left")
        .fillna(0)
    )
    activity_cols = (
        "active_days",
        "first_voted_at",
        "last_voted_at",
        "agreeing_votes",
        "dissenting_votes",
    )
    return all_users.select(
        "user_id", *COUNTERS, overall_score().alias("score"), *activity_cols
    )


def retention(users: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute active voters and the retention rate by monthly sign-up cohort and months since sign-up."""
    user_cohorts = select_with_id_as(
        users.dropna(subset=["created_at"]), "user_id", "created_at"
    )
    user_cohorts = user_cohorts.select(
        "user_id", month_start(col("created_at")).alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )
    monthly_activity = (
        votes.groupBy("user_id", month_start(col("voted_at")).alias("vote_month"))
        .count()
        .join(user_cohorts, "user_id")
        .filter(col("vote_month") >= col("cohort_month"))
        .groupBy("cohort_month", "vote_month")
        .agg(count("*").alias("active_users"), F.sum("count").alias("total_votes"))
    )
    return monthly_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        months_between("vote_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_users",
        "active_users",
        "total_votes",
        (col("active_users") / col("cohort_users")).alias("retention"),
    )


def sessionize_votes(votes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each user's votes into sessions in which consecutive votes are at most ``max_gap`` apart.

    Votes in the same time bucket of that length always share a session, so they are pre-aggregated per bucket. Each
    window partition then has at most one row per bucket, regardless of how many votes the user has.
    """
    time_bucket = floor(
        to_epoch_micros(col("voted_at")) / (max_gap // timedelta(microseconds=1))
    )
    time_bounds = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    tallies = votes_to_tallies(votes).withColumns(
        {"started_at": col("voted_at"), "ended_at": col("voted_at")}
    )
    buckets = tallies.groupBy("user_id", time_bucket).agg(*time_bounds, *counter_aggs())
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    is_same_session = col("started_at") <= lag("ended_at").over(user_window) + lit(
        max_gap
    )
    flagged = buckets.withColumn("opens", when(is_same_session, 0).otherwise(1))
    sessionized = flagged.withColumn(
        "session_no", F.sum("opens").over(user_window).cast("int")
    )
    return sessionized.groupBy("user_id", "session_no").agg(
        *time_bounds, *counter_aggs()
    )


def compute_early_reception(
    images: DataFrame, votes: DataFrame, early_period: timedelta
) -> DataFrame:
    """Compute vote counts and scores within ``early_period`` of upload and later, per image with an upload time."""
    uploads = select_with_id_as(images, "image_id", "uploaded_at").filter(
        col("uploaded_at").isNotNull()
    )
    valid_votes = join_dimension(
        votes, uploads, "image_id", spread_by="voted_at"
    ).filter("voted_at >= uploaded_at")
    is_early = col("voted_at") < col("uploaded_at") + lit(early_period)

    def score_if(condition: Column) -> Column:
        return compute_score(F.sum(when(condition, col("value"))), count_if(condition))

    image_stats = valid_votes.groupBy("image_id").agg(
        F.min("voted_at").alias("first_voted_at"),
        count_if(is_early).alias("early_votes"),
        count_if(~is_early).alias("later_votes"),
        score_if(is_early).alias("early_score"),
        score_if(~is_early).alias("later_score"),
    )
    return (
        uploads.select("image_id")
        .join(image_stats, "image_id", "left")
        .fillna(0, ["early_votes", "later_votes"])
    )
