"""Predict the probability that a user upvotes an image.

The features are target encodings of the image, its owner's other images, its category, its tags and the voter. Each
is a smoothed historical upvote rate computed in one aggregation, regardless of the number of users and images. A
logistic regression then learns a weight for each feature.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    struct,
    when,
)

from votemart.functions.calendar import timestamp_ntz_literal
from votemart.operators.frames import select_with_id_as
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.skew import join_dimension
from votemart.session import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Every rate is smoothed with this many pseudo-votes at the base rate.
_PRIOR_VOTES = 6

_CONTEXT_KEYS = ("owner_id", "category_id", "root_id", "tag_id")
_FEATURES = (
    "image_lean",
    "voter_lean",
    "taste_lean",
    *(f"{key}_lean" for key in _CONTEXT_KEYS),
)
_PROBABILITY_EPSILON = 1e-4


def _lean(upvotes: Column, total_votes: Column, base_rate: float) -> Column:
    """Return the log odds ratio of the smoothed upvote rate to the base rate, or 0 if there are no votes."""
    odds = (upvotes + _PRIOR_VOTES * base_rate) / (
        total_votes - upvotes + _PRIOR_VOTES * (1 - base_rate)
    )
    return coalesce(log(odds) - math.log(base_rate / (1 - base_rate)), lit(0.0))


def _aggregate_vote_counts(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("up").alias(f"{prefix}_up"), F.sum("seen").alias(f"{prefix}_seen")
    )


def _leave_one_out_encoding(prefix: str, base_rate: float) -> Column:
    """Return a group's log odds ratio, excluding the row's own votes to prevent target leakage."""
    return _lean(
        col(f"{prefix}_up") - col("up"), col(f"{prefix}_seen") - col("seen"), base_rate
    )


def _build_context_features(
    image_stats: DataFrame, image_tags: DataFrame, base_rate: float
) -> DataFrame:
    """Compute leave-one-out encodings of each image's owner, category and root, and the mean encoding of its tags."""
    attributes = image_stats.unpivot(
        ["image_id", "up", "seen"], ["owner_id", "category_id", "root_id"], "kind", "id"
    )
    tags_with_stats = join_dimension(
        image_tags, image_stats, "image_id", spread_by="tag_id"
    )
    tag_members = tags_with_stats.withColumns(
        {"kind": lit("tag_id"), "id": col("tag_id")}
    )
    members = attributes.unionByName(tag_members.select(*attributes.columns)).dropna(
        subset=["id"]
    )
    members, member_count = materialize_with_count(members)
    group_stats = _aggregate_vote_counts(members, "group", "kind", "id")
    joined = join_dimension(
        members,
        group_stats,
        ["kind", "id"],
        spread_by="image_id",
        dimension_rows=member_count,
    )
    encoding = _leave_one_out_encoding("group", base_rate)
    feature_aggs = (
        avg(when(col("kind") == key, encoding)).alias(f"{key}_lean")
        for key in _CONTEXT_KEYS
    )
    return joined.groupBy("image_id").agg(*feature_aggs)


def _build_features(
    votes: DataFrame,
    image_stats: DataFrame,
    image_tags: DataFrame,
    image_count: int,
    base_rate: float,
) -> DataFrame:
    """Add the ``_FEATURES`` columns to each vote."""
    image_totals = image_stats.selectExpr(
        "image_id", "root_id", "up AS image_up", "seen AS image_seen"
    )
    image_features = image_totals.join(
        _build_context_features(image_stats, image_tags, base_rate), "image_id", "left"
    )
    enriched = join_dimension(
        votes, image_features, "image_id", spread_by="id", dimension_rows=image_count
    )
    enriched = materialize(enriched.withColumn("taste", struct("user_id", "root_id")))
    df = join_dimension(
        enriched,
        _aggregate_vote_counts(votes, "voter", "user_id"),
        "user_id",
        spread_by="id",
    )
    df = join_dimension(
        df,
        _aggregate_vote_counts(enriched, "taste", "taste"),
        "taste",
        spread_by="id",
        distributed_like=enriched,
    )

    # Down-weight the context features as the image accumulates votes of its own.
    context_weight = _PRIOR_VOTES / (col("image_seen") - col("seen") + _PRIOR_VOTES)
    features = {
        f"{prefix}_lean": _leave_one_out_encoding(prefix, base_rate)
        for prefix in ("image", "voter", "taste")
    }
    features |= {
        f"{key}_lean": context_weight * coalesce(f"{key}_lean", lit(0.0))
        for key in _CONTEXT_KEYS
    }
    return df.withColumns(features).select(*votes.columns, *_FEATURES)


def predict_votes(
    votes: DataFrame,
    images: DataFrame,
    image_tags: DataFrame,
    hierarchy: Hierarchy,
    cutoff: datetime,
) -> DataFrame:
    """Return votes at or after ``cutoff`` with ``p_positive`` and ``base_rate``, both fitted on earlier votes only."""
    is_train = col("voted_at") < timestamp_ntz_literal(cutoff)
    labels = {
        "seen": is_train.cast("int"),
        "up": (is_train & (col("value") == 1)).cast("int"),
    }
    votes = votes.withColumns(labels).select(
        "id", "image_id", "user_id", "value", *labels
    )
    image_dim = select_with_id_as(
        hierarchy.rooted_images(images),
        "image_id",
        "category_id",
        "root_id",
        owner_id="user_id",
    )
    image_stats = (
        _aggregate_vote_counts(votes, "image", "image_id")
        .toDF("image_id", "up", "seen")
        .join(image_dim, "image_id", "left")
    )
    image_stats, (upvotes, total_votes, image_count) = materialize_with_metric(
        image_stats, expr("(sum(up), sum(seen), count(*))")
    )

    if total_votes and 0 < upvotes < total_votes:
        base_rate = upvotes / total_votes
        df = materialize(
            _build_features(votes, image_stats, image_tags, image_count, base_rate)
        )
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        training_data = assembler.transform(df.filter("seen = 1"))
        model = LogisticRegression(labelCol="up", regParam=1e-4, tol=1e-4).fit(
            training_data
        )
        terms = (
            col(feature) * float(weight)
            for feature, weight in zip(_FEATURES, model.coefficients)
        )
        probability = (1 - 2 * _PROBABILITY_EPSILON) / (
            1 + exp(-sum(terms, lit(model.intercept)))
        ) + _PROBABILITY_EPSILON
    else:
        # Training needs both classes, so fall back to the smoothed base rate.
        base_rate = ((upvotes or 0) + 1) / ((total_votes or 0) + 2)
        df, probability = votes, lit(base_rate)
    predictions = (probability.alias("p_positive"), lit(base_rate).alias("base_rate"))
    return df.filter("seen = 0").select(
        col("id").alias("vote_id"), "image_id", "user_id", "value", *predictions
    )


def evaluate_log_loss(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and of a baseline that always predicts the base rate."""

    def mean_log_loss(probability_col: str) -> Column:
        return avg(
            -log(
                when(col("value") == 1, col(probability_col)).otherwise(
                    1 - col(probability_col)
                )
            )
        )

    return predictions.agg(
        count("*").alias("scored_votes"),
        mean_log_loss("p_positive").alias("model_log_loss"),
        mean_log_loss("base_rate").alias("baseline_log_loss"),
    )
