"""Suggest a root category for an image from the words of its title and description and from its tags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from votemart.functions.calendar import timestamp_ntz_literal
from votemart.operators.frames import select_with_id_as
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.skew import broadcast_if_small, join_dimension
from votemart.session import materialize, materialize_with_metric

# Additive smoothing: the pseudo-count added to every (term, root) pair.
_SMOOTHING = 0.3

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _extract_terms(images: DataFrame, image_tags: DataFrame) -> DataFrame:
    """Return each image's terms: the distinct words of its title and description, plus its tags."""
    text = lower(concat_ws(" ", "title", "description"))
    words = array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
    tags = image_tags.select("image_id", concat(lit("#"), "tag_id").alias("term"))
    return images.select(
        col("id").alias("image_id"), explode(words).alias("term")
    ).unionByName(tags)


def _compute_root_priors(
    training_images: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Compute each root's unnormalized log prior and the smoothed log likelihood of an unseen term."""
    vocabulary_size = term_counts.agg(count_distinct("term")).scalar()
    term_totals = term_counts.groupBy("root_id").agg(F.sum("count").alias("terms"))
    unseen_likelihood = _SMOOTHING / (
        zeroifnull("terms") + _SMOOTHING * (vocabulary_size + 1)
    )
    root_stats = (
        training_images.groupBy("root_id").count().join(term_totals, "root_id", "left")
    )
    return root_stats.select(
        "root_id",
        log("count").alias("log_prior"),
        log(unseen_likelihood).alias("log_unseen"),
    )


def _compute_term_gains(terms: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Compute the log-likelihood ``gain`` over an unseen term, per image term and root it occurred with in training.

    ``share`` sums to 1 across a term's rows, so its total per image is the number of in-vocabulary terms.
    """
    weights = term_counts.withColumns(
        {
            "gain": log1p(col("count") / _SMOOTHING),
            "share": 1 / count("*").over(Window.partitionBy("term")),
        }
    )
    matched_terms = join_dimension(
        terms.select("image_id", "term"), weights, "term", spread_by="image_id"
    )
    return matched_terms.select("image_id", "root_id", "gain", "share")


def _select_most_likely_root(term_gains: DataFrame, priors: DataFrame) -> DataFrame:
    totals = term_gains.groupBy("image_id", "root_id").agg(
        F.sum("gain").alias("gain"), F.sum("share").alias("share")
    )
    image_window = Window.partitionBy("image_id")
    log_score = (
        col("log_prior")
        + col("gain")
        + F.sum("share").over(image_window) * col("log_unseen")
    )
    return (
        totals.join(priors, "root_id")
        .withColumn("log_odds", log_score)
        .withColumn("best", F.max("log_odds").over(image_window))
        .groupBy("image_id")
        .agg(
            F.min(when(col("log_odds") == col("best"), col("root_id"))).alias(
                "suggested_root_id"
            ),
            (1 / F.sum(exp(col("log_odds") - col("best")))).alias("confidence"),
        )
    )


def suggest_roots(
    images: DataFrame, image_tags: DataFrame, hierarchy: Hierarchy, cutoff: datetime
) -> DataFrame:
    """Predict a ``suggested_root_id`` and its ``confidence`` for every image outside the training set.

    A naive Bayes model is trained on images that have a root and were not uploaded at or after ``cutoff``. The model
    is a DataFrame of counts per term and root, so the vocabulary size is unbounded. An image's candidates are the
    roots that share a term with it, plus the most frequent root, which is also returned as ``baseline_root_id``.
    """
    image_roots = select_with_id_as(
        hierarchy.rooted_images(images), "image_id", "root_id", "uploaded_at"
    )
    is_recent = (col("uploaded_at") >= timestamp_ntz_literal(cutoff)).eqNullSafe(True)
    image_roots = image_roots.select(
        "image_id",
        "root_id",
        (col("root_id").isNotNull() & ~is_recent).alias("is_example"),
    )
    terms = materialize(
        _extract_terms(images, image_tags).join(image_roots, "image_id")
    )

    term_counts = materialize(
        terms.filter("is_example").groupBy("term", "root_id").count()
    )
    metrics = struct(count("*"), max_by("root_id", struct("log_prior", "root_id")))
    priors, (root_count, majority_root) = materialize_with_metric(
        _compute_root_priors(image_roots.filter("is_example"), term_counts), metrics
    )
    baseline = lit(majority_root).cast("bigint")

    images_to_score = image_roots.filter("NOT is_example").select(
        "image_id", col("root_id").alias("actual_root_id")
    )
    fallback = images_to_score.select("image_id", baseline, lit(0.0), lit(0.0))
    term_gains = _compute_term_gains(terms.filter("NOT is_example"), term_counts).union(
        fallback
    )
    predictions = _select_most_likely_root(
        term_gains, broadcast_if_small(priors, root_count)
    )
    return images_to_score.join(predictions, "image_id", "left").withColumn(
        "baseline_root_id", baseline
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the majority-class baseline on images that have a root."""
    actual = col("actual_root_id")
    return predictions.filter(actual.isNotNull()).agg(
        count("*").alias("labelled_images"),
        avg((col("suggested_root_id") == actual).cast("int")).alias("model_accuracy"),
        avg((col("baseline_root_id") == actual).cast("int")).alias("baseline_accuracy"),
    )
