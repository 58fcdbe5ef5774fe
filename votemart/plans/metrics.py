"""Jobs that return all-time image and category metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from votemart.defaults import SNAPSHOT_TIME
from votemart.functions.scoring import (
    COUNTERS,
    MEASURES,
    WIDE_SCORE_TYPE,
    bucket_score,
    overall_score,
)
from votemart.operators import metrics
from votemart.operators.tallies import aggregate_tallies, changes_to_tallies
from votemart.plans import layers
from votemart.plans.layers import CATEGORY_METRICS, IMAGE_METRICS
from votemart.sources.mart import Mart, Tables


def image_metrics(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return the total, positive and negative vote counts and the score of each image with votes."""
    return layers.voted_images(Mart(spark, input_dir, mart_dir))


def _get_categorised_totals(tables: Tables) -> DataFrame:
    totals = layers.voted_images(tables).join(
        metrics.get_image_categories(tables.read("images")), "image_id"
    )
    return totals.select("image_id", "category_id", *COUNTERS)


def image_category_totals(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return the vote counts and direct category of each image with votes, excluding uncategorised images."""
    return _get_categorised_totals(Mart(spark, input_dir, mart_dir))


def ancestor_fanout(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Break down subtree totals by source category, returning its direct vote counts once per ancestor."""
    mart = Mart(spark, input_dir, mart_dir)
    direct_totals = aggregate_tallies(_get_categorised_totals(mart), "category_id")
    return (
        layers.get_hierarchy(mart)
        .attach_ancestors(direct_totals)
        .select("category_id", "ancestor_id", "depth", *COUNTERS)
    )


def category_metrics(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return each category's subtree vote counts, with a score computed from those counts rather than child scores."""
    metrics_df = layers.get_category_metrics(Mart(spark, input_dir, mart_dir))
    return metrics_df.filter(col("total_votes") > 0).select("category_id", *MEASURES)


def net_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each image's net vote delta in the change log, using both rules for non-positive totals.

    ``score`` matches the all-time layers and is 0 for such totals. ``bucket_score`` matches the periodic layer: it is
    null for a total of 0 and uses the standard formula for negative totals.
    """
    net_deltas = aggregate_tallies(
        changes_to_tallies(Mart(spark, input_dir).read("vote_changes").distinct()),
        "image_id",
    )
    scores = {
        "score": overall_score(WIDE_SCORE_TYPE),
        "bucket_score": bucket_score(WIDE_SCORE_TYPE),
    }
    return net_deltas.withColumns(scores)


def metrics_lookup(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Look up the stored measures of every image and category referenced by a pending catalog edit.

    Use it to assess the edits' impact before applying them. ``found`` is false for unknown ids and ids with no votes.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, (IMAGE_METRICS, CATEGORY_METRICS), SNAPSHOT_TIME)
    edits = mart.read("catalog_edits")
    return metrics.union_metric_levels(
        metrics.look_up_metrics(mart.read(IMAGE_METRICS), edits.select("image_id")),
        metrics.look_up_metrics(
            mart.read(CATEGORY_METRICS), edits.select("category_id")
        ),
    )
