"""Jobs for distinct counts, quantiles and heavy hitters, which can't be derived from the additive counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votemart.operators import estimates
from votemart.plans.layers import get_hierarchy, get_live_votes, voted_images
from votemart.sources.mart import Mart


def approx_category_voters(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Estimate distinct voters per category subtree, by year and for all time (null year), with about 1% error."""
    mart = Mart(spark, input_dir, mart_dir)
    return estimates.estimate_subtree_voters(
        get_live_votes(mart), mart.read("images"), get_hierarchy(mart)
    )


def approx_rolling_active_voters(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Estimate distinct voters over rolling 1, 7 and 30-day windows ending on each date, with about 1% error."""
    return estimates.estimate_rolling_voters(
        get_live_votes(Mart(spark, input_dir, mart_dir)), spans=(1, 7, 30)
    )


def approx_score_quantiles(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of the image scores in each category subtree."""
    mart = Mart(spark, input_dir, mart_dir)
    return estimates.compute_score_quantiles(
        voted_images(mart),
        mart.read("images"),
        get_hierarchy(mart),
        percents=(10, 50, 90),
    )


def approx_heavy_images(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    share: float = 0.002,
) -> DataFrame:
    """Find every image with at least ``share`` of a month's votes. Any false positives have at least half that."""
    return estimates.find_heavy_hitter_images(
        get_live_votes(Mart(spark, input_dir, mart_dir)), share
    )
