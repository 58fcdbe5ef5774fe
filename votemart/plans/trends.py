"""Time series reports. They read the stored periodic table if it exists, and otherwise fall back to the votes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_date

from votemart.operators import trends
from votemart.operators.tallies import votes_to_tallies
from votemart.plans import layers
from votemart.sources.mart import Mart, Tables

HOURLY_METRICS = "category_metrics_hourly"


def _latest_vote_month(tables: Tables) -> Column:
    return (
        layers.get_monthly_votes(tables)
        .agg(F.max(make_date("year", "month", lit(1))))
        .scalar()
    )


def top_categories_by_week(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None, *, places: int = 3
) -> DataFrame:
    """Rank categories by positive votes within each week and depth, and keep the top ``places`` ranks including ties.

    A week is an ISO week number within a calendar year. Categories with no path to a root are excluded.
    """
    mart = Mart(spark, input_dir, mart_dir)
    hierarchy = layers.get_hierarchy(mart)
    weekly_metrics = layers.get_grain_metrics(mart, "week_of_year", hierarchy)
    return trends.get_weekly_top_categories(
        weekly_metrics, hierarchy, mart.read("categories"), places
    )


def quarterly_engagement_trend(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return gap-filled quarterly votes per category, with quarter-over-quarter and year-over-year comparisons."""
    mart = Mart(spark, input_dir, mart_dir)
    return trends.compute_quarterly_trend(
        layers.get_grain_metrics(mart, "quarter"), _latest_vote_month(mart)
    )


def category_score_history(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compute each category's cumulative counters and score at the end of every month since its first vote."""
    mart = Mart(spark, input_dir, mart_dir)
    return trends.compute_score_history(
        layers.get_grain_metrics(mart, "month"), _latest_vote_month(mart)
    )


def peak_activity_time(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find each year's peak hour and day period with their vote shares, per root category and across all roots."""
    mart = Mart(spark, input_dir, mart_dir)
    return trends.find_peak_time_slots(
        trends.filter_root_categories(
            layers.get_grain_metrics(mart, "hour"), mart.read("categories")
        )
    )


def weekday_hour_heatmap(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Roll up the stored hourly metrics to weekday and hour per root category and year, a grain the mart doesn't store.

    If the periodic table doesn't exist, only the hourly grain is written first, as ``category_metrics_hourly``.
    """
    mart = Mart(spark, input_dir, mart_dir)
    hourly_metrics = layers.get_grain_metrics(mart, "month+day+hour")
    if not mart.holds(layers.PERIODIC):
        with mart.release() as release:
            release.write(HOURLY_METRICS, hourly_metrics)
        hourly_metrics = mart.read(HOURLY_METRICS)
    return trends.build_weekday_hour_grid(
        trends.filter_root_categories(hourly_metrics, mart.read("categories"))
    )


def category_vote_spikes(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    min_votes: int = 10,
    factor: int = 4,
    prior_days: int = 28,
) -> DataFrame:
    """Flag days when a subtree's votes reach ``min_votes`` and exceed ``factor`` times its trailing daily mean."""
    return trends.detect_spikes(
        layers.get_grain_metrics(Mart(spark, input_dir, mart_dir), "month+day"),
        min_votes,
        factor,
        prior_days,
    )


def vote_coverage_audit(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Report monthly votes missing from root totals due to uncategorised images or categories with no path to a root."""
    mart = Mart(spark, input_dir, mart_dir)
    return trends.compute_category_coverage(
        votes_to_tallies(layers.get_live_votes(mart)),
        mart.read("images"),
        layers.get_hierarchy(mart),
    )
