"""One job per time grain, each returning ``category_id``, ``year``, the grain's dimensions and the measures.

Each job reads its grain from the periodic table if that exists in the mart, and otherwise computes only that grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votemart.plans.layers import get_grain_metrics
from votemart.sources.mart import Mart


def periodic_year(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by calendar year."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "year")


def periodic_semester(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by half year."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "semester")


def periodic_quarter(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by calendar quarter."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "quarter")


def periodic_trimester(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by trimester (four months)."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "trimester")


def periodic_month(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by month."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "month")


def periodic_week(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by ISO week number within each calendar year."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "week_of_year")


def periodic_month_week(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by week of month; weeks start on Mondays and on the 1st."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "month+week_of_month")


def periodic_date(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by date."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "month+day")


def periodic_day_of_month(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by day of month, aggregated over each year."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "day")


def periodic_weekday(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by day of week, aggregated over each year."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "day_of_week")


def periodic_month_weekday(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by day of week, aggregated over each month."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "month+day_of_week")


def periodic_month_day_period(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by day period, aggregated over each month."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "month+day_period")


def periodic_date_day_period(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by date and day period; night covers hours 0-5 and 20-23 of that date."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "month+day+day_period")


def periodic_weekday_day_period(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by day of week and day period, aggregated over each year."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "day_of_week+day_period")


def periodic_month_weekday_day_period(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by day of week and day period, aggregated over each month."""
    return get_grain_metrics(
        Mart(spark, input_dir, mart_dir), "month+day_of_week+day_period"
    )


def periodic_month_hour(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by hour of day, aggregated over each month."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "month+hour")


def periodic_week_hour(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by hour of day, aggregated over each week."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "week_of_year+hour")


def periodic_date_hour(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by date and hour."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "month+day+hour")


def periodic_hour(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return subtree vote counts and score by hour of day, aggregated over each year."""
    return get_grain_metrics(Mart(spark, input_dir, mart_dir), "hour")
