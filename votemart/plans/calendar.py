"""Jobs that enrich individual votes with their category and calendar dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from votemart.functions.calendar import raw_week_of_month, time_dimensions
from votemart.operators.ledger import violates_strict_week
from votemart.operators.metrics import add_category_id
from votemart.plans.layers import get_live_votes
from votemart.sources.mart import Mart, Tables

VOTE_FACTS = "vote_calendar_facts"


def _read_categorised_votes(tables: Tables) -> DataFrame:
    votes = add_category_id(get_live_votes(tables), tables.read("images"))
    return votes.select(
        col("id").alias("vote_id"),
        "image_id",
        "user_id",
        "category_id",
        "value",
        "voted_at",
    )


def _read_votes_with_time_dimensions(tables: Tables) -> DataFrame:
    votes = get_live_votes(tables).select(col("id").alias("vote_id"), "voted_at")
    return votes.withColumns(time_dimensions(col("voted_at")))


def vote_category_lookup(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Join each vote to the current category of its image. Votes on uncategorised images are excluded."""
    return _read_categorised_votes(Mart(spark, input_dir, mart_dir))


def vote_calendar_facts(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Publish the categorised votes with their category and all eleven time dimensions, for ad hoc analysis."""
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        release.write(
            VOTE_FACTS,
            _read_categorised_votes(mart).withColumns(time_dimensions(col("voted_at"))),
        )
    return mart.read(VOTE_FACTS)


def calendar_dimensions(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Derive year, semester, quarter, trimester, month, week, day, weekday and hour from each vote's timestamp."""
    return _read_votes_with_time_dimensions(Mart(spark, input_dir, mart_dir)).drop(
        "week_of_month", "day_period"
    )


def day_period(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Classify each vote as morning (hours 6-11), afternoon (12-19) or night."""
    return _read_votes_with_time_dimensions(Mart(spark, input_dir, mart_dir)).select(
        "vote_id", "voted_at", "hour", "day_period"
    )


def week_of_month(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return each vote with the mart's ``week_of_month`` and the operational database's ``raw_week``."""
    raw_week = raw_week_of_month(to_date("voted_at")).alias("raw_week")
    return _read_votes_with_time_dimensions(Mart(spark, input_dir, mart_dir)).select(
        "vote_id", "voted_at", raw_week, "week_of_month"
    )


def strict_week_of_month_rejects(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return the categorised votes that violate the operational database's week-of-month constraint.

    That database subtracts ISO week numbers and allows only 1 to 5, which fails in the sixth week of a month and
    around year boundaries. The mart retains these votes under the returned ``week_of_month``.
    """
    voted_at = col("voted_at")
    rejected_votes = _read_categorised_votes(Mart(spark, input_dir, mart_dir)).filter(
        violates_strict_week(voted_at)
    )
    return rejected_votes.select(
        "vote_id",
        "image_id",
        "voted_at",
        raw_week_of_month(to_date(voted_at)).alias("raw_week"),
        time_dimensions(voted_at)["week_of_month"].alias("week_of_month"),
    )
