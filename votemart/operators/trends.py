"""Time series reports, each built from one grain of the periodic table.

Windows are partitioned by category or week, so their size is bounded by the calendar and hierarchy, not vote volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    row_number,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from votemart.functions.calendar import bucket_date, day_period
from votemart.functions.scoring import COUNTERS, bucket_score
from votemart.operators.frames import select_with_id_as
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.skew import join_dimension
from votemart.operators.tallies import aggregate_tallies, counter_aggs


def filter_root_categories(buckets: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep only root category rows, keyed by ``root_id``, so that no vote is double-counted."""
    roots = select_with_id_as(categories.filter(col("parent_id").isNull()), "root_id")
    return buckets.withColumnRenamed("category_id", "root_id").join(roots, "root_id")


def add_vote_date(buckets: DataFrame) -> DataFrame:
    """Add ``vote_date`` to each bucket, dropping buckets that a correction created for an invalid date."""
    return buckets.withColumn("vote_date", bucket_date()).filter(
        col("vote_date").isNotNull()
    )


def get_weekly_top_categories(
    weekly_totals: DataFrame, hierarchy: Hierarchy, categories: DataFrame, max_rank: int
) -> DataFrame:
    """Return the top categories by positive votes for each week, including ties.

    Categories are ranked within their hierarchy depth, because a category can never outrank its parent.
    """
    rank_window = Window.partitionBy("year", "week_of_year", "depth").orderBy(
        desc("positive_votes")
    )
    return (
        hierarchy.attach_root(weekly_totals.filter(col("positive_votes") > 0))
        .withColumn("week_rank", F.rank().over(rank_window))
        .filter(col("week_rank") <= max_rank)
        .join(
            select_with_id_as(categories, "category_id", category_name="name"),
            "category_id",
        )
        .select(
            "year",
            "week_of_year",
            "category_id",
            "category_name",
            "depth",
            "week_rank",
            *COUNTERS,
        )
    )


def weekly_leaders(weekly_root_totals: DataFrame) -> DataFrame:
    """Return the root categories with the most positive votes per week, including ties. Weeks with none are omitted."""
    rank = F.rank().over(
        Window.partitionBy("year", "week_of_year").orderBy(desc("positive_votes"))
    )
    ranked = weekly_root_totals.filter(col("positive_votes") > 0).withColumn(
        "place", rank
    )
    return ranked.filter(col("place") == 1).select(
        "year", "week_of_year", "root_id", "positive_votes"
    )


def _fill_gaps(
    df: DataFrame,
    key: list[str],
    step: Column,
    last: Column,
    first: Column | None = None,
) -> DataFrame:
    """Return one row per key and integer ``step`` up to ``last``, filling missing steps with zero counters.

    Each row is exploded into the steps up to the next row, which avoids a calendar table join. Each key starts at its
    first row, or at ``first`` if given.
    """
    window = Window.partitionBy(*key).orderBy("own_step")
    start = col("own_step")
    if first is not None:
        start = when(row_number().over(window) == 1, first).otherwise(start)
    ranges = df.withColumn("own_step", step).withColumns(
        {"start": start, "stop": lead("own_step").over(window) - 1, "last": last}
    )
    exploded = ranges.withColumn(
        "step",
        explode(sequence("start", coalesce("stop", greatest("last", "own_step")))),
    )
    is_original = (col("step") == col("own_step")).cast("int")
    return exploded.select(
        *key,
        "step",
        *((col(counter) * is_original).alias(counter) for counter in COUNTERS),
    )


def compute_quarterly_trend(quarterly_totals: DataFrame, end_date: Column) -> DataFrame:
    """Return gap-filled quarterly totals per category up to ``end_date``, with prior-quarter and prior-year votes."""
    quarter_index = col("year") * 4 + col("quarter") - 1
    filled = _fill_gaps(
        quarterly_totals,
        ["category_id"],
        quarter_index,
        year(end_date) * 4 + quarter(end_date) - 1,
    )
    window = Window.partitionBy("category_id").orderBy("step")
    prev_quarter_votes = lag("total_votes").over(window)
    return filled.select(
        "category_id",
        floor(col("step") / 4).cast("int").alias("year"),
        (pmod("step", lit(4)) + 1).alias("quarter"),
        *COUNTERS,
        bucket_score().alias("score"),
        prev_quarter_votes.alias("prev_quarter_votes"),
        lag("total_votes", 4).over(window).alias("prev_year_votes"),
        try_divide(col("total_votes") - prev_quarter_votes, prev_quarter_votes).alias(
            "growth"
        ),
    )


def compute_score_history(monthly_totals: DataFrame, end_date: Column) -> DataFrame:
    """Compute each category's cumulative counters and score at the end of every month up to ``end_date``."""
    month_index = col("year") * 12 + col("month") - 1
    filled = _fill_gaps(
        monthly_totals,
        ["category_id"],
        month_index,
        year(end_date) * 12 + month(end_date) - 1,
    )
    cumulative_window = Window.partitionBy("category_id").orderBy("step")
    month_start = make_date(
        floor(col("step") / 12).cast("int"), pmod("step", lit(12)) + 1, lit(1)
    )
    running_totals = filled.select(
        "category_id",
        month_start.alias("month_start"),
        col("total_votes").alias("month_votes"),
        *(
            F.sum(counter).over(cumulative_window).alias(counter)
            for counter in COUNTERS
        ),
    )
    return running_totals.withColumn("score", bucket_score())


def find_peak_time_slots(hourly_root_totals: DataFrame) -> DataFrame:
    """Find the peak hour and day period per year, for each root category and overall (null ``root_id``)."""
    slots = create_map(
        lit("hour"),
        col("hour").cast("string"),
        lit("day_period"),
        day_period(col("hour")),
    )
    unpivoted = hourly_root_totals.select(
        "year", "root_id", "total_votes", explode(slots).alias("dimension", "slot")
    )
    overall_key = ["year", "dimension", "slot"]
    slot_totals = unpivoted.groupingSets(
        [[*overall_key, "root_id"], overall_key], "year", "root_id", "dimension", "slot"
    ).agg(F.sum("total_votes").alias("total_votes"))
    window = Window.partitionBy("year", "root_id", "dimension")
    slot_stats = slot_totals.withColumns(
        {
            "share": col("total_votes") / F.sum("total_votes").over(window),
            "most": F.max("total_votes").over(window),
        }
    )
    return slot_stats.filter(col("total_votes") == col("most")).drop("most")


def build_weekday_hour_grid(hourly_root_totals: DataFrame) -> DataFrame:
    """Build the full 168-cell weekday-by-hour grid per root category and year from the month+day+hour grain."""
    hour_of_week = weekday("vote_date") * 24 + col("hour")
    cells = (
        add_vote_date(hourly_root_totals)
        .groupBy("root_id", "year", hour_of_week.alias("cell"))
        .agg(*counter_aggs())
    )
    grid = _fill_gaps(
        cells, ["root_id", "year"], col("cell"), first=lit(0), last=lit(7 * 24 - 1)
    )
    return grid.select(
        "root_id",
        "year",
        (floor(col("step") / 24) + 1).cast("int").alias("day_of_week"),
        pmod("step", lit(24)).alias("hour"),
        *COUNTERS,
        bucket_score().alias("score"),
    )


def detect_spikes(
    daily_buckets: DataFrame, min_votes: int, factor: int, lookback_days: int
) -> DataFrame:
    """Find dates when a category had at least ``min_votes`` and over ``factor`` times its trailing ``lookback_days`` mean."""
    daily_totals = add_vote_date(daily_buckets).select(
        "category_id", "vote_date", *COUNTERS
    )
    lookback_window = (
        Window.partitionBy("category_id")
        .orderBy(unix_date("vote_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily_totals.withColumn(
        "prior_votes", coalesce(F.sum("total_votes").over(lookback_window), lit(0))
    )
    scaled_votes = col("total_votes") * lookback_days
    spikes = with_baseline.filter(
        (col("total_votes") >= min_votes) & (scaled_votes > col("prior_votes") * factor)
    )
    return spikes.withColumn("ratio", try_divide(scaled_votes, col("prior_votes")))


def compute_category_coverage(
    tallies: DataFrame, images: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Split monthly vote totals into votes under a root category, votes on uncategorised images and the remainder."""
    image_categories = select_with_id_as(images, "image_id", "category_id").withColumn(
        "is_uncategorised", isnull("category_id")
    )
    votes = join_dimension(
        tallies, image_categories, "image_id", spread_by="voted_at", how="left"
    )
    month_key = (year("voted_at").alias("year"), month("voted_at").alias("month"))
    category_totals = hierarchy.attach_root(
        aggregate_tallies(votes, *month_key, "category_id", "is_uncategorised"),
        how="left",
    )

    def sum_votes_where(condition: Column) -> Column:
        return F.sum(when(condition, col("total_votes")).otherwise(0))

    monthly_totals = category_totals.groupBy("year", "month").agg(
        F.sum("total_votes").alias("total_votes"),
        sum_votes_where(col("root_id").isNotNull()).alias("rooted_votes"),
        sum_votes_where(col("is_uncategorised")).alias("uncategorised_votes"),
    )
    return monthly_totals.withColumn(
        "rootless_votes", expr("total_votes - rooted_votes - uncategorised_votes")
    )
