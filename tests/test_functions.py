from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, to_date

from tests.building import create_df, collect_sorted_rows
from votemart.functions import calendar, deltas, grains, scoring

COUNTS_SCHEMA = "total_votes bigint, positive_votes bigint, negative_votes bigint"


def exact_score(total, positive, negative):
    return (Decimal(100 * (positive - negative)) / total).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def test_score_is_exact_for_small_and_very_large_vote_counts(spark):
    counts = [
        (total, positive, total - positive)
        for total in range(1, 401)
        for positive in range(total + 1)
    ]
    counts += [(32 * 10**12, 63 * 10**11, 257 * 10**11), (10**13 + 1, 10**13, 1)]
    scored_df = create_df(spark, COUNTS_SCHEMA, counts).withColumn(
        "score", scoring.overall_score()
    )
    assert collect_sorted_rows(scored_df) == sorted(
        (*row, exact_score(*row)) for row in counts
    )


@pytest.mark.parametrize(
    ("counts", "overall", "bucket"),
    [
        ((320, 63, 257), "-60.63", "-60.63"),
        ((64, 33, 31), "3.13", "3.13"),
        ((0, 0, 0), "0.00", None),
        ((-1, -1, 0), "0.00", "100.00"),
        ((-64, 33, 31), "0.00", "-3.13"),
        ((1, 10, 0), None, None),
    ],
)
def test_scores_handle_rounding_ties_and_zero_negative_or_inconsistent_counts(
    spark, counts, overall, bucket
):
    scores = (
        create_df(spark, COUNTS_SCHEMA, [counts])
        .select(scoring.overall_score(), scoring.bucket_score())
        .first()
    )
    assert [score if score is None else str(score) for score in scores] == [
        overall,
        bucket,
    ]


def test_delete_delta_negates_insert_delta(spark):
    changes_df = create_df(
        spark,
        "op string, value smallint",
        [("INSERT", 1), ("INSERT", -1), ("DELETE", 1), ("DELETE", -1)],
    )
    assert collect_sorted_rows(
        changes_df.withColumns(deltas.delta_columns(col("op"), col("value")))
    ) == [
        ("DELETE", -1, 0, -1, -1),
        ("DELETE", 1, -1, 0, -1),
        ("INSERT", -1, 0, 1, 1),
        ("INSERT", 1, 1, 0, 1),
    ]


def reference_time_dimensions(ts):
    monday_count = sum(
        date(ts.year, ts.month, day).isoweekday() == 1 for day in range(2, ts.day + 1)
    )
    day_period = (
        "morning"
        if 6 <= ts.hour < 12
        else "afternoon" if 12 <= ts.hour < 20 else "night"
    )
    year_periods = [(ts.month - 1) // months + 1 for months in (6, 3, 4, 1)]
    return (
        ts.year,
        *year_periods,
        ts.isocalendar().week,
        1 + monday_count,
        ts.day,
        ts.isoweekday(),
        day_period,
        ts.hour,
    )


def test_time_dimensions_match_reference_over_28_year_cycle(spark):
    timestamps = [
        datetime(2000, 1, 1, 0, 59, 59) + timedelta(hours=23 * step)
        for step in range(10_700)
    ]
    dimensions_df = create_df(spark, "time timestamp_ntz", zip(timestamps)).withColumns(
        calendar.time_dimensions(col("time"))
    )
    assert collect_sorted_rows(dimensions_df) == [
        (ts, *reference_time_dimensions(ts)) for ts in timestamps
    ]

    raw_week = calendar.raw_week_of_month(to_date("time"))
    assert dimensions_df.filter(
        raw_week.between(1, 5) & (raw_week != col("week_of_month"))
    ).isEmpty()


@pytest.mark.parametrize(
    ("day", "raw", "week"),
    [
        (date(2025, 3, 31), 6, 6),
        (date(2024, 12, 30), -46, 6),
        (date(2021, 1, 4), -51, 2),
    ],
)
def test_week_of_month_is_correct_when_raw_week_is_out_of_range(spark, day, raw, week):
    weeks_df = spark.range(1).select(
        calendar.raw_week_of_month(lit(day)), calendar.week_of_month(lit(day))
    )
    assert tuple(weeks_df.first()) == (raw, week)


def test_parses_only_valid_timestamps_in_exact_format(spark):
    now = datetime(2030, 1, 2)
    valid = {"DEFAULT": now, "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    invalid = [
        "",
        "default",
        "2025-02-29 00:00:00",
        "2025-10-01T00:00:00",
        "0000-01-01 00:00:00",
        "2025-10-01 00:00:00\n",
    ]
    input_df = create_df(spark, "text string", zip([*valid, *invalid]))
    parsed_df = input_df.select("text", calendar.parse_timestamp(col("text"), now))
    assert dict(parsed_df.collect()) == valid | dict.fromkeys(invalid)


def test_rejects_unknown_grain():
    with pytest.raises(ValueError, match="unknown grain"):
        grains.grain_dimensions("day_of_week+hour")
