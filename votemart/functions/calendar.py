"""Calendar dimensions derived from wall-clock timestamps.

Timestamps are ``timestamp_ntz`` and never converted to an instant, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    dayofmonth,
    lit,
    quarter,
    trunc,
    try_make_timestamp_ntz,
    weekday,
    weekofyear,
    when,
    year,
)

DAY_PERIODS = ("morning", "afternoon", "night")

# Inclusive hour ranges of the two daytime periods; all other hours are night.
MORNING_HOURS = (6, 11)
AFTERNOON_HOURS = (12, 19)

# Inclusive week-of-month range accepted by the operational database. The mart also allows week 6.
STRICT_WEEKS = (1, 5)

# Sentinel that marks an omitted timestamp in a text feed.
DEFAULT_KEYWORD = "DEFAULT"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal, dropping any time zone."""
    return lit(dt.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp`` literal, treating a naive datetime as UTC."""
    return lit(dt.isoformat(" ") + ("" if dt.tzinfo else "Z")).cast("timestamp")


def parse_timestamp(text: Column, now: datetime) -> Column:
    """Parse a strict ``YYYY-MM-DD HH:MM:SS`` timestamp. Return ``now`` for ``DEFAULT`` and null for invalid input."""
    return when(text == DEFAULT_KEYWORD, timestamp_ntz_literal(now)).when(
        text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds.

    Avoids ``timestamp_diff``, which skips daylight saving gaps in the session time zone.
    """
    return call_function(
        "div",
        timestamp - timestamp_ntz_literal(datetime(1970, 1, 1)),
        lit(timedelta(microseconds=1)),
    )


def bucket_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns, or null if the date is invalid."""
    midnight = (lit(0), lit(0), lit(0))
    return try_make_timestamp_ntz("year", "month", "day", *midnight).cast("date")


def month_start(timestamp: Column) -> Column:
    """Return the first date of the month."""
    return trunc(timestamp.cast("date"), "month")


def day_period(hour: Column) -> Column:
    """Classify an hour as morning, afternoon or night."""
    morning, afternoon, night = DAY_PERIODS
    periods = when(hour.between(*MORNING_HOURS), morning).when(
        hour.between(*AFTERNOON_HOURS), afternoon
    )
    return periods.when(hour.isNotNull(), night)


def week_of_month(date: Column) -> Column:
    """Return the week of the month (1-6). Week 1 starts on the first, and each later Monday starts a new week."""
    return ceil((dayofmonth(date) + weekday(month_start(date))) / 7).cast("int")


def raw_week_of_month(date: Column) -> Column:
    """Return the week of the month as the operational database computes it.

    It subtracts ISO week numbers, so the result can be negative at a year boundary.
    """
    return weekofyear(date) - weekofyear(month_start(date)) + 1


def date_and_hour_dimensions(date: Column, hour: Column) -> dict[str, Column]:
    """Derive the year and the ten finer dimensions. The ISO week is paired with the calendar year, not the ISO year."""
    month = F.month(date)
    return {
        "year": year(date),
        "semester": ceil(month / 6).cast("int"),
        "quarter": quarter(date),
        "trimester": ceil(month / 4).cast("int"),
        "month": month,
        "week_of_year": weekofyear(date),
        "week_of_month": week_of_month(date),
        "day": dayofmonth(date),
        "day_of_week": weekday(date) + 1,
        "day_period": day_period(hour),
        "hour": hour,
    }


def time_dimensions(timestamp: Column) -> dict[str, Column]:
    """Derive all eleven calendar dimensions from a wall-clock timestamp."""
    return date_and_hour_dimensions(timestamp.cast("date"), F.hour(timestamp))
