"""Net approval score: 100 * (positive - negative) / total, rounded half away from zero to two decimal places.

Doubles round ties such as -60.625 incorrectly and decimal division is slow, so scores are computed in integer
hundredths.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

COUNTERS = ("total_votes", "positive_votes", "negative_votes")
MEASURES = (*COUNTERS, "score")

SCORE_TYPE = "decimal(5,2)"

# Inconsistent counters can produce scores outside the range -100 to 100.
WIDE_SCORE_TYPE = "decimal(20,2)"


def _divide_hundredths(hundredths: Column, divisor: Column, data_type: str) -> Column:
    """Compute ``hundredths / divisor / 100`` with exact rounding, or null on a zero divisor or type overflow."""
    rounding_offset = when(hundredths < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    quotient = when(
        divisor != 0,
        call_function("div", hundredths * 2 + rounding_offset, divisor * 2),
    )
    return (quotient * lit(Decimal("0.01"))).try_cast(data_type)


def compute_score(
    net_votes: Column, total_votes: Column, data_type: str = SCORE_TYPE
) -> Column:
    """Compute the score from the net (positive minus negative) and total votes, or null if there are no votes."""
    return _divide_hundredths(
        net_votes.cast("bigint") * 10_000, total_votes.cast("bigint"), data_type
    )


def bucket_score(data_type: str = SCORE_TYPE) -> Column:
    """Compute a time bucket's score from its counters. Empty buckets return null so that charts show a gap."""
    return compute_score(
        col("positive_votes") - col("negative_votes"), col("total_votes"), data_type
    )


def overall_score(data_type: str = SCORE_TYPE) -> Column:
    """Compute the score from all-time counters. Defaults to 0 without votes so that every row can be ranked."""
    return when(col("total_votes") > 0, bucket_score(data_type)).otherwise(
        lit(0).cast(data_type)
    )


def to_hundredths(score: Column) -> Column:
    """Convert a score to integer hundredths so that sums are exact."""
    return (score * 100).cast("bigint")


def mean_score(total_hundredths: Column, count: Column) -> Column:
    """Compute the mean of ``count`` scores that sum to ``total_hundredths``, or 0 if there are none."""
    return coalesce(
        _divide_hundredths(total_hundredths, count, SCORE_TYPE), lit(0).cast(SCORE_TYPE)
    )
