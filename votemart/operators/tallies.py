"""Operations on tallies: rows that hold signed values for the three vote counters.

Stored votes, deletes, corrections and stored totals are all represented as tallies. Because tallies are additive, full
builds, incremental runs and streams share the same aggregations, and partial aggregation reduces a hot key to one row
per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by

from votemart.functions.deltas import counter_deltas, op_sign
from votemart.functions.scoring import COUNTERS

# Timestamp and change feed sequence number of the latest change applied to a total.
VERSION_COLUMNS = ("updated_at", "last_seq")

_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


def votes_to_tallies(votes: DataFrame) -> DataFrame:
    """Add counter delta columns to each vote."""
    return votes.withColumns(counter_deltas(col("value"), lit(1)))


def changes_to_tallies(changes: DataFrame) -> DataFrame:
    """Add signed counter delta columns to each change: positive for inserts, negative for deletes."""
    return changes.withColumns(counter_deltas(col("value"), op_sign(col("op"))))


def get_tallies_after_changes(votes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return tallies that sum to the live votes after applying ``changes``, which must already be deduplicated."""
    columns = ("image_id", "user_id", "voted_at", *COUNTERS)
    return (
        votes_to_tallies(votes)
        .select(*columns)
        .unionByName(changes_to_tallies(changes).select(*columns))
    )


def negate_tallies(tallies: DataFrame) -> DataFrame:
    """Negate every counter, producing rows that cancel out ``tallies``."""
    return tallies.withColumns({counter: -col(counter) for counter in COUNTERS})


def is_nonzero() -> Column:
    """Return a predicate that is true when any counter is nonzero."""
    return greatest(*(F.abs(counter) for counter in COUNTERS)) > 0


def add_version_columns(
    tallies: DataFrame, timestamp_column: str, order: str = "seq"
) -> DataFrame:
    """Add version columns so aggregations keep the ``timestamp_column`` of the last row by ``order`` as ``updated_at``."""
    return tallies.withColumns(
        {"updated_at": col(timestamp_column), "last_seq": col(order)}
    )


def get_aggregate_columns(tallies: DataFrame) -> list[str]:
    """Return the columns to aggregate: the counters, plus the version columns if present."""
    return (
        [*COUNTERS, *VERSION_COLUMNS]
        if "last_seq" in tallies.columns
        else list(COUNTERS)
    )


def counter_aggs() -> list[Column]:
    """Return aggregate expressions that sum the counters."""
    return [F.sum(counter).alias(counter) for counter in COUNTERS]


def tally_aggs(tallies: DataFrame) -> list[Column]:
    """Return aggregate expressions that sum the counters and keep the latest version, if present."""
    if "last_seq" not in tallies.columns:
        return counter_aggs()
    updated_at = coalesce(max_by("updated_at", "last_seq"), F.max("updated_at"))
    return [
        *counter_aggs(),
        updated_at.alias("updated_at"),
        F.max("last_seq").alias("last_seq"),
    ]


def aggregate_tallies(tallies: DataFrame, *key: str | Column) -> DataFrame:
    """Aggregate ``tallies`` to one row per key."""
    return tallies.groupBy(*key).agg(*tally_aggs(tallies))


def merge_deltas(
    stored: DataFrame,
    deltas: DataFrame,
    key: Sequence[str],
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add versioned ``deltas`` to stored totals. New keys start at zero, zeroed rows are kept, and null keys match.

    The version with the highest ``last_seq`` is kept, so batches may arrive out of order. A stored row with a null
    ``last_seq`` is unchanged since it was built; a delta with a null ``last_seq`` did not come from a change feed and
    is treated as the latest. If given, ``repartition`` on a subset of the key replaces the aggregation's own shuffle.
    """

    def add_default_rank(df: DataFrame, default_rank: int) -> DataFrame:
        return df.select(
            lit(default_rank).alias("_default_rank"), *key, *COUNTERS, *VERSION_COLUMNS
        )

    combined = add_default_rank(stored, _BEFORE_ALL).unionByName(
        add_default_rank(deltas, _AFTER_ALL)
    )
    rank = coalesce("last_seq", "_default_rank")
    version_aggs = (
        max_by("updated_at", rank).alias("updated_at"),
        F.max("last_seq").alias("last_seq"),
    )
    return (
        (repartition(combined) if repartition else combined)
        .groupBy(*key)
        .agg(*counter_aggs(), *version_aggs)
    )
