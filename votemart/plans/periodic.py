"""Jobs that build, read, backfill and correct the periodic fact table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from votemart.defaults import CLOSED_YEAR, SNAPSHOT_TIME
from votemart.functions.grains import BUCKET_KEY
from votemart.functions.scoring import MEASURES
from votemart.operators import periodic
from votemart.operators.feeds import split_feed
from votemart.operators.tallies import aggregate_tallies, counter_aggs
from votemart.plans import layers
from votemart.plans.changes import filter_acceptable_changes
from votemart.plans.layers import BACKFILLED_CHANGES, CORRECTED_BUCKETS, PERIODIC
from votemart.sources.mart import Mart
from votemart.sources.parquet import Layout

log = logging.getLogger(__name__)

UNDATED_BUCKETS = "undated_buckets"
APPLIED_CORRECTIONS = "applied_corrections"
REJECTED_CORRECTIONS = "rejected_corrections"


def category_metrics_periodic(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Build the periodic table: votes and score per category subtree and time bucket, at all 19 grains.

    The table is partitioned by year and grain. A bucket's ``updated_at`` is the timestamp of its vote with the highest
    id. Returns the stored rows.
    """
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        layers.build_layers(release, [PERIODIC], SNAPSHOT_TIME)
    return periodic.drop_internal_columns(mart.read(PERIODIC))


def periodic_grain_slice(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    grain: str = "month+week_of_month",
    year: int = CLOSED_YEAR,
) -> DataFrame:
    """Read one grain and year from the stored periodic table, pruning all other partitions."""
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, [PERIODIC], SNAPSHOT_TIME)
    return periodic.select_grain(mart.read(PERIODIC), grain, year)


def periodic_backfill_year(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    year: int = CLOSED_YEAR,
    with_pending_changes: bool = True,
) -> DataFrame:
    """Atomically backfill one calendar year of the periodic table, leaving other years' partitions untouched.

    The year is rebuilt from the live votes, its corrections and, if ``with_pending_changes`` is set, the unapplied
    change log entries. Those entries are recorded so that the incremental jobs don't double-count them in this table.
    Empty buckets are dropped. Returns the row count and summed counters of each stored grain and year.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, [PERIODIC], SNAPSHOT_TIME)
    with mart.release() as release:
        if with_pending_changes:
            pending = filter_acceptable_changes(
                mart,
                layers.get_pending_changes(mart).filter(F.year("voted_at") == year),
            )
            if (
                unprocessed := layers.get_unprocessed_rows(
                    mart, pending, BACKFILLED_CHANGES
                )
            ) is not None:
                release.append(BACKFILLED_CHANGES, unprocessed)
        year_metrics = layers.compute_periodic_metrics(
            release, layers.get_hierarchy(mart), year
        )
        release.replace_partitions(PERIODIC, [year], year_metrics, clustered=True)
    return (
        mart.read(PERIODIC)
        .groupBy("grain", "year")
        .agg(count("*").alias("row_count"), *counter_aggs())
    )


def apply_corrections(mart: Mart, batch: DataFrame) -> None:
    """Validate and apply one batch of corrections, skipping rows whose ``seq`` has already been processed."""
    validated = periodic.validate_corrections(batch, mart.read("categories"))
    unprocessed = layers.get_unprocessed_rows(
        mart, validated, APPLIED_CORRECTIONS, REJECTED_CORRECTIONS
    )
    if unprocessed is None:
        return
    valid = unprocessed.filter(col("reason").isNull()).drop("reason")
    deltas = periodic.corrections_to_deltas(valid)
    with mart.release() as release:
        release.append(
            REJECTED_CORRECTIONS, unprocessed.filter(col("reason").isNotNull())
        )
        release.append(APPLIED_CORRECTIONS, valid)
        if release.holds(CORRECTED_BUCKETS):
            release.update(
                CORRECTED_BUCKETS,
                deltas,
                lambda existing: periodic.apply_deltas(existing, deltas),
            )
        else:
            release.write(
                CORRECTED_BUCKETS,
                periodic.apply_deltas(deltas.limit(0), deltas),
                Layout({"year": "year"}),
            )
        if release.holds(PERIODIC):
            layers.upsert_layer_deltas(
                release, PERIODIC, aggregate_tallies(deltas, *periodic.ROW_KEY)
            )
        release.append(UNDATED_BUCKETS, periodic.find_invalid_dates(valid))
    if invalid_date_count := mart.rows_written(UNDATED_BUCKETS):
        log.warning(
            "%d corrections name no real date and are listed in the table %s",
            invalid_date_count,
            UNDATED_BUCKETS,
        )


def periodic_upsert(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Upsert signed correction deltas into individual buckets, at any combination of dimensions.

    Corrections accumulate in ``corrected_buckets``, which is returned, and are also applied to the periodic table if
    it exists. They are not rolled up to ancestor categories. Rows with no year, no known category or an out-of-range
    dimension are written to ``rejected_corrections``. Rows with an invalid date, such as February 31, are applied and
    recorded in ``undated_buckets``; date-based reports exclude them. A score that overflows its column is null.
    """
    mart = Mart(spark, input_dir, mart_dir)
    corrections = mart.read("periodic_deltas")
    for batch in split_feed(corrections, batches):
        apply_corrections(mart, batch)
    if mart.holds(CORRECTED_BUCKETS):
        corrected_buckets = mart.read(CORRECTED_BUCKETS)
    else:
        empty_deltas = periodic.corrections_to_deltas(corrections.limit(0))
        corrected_buckets = periodic.apply_deltas(empty_deltas, empty_deltas)
    return corrected_buckets.select(*BUCKET_KEY, *MEASURES, "updated_at")


def periodic_bucket_match(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Report whether each incoming correction matches a stored bucket, along with that bucket's current counters."""
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, [PERIODIC], SNAPSHOT_TIME)
    return periodic.match_buckets(mart.read(PERIODIC), mart.read("periodic_deltas"))
