"""The periodic fact table: subtree totals per category and time bucket, at every grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    hour,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from votemart.functions.calendar import (
    bucket_date,
    date_and_hour_dimensions,
    time_dimensions,
)
from votemart.functions.deltas import COUNTER_TO_DELTA
from votemart.functions.grains import (
    BUCKET_KEY,
    DIMENSIONS,
    unpack_bucket_id,
    bucket_id,
    bucket_ids_for_hour,
    grain_dimensions,
    grain_no,
    infer_bucket_grain,
    is_out_of_domain,
)
from votemart.functions.scoring import COUNTERS, MEASURES, bucket_score
from votemart.operators.constraints import flag_parent_exists
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.metrics import roll_up
from votemart.operators.skew import (
    repartition_by_row_count,
    fits_broadcast,
    join_dimension,
)
from votemart.operators.tallies import (
    VERSION_COLUMNS,
    merge_deltas,
    aggregate_tallies,
    get_aggregate_columns,
    add_version_columns,
)

ROW_KEY = ("category_id", "year", "bucket_id")

# Grain label for corrections whose dimensions match none of the 19 standard grains.
OTHER_GRAIN = "other"


def aggregate_all_grains(
    tallies: DataFrame, hierarchy: Hierarchy, row_count: int = 0
) -> DataFrame:
    """Aggregate tallies that have a ``category_id`` by ``ROW_KEY``, at every grain of ``voted_at``.

    Every bucket is a union of clock hours, so tallies are pre-aggregated per category and hour before the fan-out to
    ancestors and grains. After that step, the work is bounded by the number of hours rather than by vote volume.
    The output is clustered by year, with partitions sized by the approximate ``row_count`` of tallies, if given.
    """
    direct_hourly = (
        aggregate_tallies(
            tallies,
            "category_id",
            to_date("voted_at").alias("date"),
            hour("voted_at").alias("hour"),
        )
        .withColumns(date_and_hour_dimensions(col("date"), col("hour")))
        .select(
            "category_id",
            "year",
            bucket_id(DIMENSIONS).alias("clock_hour"),
            *get_aggregate_columns(tallies),
        )
    )
    if fits_broadcast(hierarchy.closure, hierarchy.size):
        # Co-locate all categories for an hour so that the fan-out to ancestors is aggregated locally.
        direct_hourly = repartition_by_row_count(
            direct_hourly, row_count, "year", "clock_hour"
        )
    subtree_hourly = aggregate_tallies(
        hierarchy.fan_out(direct_hourly), "category_id", "year", "clock_hour"
    )
    # A category has at most 8,784 hours per year and no bucket spans years, so the 19x fan-out is never shuffled.
    partitioned = repartition_by_row_count(
        subtree_hourly, row_count, "year", "category_id", in_ranges=True
    )
    return aggregate_tallies(
        partitioned.withColumn("bucket_id", explode(bucket_ids_for_hour("clock_hour"))),
        *ROW_KEY,
    )


def aggregate_grain(tallies: DataFrame, hierarchy: Hierarchy, grain: str) -> DataFrame:
    """Compute the measures for one grain from tallies that have a ``category_id``."""
    dimensions = time_dimensions(col("voted_at"))
    totals = roll_up(
        tallies,
        hierarchy,
        **{name: dimensions[name] for name in ("year", *grain_dimensions(grain))},
    )
    return totals.withColumn("score", bucket_score())


def _to_periodic_rows(totals: DataFrame) -> DataFrame:
    fields = unpack_bucket_id()
    unpacked = totals.withColumns(
        {**fields, "grain": coalesce(fields["grain"], lit(OTHER_GRAIN))}
    )
    return unpacked.select(
        "grain",
        *BUCKET_KEY,
        *COUNTERS,
        bucket_score().alias("score"),
        *VERSION_COLUMNS,
        "bucket_id",
    )


def _cluster_for_write(df: DataFrame, row_count: int) -> DataFrame:
    """Cluster about ``row_count`` rows by year and grain before unpacking dimensions, to keep shuffled rows narrow."""
    return repartition_by_row_count(
        df, row_count, "year", "grain_no", "category_id", in_ranges=True
    )


def drop_internal_columns(periodic: DataFrame) -> DataFrame:
    """Drop the columns that are only used to maintain the periodic table."""
    return periodic.drop("last_seq", "bucket_id")


def build_periodic_table(totals: DataFrame) -> DataFrame:
    """Build the periodic table from scratch, keeping only the buckets that have votes."""
    non_empty = totals.filter(col("total_votes") > 0)
    return _to_periodic_rows(non_empty.withColumn("last_seq", lit(None).cast("bigint")))


def build_from_buckets(buckets: DataFrame, row_count: int = 0) -> DataFrame:
    """Build the periodic table from buckets that already have measures, version columns and in-range dimensions.

    The output is clustered by year and grain, with partitions sized by the approximate ``row_count``, if given.
    """
    packed = buckets.withColumn("grain", infer_bucket_grain()).withColumn(
        "bucket_id", bucket_id()
    )
    projected = packed.select(
        *ROW_KEY, grain_no().alias("grain_no"), *MEASURES, *VERSION_COLUMNS
    )
    unpacked = _cluster_for_write(projected, row_count).withColumns(unpack_bucket_id())
    return unpacked.fillna(OTHER_GRAIN, ["grain"]).select(
        "grain", *BUCKET_KEY, *MEASURES, *VERSION_COLUMNS, "bucket_id"
    )


def apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge versioned deltas into the periodic table. Buckets left with no votes are kept, with a null score."""
    return _to_periodic_rows(merge_deltas(stored, deltas, ROW_KEY))


def apply_aggregated_deltas(
    stored: DataFrame, deltas: DataFrame, row_count: int
) -> DataFrame:
    """Like ``apply_deltas``, for one delta per bucket and about ``row_count`` stored rows, clustered by year and grain.

    A single shuffle both co-locates each bucket with its delta and clusters the rows for writing.
    """
    stored, deltas = (df.withColumn("grain_no", grain_no()) for df in (stored, deltas))
    return _to_periodic_rows(
        merge_deltas(
            stored,
            deltas,
            ("grain_no", *ROW_KEY),
            lambda df: _cluster_for_write(df, row_count),
        )
    )


def select_grain(periodic: DataFrame, grain: str, year: int | None = None) -> DataFrame:
    """Filter the periodic table to one grain, and optionally one year, dropping dimensions the grain doesn't use.

    If there is no ``grain`` column, as in the operational database, the grain is inferred from the non-null dimensions.
    """
    grain_expr = col("grain") if "grain" in periodic.columns else infer_bucket_grain()
    filtered = periodic.filter(grain_expr == grain)
    if year is not None:
        filtered = filtered.filter(col("year") == year)
    return filtered.select("category_id", "year", *grain_dimensions(grain), *MEASURES)


def cast_dimensions(corrections: DataFrame) -> DataFrame:
    """Cast the dimensions of incoming corrections to match the periodic table's schema."""
    return corrections.withColumns(
        {name: col(name).cast("int") for name in DIMENSIONS if name != "day_period"}
    )


def validate_corrections(corrections: DataFrame, categories: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each correction (null if valid)."""
    reason = coalesce(
        when(col("year").isNull(), "missing_year"),
        when(col("category_id").isNull(), "missing_category"),
        when(~col("known"), "unknown_category"),
        *(when(is_out_of_domain(name), f"invalid_{name}") for name in DIMENSIONS),
    )
    flagged = flag_parent_exists(
        corrections, "category_id", categories, "known", spread_by="seq"
    )
    return flagged.select(*corrections.columns, reason.alias("reason"))


def corrections_to_deltas(corrections: DataFrame) -> DataFrame:
    """Convert valid corrections to versioned periodic deltas. Each applies to one bucket and is not rolled up."""
    counters = {counter: col(delta) for counter, delta in COUNTER_TO_DELTA.items()}
    deltas = corrections.withColumns({**counters, "grain": infer_bucket_grain()})
    return add_version_columns(deltas.withColumn("bucket_id", bucket_id()), "event_at")


def find_invalid_dates(buckets: DataFrame) -> DataFrame:
    """Return the rows whose month and day are each in range but don't form a valid date in their year."""
    return buckets.filter(
        col("month").isNotNull() & col("day").isNotNull() & bucket_date().isNull()
    )


def match_buckets(periodic: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return whether each correction's bucket exists, along with its stored counters. Dimension matching is null-safe.

    The stored table is prefiltered to the requested buckets, so a small batch scans it but doesn't shuffle it.
    """
    bucket = struct(*BUCKET_KEY).alias("bucket")
    lookup_keys = cast_dimensions(corrections).select("seq", bucket)
    stored_buckets = periodic.select(bucket, *COUNTERS).join(
        lookup_keys.select("bucket").distinct(), "bucket", "left_semi"
    )
    joined = join_dimension(
        lookup_keys, stored_buckets, "bucket", spread_by="seq", how="left"
    )
    return joined.select(
        "seq", col("total_votes").isNotNull().alias("matched"), *COUNTERS
    )


def find_domain_violations(corrections: DataFrame) -> DataFrame:
    """Return one row per correction and out-of-range dimension. ``strict_only`` marks values the mart still accepts."""
    violations = [
        when(
            is_out_of_domain(name, strict=True),
            struct(
                lit(name).alias("dimension"),
                col(name).cast("string").alias("bad_value"),
                (~is_out_of_domain(name)).alias("strict_only"),
            ),
        )
        for name in DIMENSIONS
    ]
    return corrections.select("seq", inline(array_compact(array(*violations))))


def find_duplicate_buckets(corrections: DataFrame) -> DataFrame:
    """Return the buckets, at any standard grain, that appear in more than one incoming row."""
    buckets = (
        cast_dimensions(corrections.dropna(subset=["category_id", "year"]))
        .groupBy(*BUCKET_KEY)
        .agg(
            count("*").alias("row_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .select(
            *BUCKET_KEY,
            infer_bucket_grain().alias("grain"),
            "row_count",
            "first_seq",
            "last_seq",
        )
    )
    return buckets.filter((col("row_count") > 1) & col("grain").isNotNull())
