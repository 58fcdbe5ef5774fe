"""Jobs that import external metric tables and apply external corrections to their counters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from votemart.defaults import RUN_TIME, SNAPSHOT_TIME
from votemart.functions.calendar import timestamp_ntz_literal
from votemart.functions.deltas import COUNTER_TO_DELTA
from votemart.functions.grains import DIMENSIONS, unpack_bucket_id, is_out_of_domain
from votemart.functions.scoring import COUNTERS, MEASURES, bucket_score
from votemart.operators import constraints, metrics, periodic
from votemart.operators.tallies import aggregate_tallies, is_nonzero, votes_to_tallies
from votemart.plans import layers
from votemart.plans.layers import APPLIED_IMAGE_CORRECTIONS, CATEGORY_METRICS, PERIODIC
from votemart.schemas import IMAGE_CORRECTIONS, METRIC_TABLES
from votemart.session import submit_in_background, materialize
from votemart.sources import files
from votemart.sources.mart import Mart, Release, Tables

IMPORT_DRIFT = "imported_metrics_drift"

_METRIC_KEY_COLUMNS = ("level", "id", "year", "bucket_id")


def load_layer(
    release: Release, layer: str, path: str, file_format: str, run_time: datetime
) -> None:
    """Overwrite a layer from exported files. Malformed and invalid rows are quarantined with a reason."""
    table = METRIC_TABLES[layer]
    loaded = files.load_files(release.spark, path, file_format, table, run_time)
    range_checks = {
        f"invalid_{name}": is_out_of_domain(name)
        for name in DIMENSIONS
        if name in table.columns
    }
    validated = constraints.add_rejection_reason(
        loaded.rows, table, release.before.read, range_checks
    )
    valid = validated.filter(col("reason").isNull()).select(
        *table.columns, lit(None).cast("bigint").alias("last_seq")
    )
    release.write(f"unreadable_{layer}", loaded.unreadable)
    release.write(f"rejected_{layer}", validated.filter(col("reason").isNotNull()))
    layers.write_layer(
        release,
        layer,
        (
            periodic.build_from_buckets(valid, loaded.count)
            if layer == PERIODIC
            else valid
        ),
    )


def _union_metric_levels(
    image_metrics: DataFrame, category_metrics: DataFrame, periodic_metrics: DataFrame
) -> DataFrame:
    all_time_rows = metrics.union_metric_levels(image_metrics, category_metrics)
    periodic_rows = periodic_metrics.withColumnsRenamed(
        {"category_id": "id"}
    ).withColumn("level", lit("periodic"))
    return periodic_rows.select(
        *all_time_rows.columns, "year", "bucket_id"
    ).unionByName(all_time_rows, allowMissingColumns=True)


def _recompute_metrics(tables: Tables) -> DataFrame:
    tallies = votes_to_tallies(layers.get_live_votes(tables))
    images = tables.read("images")
    hierarchy = layers.get_hierarchy(tables)
    image_totals = materialize(aggregate_tallies(tallies, "image_id"))
    return _union_metric_levels(
        metrics.scored(image_totals, "image_id"),
        metrics.scored(
            metrics.compute_category_totals(image_totals, images, hierarchy),
            "category_id",
        ),
        periodic.aggregate_all_grains(
            metrics.add_category_id(tallies, images), hierarchy
        ).withColumn("score", bucket_score()),
    )


def import_metric_tables(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    exports: str,
    file_format: str = "json",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Import existing image, category and periodic metrics as the mart's layers, and reconcile them with the votes.

    ``exports`` contains one directory per layer, named after it. Missing measures default to 0 and a missing
    ``updated_at`` to ``run_time``; all other values are unchanged. Malformed rows are written to
    ``unreadable_<layer>``, invalid rows to ``rejected_<layer>``, and differences from a full rebuild to
    ``imported_metrics_drift``. Returns the imported image, category and monthly rows, with a flag indicating whether
    their counters match the votes.
    """
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        hierarchy_future = submit_in_background(
            spark, lambda: layers.refresh_hierarchy(release)
        )
        for layer in layers.LAYERS:
            load_layer(
                release, layer, f"{exports.rstrip('/')}/{layer}", file_format, run_time
            )
        hierarchy_future.result()
        imported = _union_metric_levels(*map(release.read, layers.LAYERS))
        release.write(
            IMPORT_DRIFT,
            metrics.diff_metrics(
                imported, _recompute_metrics(release), *_METRIC_KEY_COLUMNS
            ).withColumns(unpack_bucket_id()),
        )

    def select_summary_rows(df: DataFrame) -> DataFrame:
        df = df.withColumns(unpack_bucket_id()).filter(
            "level != 'periodic' OR grain = 'month'"
        )
        return df.withColumns(
            {"row": struct(*_METRIC_KEY_COLUMNS), "level": coalesce("grain", "level")}
        )

    sign = when(col("side") == "stored", 1).otherwise(-1)
    signed_drift = select_summary_rows(mart.read(IMPORT_DRIFT)).withColumns(
        {counter: sign * col(counter) for counter in COUNTERS}
    )
    mismatched_keys = (
        aggregate_tallies(signed_drift, "row")
        .filter(is_nonzero())
        .select("row", lit(True).alias("differs"))
    )
    matches_votes = col("differs").isNull() & ~exists(array(*COUNTERS), isnull)
    comparison = select_summary_rows(imported).join(mismatched_keys, "row", "left")
    return comparison.select(
        "level",
        "id",
        "year",
        "month",
        *MEASURES,
        "updated_at",
        matches_votes.alias("matches_votes"),
    )


def apply_image_corrections(
    mart: Mart, corrections: DataFrame, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply signed per-image deltas to each image's category and its ancestors, and return the category metrics.

    ``corrections`` has the columns seq, image_id, d_tot, d_pos and d_neg. Each ``seq`` is applied once across batches.
    Counters are updated independently and never clamped, and null deltas count as 0. No other layer is modified.
    """
    layers.ensure_layers(mart, [CATEGORY_METRICS], SNAPSHOT_TIME)
    typed_corrections = corrections.select(
        *(
            col(name).cast(data_type)
            for name, data_type in IMAGE_CORRECTIONS.types.items()
        )
    )
    unprocessed = layers.get_unprocessed_rows(
        mart, typed_corrections.distinct(), APPLIED_IMAGE_CORRECTIONS
    )
    if unprocessed is not None:
        tallies = unprocessed.withColumns(
            {counter: zeroifnull(delta) for counter, delta in COUNTER_TO_DELTA.items()}
        )
        images = layers.get_batch_images(mart, unprocessed)
        hierarchy = layers.get_hierarchy(mart)
        deltas = metrics.compute_category_totals(
            aggregate_tallies(tallies, "image_id"), images, hierarchy
        )
        audit_columns = {
            "updated_at": timestamp_ntz_literal(run_time),
            "last_seq": lit(None).cast("bigint"),
        }
        with mart.release() as release:
            release.append(APPLIED_IMAGE_CORRECTIONS, unprocessed)
            layers.upsert_layer_deltas(
                release, CATEGORY_METRICS, deltas.withColumns(audit_columns)
            )
    return mart.read(CATEGORY_METRICS).drop("last_seq")


def correct_category_metrics(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    corrections: str,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Idempotently apply the per-image deltas in the Parquet directory ``corrections`` to the stored category metrics.

    The input columns are seq, image_id, d_tot, d_pos and d_neg. Rebuilding the category metrics discards the
    corrections, after which they can be reapplied. Returns the stored rows.
    """
    return apply_image_corrections(
        Mart(spark, input_dir, mart_dir), spark.read.parquet(corrections), run_time
    )
