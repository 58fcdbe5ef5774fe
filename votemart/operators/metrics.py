"""All-time metrics per image and per category subtree."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from votemart.functions.calendar import timestamp_ntz_literal
from votemart.functions.scoring import COUNTERS, MEASURES, overall_score
from votemart.operators.frames import select_with_id_as, labelled
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.skew import join_dimension
from votemart.operators.tallies import (
    VERSION_COLUMNS,
    merge_deltas,
    aggregate_tallies,
    is_nonzero,
)


def get_image_categories(images: DataFrame) -> DataFrame:
    """Return the ``image_id`` and ``category_id`` of images that have a category."""
    return select_with_id_as(images, "image_id", "category_id").filter(
        col("category_id").isNotNull()
    )


def add_category_id(
    votes: DataFrame, images: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the image's category to individual votes or changes, dropping rows for uncategorised or unknown images.

    ``like`` is a DataFrame with the same ``image_id`` skew as ``votes`` that is cheaper to scan.
    """
    return join_dimension(
        votes,
        get_image_categories(images),
        "image_id",
        spread_by="voted_at",
        distributed_like=like,
    )


def roll_up(
    tallies: DataFrame, hierarchy: Hierarchy, **group_exprs: Column
) -> DataFrame:
    """Aggregate tallies that have a ``category_id`` by category subtree and ``group_exprs``.

    Tallies are pre-aggregated per category before the fan-out to ancestors, so the fan-out doesn't grow with vote volume.
    """
    direct_totals = aggregate_tallies(
        tallies,
        "category_id",
        *(expr.alias(name) for name, expr in group_exprs.items()),
    )
    return aggregate_tallies(
        hierarchy.fan_out(direct_totals), "category_id", *group_exprs
    )


def compute_category_totals(
    image_totals: DataFrame, images: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Roll up one total or delta per image into totals per category subtree."""
    return roll_up(
        image_totals.join(get_image_categories(images), "image_id"), hierarchy
    )


def scored(totals: DataFrame, key_col: str) -> DataFrame:
    """Select the key and counters, and compute their score."""
    return totals.select(key_col, *COUNTERS, overall_score().alias("score"))


def _to_metrics_rows(totals: DataFrame, key_col: str) -> DataFrame:
    return totals.select(
        key_col, *COUNTERS, overall_score().alias("score"), *VERSION_COLUMNS
    )


def build_metrics_table(totals: DataFrame, key_col: str, as_of: datetime) -> DataFrame:
    """Build a metrics table from scratch, with ``updated_at`` set to ``as_of``."""
    version_cols = {
        "updated_at": timestamp_ntz_literal(as_of),
        "last_seq": lit(None).cast("bigint"),
    }
    return _to_metrics_rows(totals.withColumns(version_cols), key_col)


def apply_deltas(stored: DataFrame, deltas: DataFrame, key_col: str) -> DataFrame:
    """Merge versioned deltas into a metrics table. Rows left with no votes are kept, with score 0."""
    return _to_metrics_rows(merge_deltas(stored, deltas, [key_col]), key_col)


def union_metric_levels(
    image_metrics: DataFrame, category_metrics: DataFrame
) -> DataFrame:
    """Union the image and category metrics, keyed by ``level`` and ``id``."""
    image_rows = image_metrics.withColumnRenamed("image_id", "id")
    return labelled(
        "level",
        {
            "image": image_rows,
            "category": category_metrics.withColumnRenamed("category_id", "id"),
        },
    )


def diff_metrics(stored: DataFrame, rebuilt: DataFrame, *key_cols: str) -> DataFrame:
    """Return the symmetric difference of the two tables, labelled by ``side``, using a single shuffle.

    Update times are ignored, as are all-zero rows, which incremental runs keep and a rebuild omits.
    """
    sides = {"stored": stored, "rebuilt": rebuilt}
    combined = labelled(
        "side",
        {
            side: df.filter(is_nonzero()).select(*key_cols, *MEASURES)
            for side, df in sides.items()
        },
    )
    grouped = combined.groupBy(*key_cols, *MEASURES).agg(
        F.sum(when(col("side") == "stored", 1).otherwise(-1)).alias("lean")
    )
    side = when(col("lean") > 0, "stored").otherwise("rebuilt")
    return grouped.filter(col("lean") != 0).select(
        side.alias("side"), *key_cols, *MEASURES
    )


def look_up_metrics(metrics: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Look up measures for each distinct non-null id in single-column ``requested_ids``; ``found`` is false without votes."""
    ids = requested_ids.dropna().distinct()
    found = metrics.filter(col("total_votes") > 0).join(ids, ids.columns, "left_semi")
    joined = ids.join(found, ids.columns, "left")
    return joined.select(
        *ids.columns, col("total_votes").isNotNull().alias("found"), *MEASURES
    )


def summarize_table(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the row count and counter totals (0 for an empty table), plus any ``extra_aggs``."""
    totals = (coalesce(F.sum(counter), lit(0)).alias(counter) for counter in COUNTERS)
    return df.agg(count("*").alias("row_count"), *totals, *extra_aggs)
