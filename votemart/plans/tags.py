"""Jobs that aggregate votes by tag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from votemart.defaults import RUN_TIME, SNAPSHOT_TIME
from votemart.functions.calendar import timestamp_literal
from votemart.operators import rankings, similarity, tags
from votemart.operators.tallies import aggregate_tallies, changes_to_tallies
from votemart.plans import layers
from votemart.plans.changes import filter_acceptable_changes
from votemart.session import materialize
from votemart.sources.mart import Mart, Release, Tables

TAG_STATS = "tag_stats"
TAG_DAILY_METRICS = "tag_daily_metrics"


def _read_tag_tables(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.read("tags"), tables.read("image_tags"), tables.read("images")


def get_tag_totals(tables: Tables) -> DataFrame:
    """Return the current totals and mean score of each tag in use."""
    return tags.compute_tag_totals(
        *_read_tag_tables(tables), layers.get_image_metrics(tables)
    )


def write_tag_stats(release: Release, run_time: datetime) -> None:
    """Recompute the tag statistics from the release's image metrics and overwrite the stored table."""
    last_refreshed = timestamp_literal(run_time).alias("last_refreshed")
    release.write(
        TAG_STATS,
        get_tag_totals(release).select(
            "tag_id", "tag_name", *tags.STAT_COLUMNS, last_refreshed
        ),
    )


def tag_stats(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compute the current image count, vote counts and mean image score of each tag in use, without writing them.

    Images without votes are included in the image count but excluded from the mean.
    """
    return get_tag_totals(Mart(spark, input_dir, mart_dir)).select(
        "tag_id", "tag_name", *tags.STAT_COLUMNS
    )


def tag_stats_refresh(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the stored tag statistics from the stored image metrics. They don't change until the next refresh."""
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, [layers.IMAGE_METRICS], SNAPSHOT_TIME)
    with mart.release() as release:
        write_tag_stats(release, run_time)
    return mart.read(TAG_STATS)


def tag_stats_staleness(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find tags whose stored vote total or mean score differs from its value after applying the full change log.

    Stored values come from the last refresh, or from the mart's current state if it has never been refreshed. An image
    whose votes were all deleted counts with score 0. A tag in use on only one side has nulls on the other.
    """
    mart = Mart(spark, input_dir, mart_dir)
    all_tags, image_tags, images = _read_tag_tables(mart)
    image_metrics = materialize(layers.get_image_metrics(mart))
    totals = materialize(
        tags.compute_tag_totals(all_tags, image_tags, images, image_metrics)
    )
    pending = aggregate_tallies(
        changes_to_tallies(
            filter_acceptable_changes(mart, layers.get_pending_changes(mart))
        ),
        "image_id",
    )
    deltas = tags.compute_tag_deltas(image_tags, images, image_metrics, pending).join(
        totals, "tag_id", "left_semi"
    )
    current_stats = tags.aggregate_tag_stats(
        deltas.unionByName(totals.select(*deltas.columns)), "tag_id"
    )
    return tags.find_stale_tags(
        mart.read(TAG_STATS) if mart.holds(TAG_STATS) else totals, current_stats
    )


def tagged_image_metrics(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return each tag's images with their measures, ranked by score. Images without votes rank last."""
    mart = Mart(spark, input_dir, mart_dir)
    return rankings.rank_images_by_tag(
        *_read_tag_tables(mart), layers.voted_images(mart)
    )


def tag_daily_metrics(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Publish vote totals, pooled score and distinct image and voter counts per tag and date, for trend charts."""
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        daily_metrics = tags.aggregate_tags_by_day(
            mart.read("tags"), mart.read("image_tags"), layers.get_live_votes(mart)
        )
        release.write(TAG_DAILY_METRICS, daily_metrics)
    return mart.read(TAG_DAILY_METRICS)


def tag_category_metrics(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compute the image count, vote counts and mean image score per tag and category subtree."""
    mart = Mart(spark, input_dir, mart_dir)
    return tags.aggregate_tags_by_category(
        *_read_tag_tables(mart),
        layers.get_image_metrics(mart),
        layers.get_hierarchy(mart),
    )


def tag_cooccurrence(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find tag pairs that co-occur on at least two images, with Jaccard index and lift, to recommend related tags."""
    return similarity.find_related_tags(
        Mart(spark, input_dir, mart_dir).read("image_tags")
    )
