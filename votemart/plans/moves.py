"""Jobs that move images and categories, and detect and repair the resulting metric drift."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from votemart.defaults import RUN_TIME, SNAPSHOT_TIME
from votemart.functions.calendar import timestamp_ntz_literal
from votemart.functions.deltas import COUNTER_TO_DELTA
from votemart.functions.grains import BUCKET_KEY
from votemart.functions.scoring import (
    COUNTERS,
    MEASURES,
    WIDE_SCORE_TYPE,
    overall_score,
)
from votemart.operators import catalog, metrics, periodic
from votemart.operators.constraints import raise_on_violations
from votemart.operators.hierarchy import Hierarchy, diff_ancestor_links, find_cycles
from votemart.operators.keysets import KeySet
from votemart.operators.skew import broadcast_if_small, join_dimension
from votemart.operators.tallies import (
    aggregate_tallies,
    changes_to_tallies,
    is_nonzero,
    get_tallies_after_changes,
    votes_to_tallies,
)
from votemart.plans import boards, layers
from votemart.plans.layers import CATEGORY_METRICS, IMAGE_METRICS, PERIODIC
from votemart.schemas import CATEGORIES, IMAGES
from votemart.session import submit_in_background, materialize, materialize_with_count
from votemart.sources.mart import Mart, Release, Tables

CYCLES = "category_cycles"
DRIFT_REPORT = "metrics_drift"

_DELTAS = tuple(COUNTER_TO_DELTA[counter] for counter in COUNTERS)


def _get_final_moves(tables: Tables, table: str) -> DataFrame:
    return catalog.get_latest_moves(
        tables.read("catalog_edits"), table, tables.read("categories")
    )


def move_categories(release: Release, edits: DataFrame) -> None:
    """Re-parent each category using its latest valid move. The caller must refresh the closure table and layers."""
    categories = release.before.read("categories")
    latest_moves = catalog.get_latest_moves(edits, "categories", categories)
    release.write(
        "categories", catalog.apply_moves(categories, latest_moves, "parent_id")
    )


def move_images(
    release: Release,
    edits: DataFrame,
    target_layers: Collection[str],
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Move images and transfer their votes from the old ancestor chain to the new one in ``target_layers``.

    Returns the non-zero net deltas of each category-level target layer. Only the periodic layer needs to scan votes.
    """
    before = release.before
    hierarchy = layers.get_hierarchy(release.before)
    net_deltas = {}
    latest_moves = catalog.get_latest_moves(edits, "images", before.read("categories"))
    moved_images, moved_count = materialize_with_count(
        catalog.get_category_changes(before.read("images"), latest_moves)
    )
    moves_by_image = moved_images.withColumnRenamed("id", "image_id")
    version_columns = {
        "updated_at": timestamp_ntz_literal(run_time),
        "last_seq": lit(None).cast("bigint"),
    }
    category_updates = broadcast_if_small(
        moved_images.select("id", "new_category_id"), moved_count
    )
    release.write(
        "images",
        catalog.apply_moves(before.read("images"), category_updates, "category_id"),
    )
    if PERIODIC in target_layers:
        tallies = layers.get_periodic_tallies(
            before, KeySet(moves_by_image.select("image_id"), moved_count)
        )
        tallies = join_dimension(
            tallies,
            moves_by_image,
            "image_id",
            spread_by="user_id",
            dimension_rows=moved_count,
        )
        transfer_deltas = catalog.build_transfer_deltas(
            tallies.withColumn("last_seq", version_columns["last_seq"]), "voted_at"
        )
        net_deltas[PERIODIC] = materialize(
            periodic.aggregate_all_grains(transfer_deltas, hierarchy).filter(
                is_nonzero()
            )
        )
        layers.upsert_layer_deltas(release, PERIODIC, net_deltas[PERIODIC])
    if CATEGORY_METRICS in target_layers:
        transfer_deltas = catalog.build_transfer_deltas(
            layers.voted_images(before).join(moves_by_image, "image_id")
        )
        net_deltas[CATEGORY_METRICS] = materialize(
            metrics.roll_up(transfer_deltas, hierarchy).filter(is_nonzero())
        )
        layers.upsert_layer_deltas(
            release,
            CATEGORY_METRICS,
            net_deltas[CATEGORY_METRICS].withColumns(version_columns),
        )
    return net_deltas


def _publish_image_moves(
    mart: Mart, layer: str, key_columns: Collection[str], run_time: datetime
) -> DataFrame:
    """Publish the image moves and return the changed rows of ``layer`` with their three counter deltas."""
    with mart.release() as release:
        net_deltas = move_images(
            release,
            mart.read("catalog_edits"),
            layers.list_stored_layers(mart),
            run_time,
        )[layer]
        boards.rebuild_stale_boards(release)
    return (
        net_deltas.select(*key_columns, *COUNTERS)
        .withColumnsRenamed(COUNTER_TO_DELTA)
        .join(mart.read(layer), list(key_columns))
    )


def category_moves_apply(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Re-parent categories and return the 'lost' and 'gained' ancestor links, which identify the stale totals.

    Each category's latest valid move is applied even if it creates a cycle; ``category_cycles`` lists all cycles.
    The updated categories and their closure table are published together. Run ``repair_metrics`` next.
    """
    mart = Mart(spark, input_dir, mart_dir)
    old_hierarchy_future = submit_in_background(
        spark, lambda: layers.get_hierarchy(mart)
    )
    with mart.release() as release:
        move_categories(release, mart.read("catalog_edits"))
        new_hierarchy = layers.refresh_hierarchy(release)
        release.write(CYCLES, find_cycles(new_hierarchy, release.read("categories")))
        changed_links = diff_ancestor_links(
            old_hierarchy_future.result(), new_hierarchy
        )
    return changed_links


def category_metrics_apply_delta(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Move images and incrementally transfer their stored totals from the old ancestor chain to the new one.

    Images and metrics are published together, so the job is idempotent. Votes are read only if the mart stores the
    periodic table. Returns each category whose counters changed, with its deltas and updated measures.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, (IMAGE_METRICS, CATEGORY_METRICS), SNAPSHOT_TIME)
    return _publish_image_moves(
        mart, CATEGORY_METRICS, ["category_id"], run_time
    ).select("category_id", *_DELTAS, *MEASURES)


def periodic_under_moves(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Move images and transfer their votes from the old ancestor chain to the new one in all 19 grains.

    Only the moved images' votes are aggregated. Images and metrics are published together, so the job is idempotent.
    Returns each bucket whose counters changed, with its deltas and updated measures.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, [PERIODIC], SNAPSHOT_TIME)
    return _publish_image_moves(mart, PERIODIC, periodic.ROW_KEY, run_time).select(
        "grain", *BUCKET_KEY, *_DELTAS, *MEASURES
    )


def _compute_operational_totals(snapshot: Tables, hierarchy: Hierarchy) -> DataFrame:
    """Compute subtree totals, attributing each change to its image's category at commit time.

    Existing votes are not transferred when an image moves.
    """
    images = snapshot.read("images")
    moves = catalog.get_valid_moves(
        snapshot.read("catalog_edits"), "images", snapshot.read("categories")
    )
    deltas = catalog.aggregate_by_category_at_commit(
        changes_to_tallies(layers.get_pending_changes(snapshot)), images, moves
    )
    snapshot_totals = layers.voted_images(snapshot).join(
        metrics.get_image_categories(images), "image_id"
    )
    totals = metrics.roll_up(
        deltas.unionByName(snapshot_totals.select(*deltas.columns)), hierarchy
    )
    return totals.withColumn("score", overall_score(WIDE_SCORE_TYPE))


def category_metrics_under_moves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the change log using each image's point-in-time category, as the operational database does.

    A vote retracted after its image moved is subtracted from a category that never counted it, so counters can become
    stale or negative. ``has_negative`` flags rows with a negative counter.
    """
    snapshot = Mart(spark, input_dir)
    totals = _compute_operational_totals(snapshot, layers.get_hierarchy(snapshot))
    return totals.withColumn("has_negative", least(*COUNTERS) < 0)


def metrics_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the operational database's category metrics after image moves against a full rebuild.

    Returns the mismatched rows from each ``side`` ('stored' or 'rebuilt'). Any returned row indicates drift.
    """
    snapshot = Mart(spark, input_dir)
    hierarchy = layers.get_hierarchy(snapshot)
    moved_images = catalog.apply_moves(
        snapshot.read("images"), _get_final_moves(snapshot, "images"), "category_id"
    )
    image_totals = aggregate_tallies(
        get_tallies_after_changes(
            snapshot.read("votes"), layers.get_pending_changes(snapshot)
        ),
        "image_id",
    )
    rebuilt = metrics.compute_category_totals(image_totals, moved_images, hierarchy)
    rebuilt = rebuilt.withColumn("score", overall_score(WIDE_SCORE_TYPE))
    return metrics.diff_metrics(
        _compute_operational_totals(snapshot, hierarchy), rebuilt, "category_id"
    )


def _read_stored_metrics(tables: Tables) -> DataFrame:
    return metrics.union_metric_levels(
        tables.read(IMAGE_METRICS), tables.read(CATEGORY_METRICS)
    )


def _recompute_metrics(tables: Tables) -> DataFrame:
    image_totals = aggregate_tallies(
        votes_to_tallies(layers.get_live_votes(tables)), "image_id"
    )
    category_totals = metrics.compute_category_totals(
        image_totals, tables.read("images"), layers.get_hierarchy(tables)
    )
    return metrics.union_metric_levels(
        metrics.scored(image_totals, "image_id"),
        metrics.scored(category_totals, "category_id"),
    )


def _repair(mart: Mart, run_time: datetime, verify: bool) -> DataFrame:
    with mart.release() as release:
        layers.build_layers(release, layers.list_stored_layers(mart), run_time)
        boards.rebuild_stale_boards(release)
        repaired = _read_stored_metrics(release)
        release.write(
            DRIFT_REPORT,
            metrics.diff_metrics(_read_stored_metrics(mart), repaired, "level", "id"),
        )
        if verify:
            raise_on_violations(
                metrics.diff_metrics(
                    repaired, _recompute_metrics(release), "level", "id"
                ),
                "repaired metrics differ",
            )
    return mart.read(DRIFT_REPORT)


def repair_metrics(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    verify: bool = False,
) -> DataFrame:
    """Rebuild every stored layer and report the drift in the image and category metrics.

    The report is returned and saved as ``metrics_drift``. With ``verify``, the written tables are validated against
    metrics recomputed from the votes before they are published.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, (IMAGE_METRICS, CATEGORY_METRICS), SNAPSHOT_TIME)
    return _repair(mart, run_time, verify)


def metrics_drift_repair(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    verify: bool = True,
) -> DataFrame:
    """Move images and categories, delete categories, then detect and repair the resulting metric drift.

    Returns the mismatched category rows from each ``side`` ('stored' or 'rebuilt').
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, (IMAGE_METRICS, CATEGORY_METRICS), SNAPSHOT_TIME)
    cascade = catalog.DeleteCascade.of(
        mart.read, mart.read("catalog_edits"), ["categories"]
    )
    with mart.release() as release:
        for table, column in ((CATEGORIES, "parent_id"), (IMAGES, "category_id")):
            updated_df = catalog.apply_moves(
                mart.read(table.name), _get_final_moves(mart, table.name), column
            )
            release.write(table.name, cascade.survivors(table, updated_df))
    drift = _repair(mart, run_time, verify).filter(col("level") == "category")
    return drift.select("side", col("id").alias("category_id"), *MEASURES)
