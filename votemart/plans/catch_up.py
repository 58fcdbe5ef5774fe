"""Update an entire mart from both the change log and the catalog edits."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from votemart.defaults import RUN_TIME, SNAPSHOT_TIME
from votemart.functions.calendar import timestamp_ntz_literal
from votemart.functions.deltas import DELETE, INSERT
from votemart.functions.scoring import COUNTERS
from votemart.operators import catalog
from votemart.operators.constraints import flag_parent_exists
from votemart.operators.feeds import split_feed
from votemart.operators.frames import labelled
from votemart.operators.keysets import KeySet
from votemart.operators.tags import find_stale_tags
from votemart.plans import boards, changes, deletes, layers, moves
from votemart.plans.layers import CATEGORY_METRICS, IMAGE_METRICS, PERIODIC
from votemart.plans.tags import TAG_STATS, get_tag_totals, write_tag_stats
from votemart.schemas import VOTE_KEY
from votemart.session import materialize, materialize_with_count
from votemart.sources.mart import Mart, Release

APPLIED_EDITS = "applied_edits"
SKIPPED_EDITS = "skipped_edits"
ORPHAN_VOTES = "orphan_votes"


def _apply_vote_outcomes(
    release: Release,
    outcomes: DataFrame,
    incremental_layers: Collection[str],
    run_time: datetime,
    logged_changes: DataFrame | None = None,
) -> None:
    """Upsert or delete the vote for each (image, user) key according to its outcome.

    The layers retract the vote that was actually stored, regardless of the previous value in the change log.
    """
    outcomes, outcome_count = materialize_with_count(
        outcomes.select(*VOTE_KEY, "value", "voted_at", "seq", "is_live")
    )
    previous_votes = layers.get_live_votes(
        release.before, KeySet(outcomes.select(*VOTE_KEY), outcome_count)
    )
    votes_by_op = {DELETE: previous_votes, INSERT: outcomes.filter("is_live")}
    effective_changes = labelled(
        "op",
        {
            op: votes.select(*VOTE_KEY, "value", "voted_at")
            for op, votes in votes_by_op.items()
        },
    )
    effective_changes = materialize(
        effective_changes.withColumns(
            {
                "seq": lit(None).cast("bigint"),
                "changed_at": timestamp_ntz_literal(run_time),
            }
        )
    )
    layers.apply_to_layers(
        release, effective_changes, incremental_layers, logged_changes
    )
    layers.store_votes(release, outcomes)
    boards.update_boards(release, effective_changes, logged_changes)
    release.next_step()


def _bootstrap_layers(mart: Mart) -> None:
    """Deduplicate tag links, quarantine orphan votes, and publish any of the four layers that are missing."""
    votes = layers.get_live_votes(mart)
    image_tags = mart.read("image_tags")
    flagged_votes = flag_parent_exists(
        votes, "image_id", mart.read("images"), "has_image", spread_by="id"
    )
    flagged_votes = flag_parent_exists(
        flagged_votes,
        "user_id",
        mart.read("users"),
        "has_user",
        spread_by="id",
        like=votes,
    )
    orphans, orphan_count = materialize_with_count(
        flagged_votes.filter("NOT (has_image AND has_user)")
    )
    has_duplicates = (
        not image_tags.groupBy(*image_tags.columns)
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    with mart.release() as release:
        if has_duplicates:
            release.write("image_tags", image_tags.distinct())
        if orphan_count:
            release.append(ORPHAN_VOTES, orphans)
            _apply_vote_outcomes(
                release,
                orphans.withColumn("is_live", lit(False)),
                layers.LAYERS,
                SNAPSHOT_TIME,
            )
        layers.build_layers(
            release,
            [layer for layer in layers.LAYERS if not mart.holds(layer)],
            SNAPSHOT_TIME,
        )
        if not mart.holds(TAG_STATS):
            write_tag_stats(release, SNAPSHOT_TIME)


def _record_edits(release: Release, batch: DataFrame) -> DataFrame | None:
    new_edits = layers.get_unprocessed_rows(
        release,
        catalog.validate_edits(batch, release.read),
        APPLIED_EDITS,
        SKIPPED_EDITS,
    )
    if new_edits is None:
        return None
    valid_edits = new_edits.filter(col("reason").isNull()).drop("reason")
    release.append(SKIPPED_EDITS, new_edits.filter(col("reason").isNotNull()))
    release.append(APPLIED_EDITS, valid_edits)
    return valid_edits


def _apply_catalog_edits(
    release: Release,
    edits: DataFrame,
    incremental_layers: Collection[str],
    run_time: datetime,
) -> None:
    """Apply the latest moves, then the deletes.

    This is equivalent to applying the edits in order, provided each edit's subject and target exist at that point.
    """
    moves.move_images(release, edits, incremental_layers, run_time)
    moves.move_categories(release, edits)
    release.next_step()
    deletes.delete_rows(
        release,
        catalog.DeleteCascade.of(release.read, edits, catalog.SUBJECT_BY_TABLE),
        incremental_layers,
        run_time,
    )
    if layers_to_rebuild := set(layers.LAYERS) - set(incremental_layers):
        layers.rebuild_hierarchy_layers(release, layers_to_rebuild, run_time)
    boards.rebuild_stale_boards(release)


def apply_feeds(
    mart: Mart,
    logged_changes: DataFrame | None,
    edits: DataFrame | None,
    run_time: datetime,
) -> None:
    """Apply one batch from each feed in a single release. Rows with an already processed ``seq`` are ignored."""
    with mart.release() as release:
        logged_changes = (
            None
            if logged_changes is None
            else changes.record_changes(release, logged_changes, must_be_known=True)
        )
        edits = None if edits is None else _record_edits(release, edits)
        # A hierarchy change also regroups unchanged votes, so the layers above image level are rebuilt once instead.
        hierarchy_changed = (
            edits is not None
            and not edits.filter(col("kind").endswith("_category")).isEmpty()
        )
        incremental_layers = [IMAGE_METRICS] if hierarchy_changed else layers.LAYERS
        if logged_changes is not None:
            _apply_vote_outcomes(
                release,
                changes.get_latest_new_changes(mart, logged_changes),
                incremental_layers,
                run_time,
                logged_changes,
            )
        if edits is not None:
            _apply_catalog_edits(release, edits, incremental_layers, run_time)
        if logged_changes is not None or edits is not None:
            write_tag_stats(release, run_time)


def mart_catch_up(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    batches: int = 2,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply the change log and all moves and deletes, keeping every layer consistent with the remaining votes.

    The latest change for each (image, user) key determines its vote. Edits apply in ``seq`` order, and those whose
    subject or target doesn't exist at that point go to ``skipped_edits``. Changes that reference unknown or deleted
    users or images go to ``rejected_changes``, and stored votes with such references go to ``orphan_votes``.
    Returns the stored counters of every image, tag, category and category-month that has votes, by ``level``.
    """
    mart = Mart(spark, input_dir, mart_dir)
    _bootstrap_layers(mart)
    initial_release_no = mart.release_no
    feeds = (
        split_feed(mart.read(name), batches)
        for name in ("vote_changes", "catalog_edits")
    )
    for logged_changes, edits in zip_longest(*feeds):
        apply_feeds(mart, logged_changes, edits, run_time)
    if (
        mart.release_no == initial_release_no
        and not find_stale_tags(mart.read(TAG_STATS), get_tag_totals(mart)).isEmpty()
    ):
        with mart.release() as release:
            write_tag_stats(release, run_time)

    def select_counters(df: DataFrame, id_col: str) -> DataFrame:
        period_cols = (
            name if name in df.columns else lit(None).cast("int").alias(name)
            for name in ("year", "month")
        )
        return df.filter(col("total_votes") > 0).select(
            col(id_col).alias("id"), *period_cols, *COUNTERS
        )

    levels = {
        "image": select_counters(mart.read(IMAGE_METRICS), "image_id"),
        "tag": select_counters(mart.read(TAG_STATS), "tag_id"),
        "category": select_counters(mart.read(CATEGORY_METRICS), "category_id"),
        "month": select_counters(
            mart.read(PERIODIC).filter(col("grain") == "month"), "category_id"
        ),
    }
    return labelled("level", levels)
