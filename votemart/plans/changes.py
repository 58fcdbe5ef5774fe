"""Jobs that consume the log of committed vote changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from votemart.defaults import SNAPSHOT_TIME
from votemart.functions.deltas import delta_columns
from votemart.operators import changelog
from votemart.operators.constraints import flag_parent_exists
from votemart.operators.feeds import split_feed
from votemart.operators.periodic import drop_internal_columns
from votemart.plans import boards, layers
from votemart.plans.layers import (
    APPLIED_CHANGES,
    CATEGORY_METRICS,
    IMAGE_METRICS,
    PERIODIC,
)
from votemart.schemas import VOTE_KEY
from votemart.sources.mart import Mart, Release, Tables

VOTE_HISTORY = "vote_history"
REJECTED_CHANGES = "rejected_changes"


def _add_rejection_reason(
    tables: Tables, changes: DataFrame, must_be_known: bool
) -> DataFrame:
    """Add a rejection ``reason`` to changes whose image or user is deleted or, with ``must_be_known``, unknown."""
    flagged_changes = changes
    reasons = [lit(None).cast("string")]
    for table, entity in (("images", "image"), ("users", "user")):
        foreign_key = f"{entity}_id"
        deleted_table = layers.deleted_ids_table_name(table)
        if must_be_known or tables.holds(deleted_table):
            flagged_changes = flag_parent_exists(
                flagged_changes,
                foreign_key,
                tables.read(table),
                table,
                spread_by="seq",
                like=changes,
            )
        if tables.holds(deleted_table):
            flagged_changes = flag_parent_exists(
                flagged_changes,
                foreign_key,
                tables.read(deleted_table),
                deleted_table,
                spread_by="seq",
                like=changes,
            )
            reasons.append(when(col(deleted_table) & ~col(table), f"deleted_{entity}"))
        if must_be_known:
            reasons.append(when(~col(table), f"unknown_{entity}"))
    return flagged_changes.select(*changes.columns, coalesce(*reasons).alias("reason"))


def filter_acceptable_changes(tables: Tables, changes: DataFrame) -> DataFrame:
    """Return the changes that do not reference a deleted user or image."""
    return (
        _add_rejection_reason(tables, changes, must_be_known=False)
        .filter(col("reason").isNull())
        .drop("reason")
    )


def record_changes(
    release: Release, batch: DataFrame, must_be_known: bool = False
) -> DataFrame | None:
    """Log unprocessed changes as applied or rejected. Returns the accepted changes, or None if no change is new."""
    validated_changes = _add_rejection_reason(
        release,
        changelog.require_valid_changes(layers.filter_after_snapshot(release, batch)),
        must_be_known,
    )
    new_changes = layers.get_unprocessed_rows(
        release, validated_changes.distinct(), APPLIED_CHANGES, REJECTED_CHANGES
    )
    if new_changes is None:
        return None
    if must_be_known or any(
        release.holds(layers.deleted_ids_table_name(table))
        for table in ("images", "users")
    ):
        release.append(REJECTED_CHANGES, new_changes.filter(col("reason").isNotNull()))
    accepted_changes = new_changes.filter(col("reason").isNull()).drop("reason")
    release.append(APPLIED_CHANGES, accepted_changes)
    return accepted_changes


def get_latest_new_changes(previous_state: Tables, new_changes: DataFrame) -> DataFrame:
    """Return the latest new change per (image, user) key, unless ``previous_state`` has already applied a later one."""
    latest_changes = changelog.get_latest_changes(new_changes)
    return (
        changelog.drop_superseded_changes(
            latest_changes, previous_state.read(APPLIED_CHANGES)
        )
        if previous_state.holds(APPLIED_CHANGES)
        else latest_changes
    )


def apply_changes(mart: Mart, batch: DataFrame, keep_votes: bool = False) -> None:
    """Apply one batch of the change log to every existing layer and board.

    Each ``seq`` is processed exactly once, even if it arrives late. Changes that reference a deleted user or image go
    to ``rejected_changes``. The votes table is also updated if it exists in the mart or ``keep_votes`` is set;
    otherwise no votes are read.
    """
    with mart.release() as release:
        new_changes = record_changes(release, batch)
        if new_changes is None:
            return
        layers.apply_to_layers(release, new_changes, logged=new_changes)
        if keep_votes or mart.holds("votes"):
            layers.store_votes(release, get_latest_new_changes(mart, new_changes))
        boards.update_boards(release, new_changes, logged=new_changes)


def _update_layer_incrementally(
    mart: Mart, layer: str, batches: int, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    layers.ensure_layers(mart, [layer], snapshot_time)
    for batch in split_feed(mart.read("vote_changes"), batches):
        apply_changes(mart, batch)
    return mart.read(layer)


def image_metrics_incremental(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    batches: int = 3,
    snapshot_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Incrementally update the stored image metrics from the change log, in batches, without rescanning votes.

    Returns the stored rows. ``updated_at`` is the commit time of an image's latest change. Rows whose vote count
    drops to zero are retained.
    """
    return _update_layer_incrementally(
        Mart(spark, input_dir, mart_dir), IMAGE_METRICS, batches, snapshot_time
    ).drop("last_seq")


def category_metrics_incremental(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    batches: int = 3,
    snapshot_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Incrementally update the stored subtree metrics from the change log, in batches, without rescanning votes.

    Returns the stored rows. ``updated_at`` is the commit time of the subtree's latest change. Rows whose vote count
    drops to zero are retained.
    """
    return _update_layer_incrementally(
        Mart(spark, input_dir, mart_dir), CATEGORY_METRICS, batches, snapshot_time
    ).drop("last_seq")


def periodic_incremental(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Apply each logged change to every ancestor category and grain of the periodic table, bucketed by vote time.

    A withdrawal may therefore restate buckets from years earlier. Returns the buckets affected by changes.
    """
    periodic_metrics = _update_layer_incrementally(
        Mart(spark, input_dir, mart_dir), PERIODIC, batches
    )
    return drop_internal_columns(periodic_metrics.filter(col("last_seq").isNotNull()))


def votes_merge_changes(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    batches: int = 1,
) -> DataFrame:
    """Merge the change log into the votes table, using the change with the highest ``seq`` per (image, user) key.

    Returns the live votes, with that ``seq`` as ``last_seq``; it is null for votes with no changes.
    """
    mart = Mart(spark, input_dir, mart_dir)
    for batch in split_feed(mart.read("vote_changes"), batches):
        apply_changes(mart, batch, keep_votes=True)
    with mart.release() as release:
        layers.merge_outcomes(release)
    return mart.read("votes").select(
        *VOTE_KEY, "value", "voted_at", col("seq").alias("last_seq")
    )


def vote_deltas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the changes and add signed deltas for the positive, negative and total counters."""
    changes = changelog.require_valid_changes(
        Mart(spark, input_dir).read("vote_changes")
    ).distinct()
    return changes.withColumns(delta_columns(col("op"), col("value")))


def vote_validity_history(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Publish every vote version since the snapshot with its validity interval (SCD Type 2), to audit past states.

    ``valid_from`` is null for snapshot votes, and ``valid_to`` is null for the current version of a vote.
    """
    snapshot = Mart(spark, input_dir)
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        release.write(
            VOTE_HISTORY,
            changelog.build_validity_history(
                snapshot.read("votes"), snapshot.read("vote_changes")
            ),
        )
    return mart.read(VOTE_HISTORY)


def vote_reversals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count per image how often voters withdrew a vote and then cast the opposite one, the same one or none."""
    return changelog.count_reversals(Mart(spark, input_dir).read("vote_changes"))


def closed_month_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how back-dated votes and late withdrawals changed the subtree totals of closed months.

    ``reported_votes`` excludes those late changes, and ``restated_votes`` includes them.
    """
    snapshot = Mart(spark, input_dir)
    votes, changes, images = (
        snapshot.read(name) for name in ("votes", "vote_changes", "images")
    )
    return changelog.compute_restatements(
        votes, changes, images, layers.get_hierarchy(snapshot)
    )
