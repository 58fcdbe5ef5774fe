"""Jobs that delete users, images, categories and tags, and cascade to dependent rows.

Deleting a user cascades to their images and votes, an image to its votes and tag links, and a tag to its links.
Deleting a category sets references to it to null: its children become roots and its images uncategorised.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, when

from votemart.defaults import RUN_TIME, SNAPSHOT_TIME
from votemart.functions.calendar import timestamp_ntz_literal
from votemart.functions.deltas import DELETE, INSERT
from votemart.functions.scoring import MEASURES
from votemart.operators import periodic
from votemart.operators.catalog import SUBJECT_BY_TABLE, DeleteCascade
from votemart.operators.frames import select_with_id_as, labelled
from votemart.operators.ledger import EVENT_COLUMNS
from votemart.operators.metrics import add_category_id
from votemart.operators.tallies import votes_to_tallies
from votemart.plans import boards, layers
from votemart.plans.layers import (
    CATEGORY_METRICS,
    CLOSURE,
    IMAGE_METRICS,
    PERIODIC,
    RETRACTIONS,
)
from votemart.plans.votes import APPLIED_COMMANDS
from votemart.schemas import (
    IMAGE_TAGS,
    STORED_TABLES,
    VOTE_CHANGES,
    VOTE_COMMANDS,
    VOTES,
    Table,
)
from votemart.session import materialize
from votemart.sources.mart import Mart, Release, Tables


@dataclass(frozen=True)
class DeletionResult:
    """The mart snapshot ``before`` a run, and the ``changed`` rows of each stored table with their ``effect``."""

    before: Tables
    changed: dict[str, DataFrame]


def _apply_cascade(
    release: Release, cascade: DeleteCascade, table_name: str, table: Table
) -> DataFrame:
    """Apply the cascade to ``table_name``, using the keys defined by ``table``. Returns the changed rows."""
    changed_rows = materialize(cascade.changed(table, release.before.read(table_name)))
    release.update(table_name, changed_rows, partial(cascade.survivors, table))
    return changed_rows


def _purge_votes(release: Release, cascade: DeleteCascade) -> DataFrame:
    """Rewrite the files with votes, live or not, that reference a deleted row. Returns the deleted live votes."""
    live_votes = layers.get_live_votes(release.before)
    if not release.holds("votes"):
        layers.write_votes(release, cascade.survivors(VOTES, live_votes))
        return materialize(cascade.changed(VOTES, live_votes))
    deleted_votes = affected_rows = materialize(cascade.changed(VOTES, live_votes))
    if release.holds(layers.VOTE_OUTCOMES):
        affected_rows = affected_rows.unionByName(
            _apply_cascade(release, cascade, layers.VOTE_OUTCOMES, VOTES),
            allowMissingColumns=True,
        )
    release.update(
        "votes",
        affected_rows,
        partial(cascade.survivors, VOTES),
        clustered=cascade.filters_in_place(VOTES),
    )
    return deleted_votes


def _to_retractions(votes: DataFrame, run_time: datetime) -> DataFrame:
    change_columns = {
        "seq": lit(None).cast("bigint"),
        "op": lit(DELETE),
        "changed_at": timestamp_ntz_literal(run_time),
    }
    return votes.withColumns(change_columns).select(
        col("id").alias("vote_id"), *EVENT_COLUMNS, "changed_at"
    )


def _retract_votes(
    release: Release,
    cascade: DeleteCascade,
    deleted_votes: DataFrame,
    target_layers: Collection[str],
    run_time: datetime,
) -> None:
    retractions = _to_retractions(deleted_votes, run_time)
    release.append(RETRACTIONS, retractions)
    layers.apply_to_layers(release, retractions, target_layers)
    # Purge the command history too, or a late-arriving command could replay it and restore a deleted vote.
    if release.holds(APPLIED_COMMANDS):
        _apply_cascade(release, cascade, APPLIED_COMMANDS, VOTE_COMMANDS)
    if release.holds(layers.BACKFILLED_CHANGES):
        deleted_changes = _apply_cascade(
            release, cascade, layers.BACKFILLED_CHANGES, VOTE_CHANGES
        )
        compensating_changes = deleted_changes.withColumn(
            "op", when(col("op") == INSERT, DELETE).otherwise(INSERT)
        )
        layers.apply_to_layers(
            release, compensating_changes, {PERIODIC} & set(target_layers)
        )
    if release.holds(IMAGE_METRICS) and cascade.removes_from("images"):
        deleted_image_ids = cascade.gone["images"].named("image_id")
        release.update(IMAGE_METRICS, deleted_image_ids.keys, deleted_image_ids.drop)


def delete_rows(
    release: Release,
    cascade: DeleteCascade,
    target_layers: Collection[str],
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Run a cascading delete and retract its votes from ``target_layers``. Returns each table's changed rows.

    The ids of deleted users and images are recorded so that later changes referencing them can be rejected.
    """
    changes_by_table = {
        table.name: (
            _purge_votes(release, cascade)
            if table is VOTES
            else _apply_cascade(release, cascade, table.name, table)
        )
        for table in filter(cascade.reaches, STORED_TABLES)
    }
    for table_name in filter(cascade.removes_from, ("users", "images")):
        release.append(
            layers.deleted_ids_table_name(table_name), cascade.gone[table_name].keys
        )
    if "votes" in changes_by_table:
        _retract_votes(
            release, cascade, changes_by_table["votes"], target_layers, run_time
        )
    return changes_by_table


def apply_deletes(
    mart: Mart, table_names: Collection[str], run_time: datetime
) -> DeletionResult:
    """Apply the delete requests for ``table_names``, update all stored layers and publish the result."""
    cascade = DeleteCascade.of(mart.read, mart.read("catalog_edits"), table_names)
    # Deleting categories changes how the remaining votes roll up, so the category-level layers must be rebuilt.
    layers_to_rebuild = (
        {CATEGORY_METRICS, PERIODIC} if cascade.removes_from("categories") else set()
    )
    stored_layers = set(layers.list_stored_layers(mart))
    with mart.release() as release:
        changes_by_table = delete_rows(
            release, cascade, stored_layers - layers_to_rebuild, run_time
        )
        if layers_to_rebuild and release.holds(CLOSURE):
            layers.rebuild_hierarchy_layers(
                release, stored_layers & layers_to_rebuild, run_time
            )
        boards.rebuild_stale_boards(release)
    return DeletionResult(release.before, changes_by_table)


def catalog_deletes_apply(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply all four kinds of delete request in one release, and update the stored metrics.

    Each deleted vote is appended to ``retractions`` once. Returns one row per stored row that this run changed, with
    its ``effect``, 'deleted' or 'set_null'. A tag link is identified by its image id (``row_id``) and ``tag_id``.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, (IMAGE_METRICS, CATEGORY_METRICS), SNAPSHOT_TIME)
    changes_by_table = apply_deletes(mart, SUBJECT_BY_TABLE, run_time).changed

    def select_effects(table_name: str) -> DataFrame:
        key_columns = (
            IMAGE_TAGS.key
            if table_name == IMAGE_TAGS.name
            else ("id", lit(None).cast("bigint"))
        )
        return (
            changes_by_table[table_name]
            .select(*key_columns, "effect")
            .toDF("row_id", "tag_id", "effect")
        )

    return labelled(
        "table_name",
        {table_name: select_effects(table_name) for table_name in changes_by_table},
    )


def delete_users_cascade(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Delete users with their images and votes, and retract those votes from the stored metrics.

    Returns the remaining images that had votes deleted, with the deleted vote count and their updated measures.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, (IMAGE_METRICS, CATEGORY_METRICS), SNAPSHOT_TIME)
    deleted_votes = apply_deletes(mart, ["users"], run_time).changed["votes"]
    deleted_counts = deleted_votes.groupBy("image_id").agg(
        count("*").alias("removed_votes")
    )
    remaining_images = deleted_counts.join(
        select_with_id_as(mart.read("images"), "image_id"), "image_id"
    )
    return remaining_images.join(mart.read(IMAGE_METRICS), "image_id").select(
        "image_id", "removed_votes", *MEASURES
    )


def delete_images_cascade(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Delete images with their votes and tag links, and retract those votes from all three metric layers.

    Votes are subtracted from the image's former category, in the time buckets in which they were cast. Returns each
    affected category and year, with the deleted vote count and its updated measures.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, layers.LAYERS, SNAPSHOT_TIME)
    deletion = apply_deletes(mart, ["images"], run_time)
    deleted_tallies = add_category_id(
        votes_to_tallies(deletion.changed["votes"]), deletion.changed["images"]
    )
    deleted_counts = periodic.aggregate_grain(
        deleted_tallies, layers.get_hierarchy(mart), "year"
    )
    deleted_counts = deleted_counts.select(
        "category_id", "year", col("total_votes").alias("removed_votes")
    )
    return deleted_counts.join(
        periodic.select_grain(mart.read(PERIODIC), "year"), ["category_id", "year"]
    )


def delete_categories_set_null(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Delete categories, making their children roots and their images uncategorised, and re-aggregate the metrics.

    Returns each remaining category with its new parent and root, and its subtree's vote count before and after.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, (IMAGE_METRICS, CATEGORY_METRICS), SNAPSHOT_TIME)
    before = apply_deletes(mart, ["categories"], run_time).before
    categories = layers.get_hierarchy(mart).attach_root(
        select_with_id_as(mart.read("categories"), "category_id", "parent_id"),
        how="left",
    )
    for column_name, tables in (("votes_before", before), ("votes_after", mart)):
        vote_counts = tables.read(CATEGORY_METRICS).select(
            "category_id", col("total_votes").alias(column_name)
        )
        categories = categories.join(vote_counts, "category_id", "left").fillna(
            0, [column_name]
        )
    return categories.drop("depth")


def delete_tags_cascade(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Delete tags and their links. Returns each affected image with its remaining tag ids."""
    mart = Mart(spark, input_dir, mart_dir)
    deleted_links = apply_deletes(mart, ["tags"], RUN_TIME).changed["image_tags"]
    deleted_counts = deleted_links.groupBy("image_id").agg(
        count("*").alias("removed_tags")
    )
    remaining_tag_ids = sort_array(collect_list("tag_id")).alias("remaining_tag_ids")
    return (
        deleted_counts.join(mart.read("image_tags"), "image_id", "left")
        .groupBy(*deleted_counts.columns)
        .agg(remaining_tag_ids)
    )
