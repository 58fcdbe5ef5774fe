"""Catalog edits: cascading deletes, and moves of images and categories."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from votemart.functions.calendar import to_epoch_micros
from votemart.functions.scoring import COUNTERS
from votemart.operators.constraints import ReadTable, flag_parent_exists
from votemart.operators.frames import select_with_id_as, union_all
from votemart.operators.keysets import KeySet, prefilter_by_keys
from votemart.operators.skew import fits_broadcast, join_dimension
from votemart.operators.tallies import (
    aggregate_tallies,
    get_aggregate_columns,
    negate_tallies,
)
from votemart.operators.timeline import Timeline
from votemart.schemas import STORED_TABLES, OnDelete, Table
from votemart.session import materialize, materialize_with_count

DELETED = "deleted"
SET_NULL = "set_null"

# The entity name that edits use for each table. For example, a "delete_user" edit identifies its subject by "user_id".
SUBJECT_BY_TABLE = {
    "users": "user",
    "categories": "category",
    "images": "image",
    "tags": "tag",
}


def _filter_edits(edits: DataFrame, action: str, table: str) -> DataFrame:
    """Return the edits of one kind that have a non-null subject, aliased as ``id``."""
    subject = SUBJECT_BY_TABLE[table]
    matching_edits = edits.filter(
        (col("kind") == f"{action}_{subject}") & col(f"{subject}_id").isNotNull()
    )
    return matching_edits.select(
        col(f"{subject}_id").alias("id"), "seq", "new_category_id", "edited_at"
    )


@dataclass
class DeleteCascade:
    """The ids that a set of delete requests removes from each parent table, directly or by cascade."""

    gone: dict[str, KeySet] = field(default_factory=dict)

    @classmethod
    def of(
        cls, read_table: ReadTable, edits: DataFrame, table_names: Collection[str]
    ) -> DeleteCascade:
        """Resolve the cascade for delete requests on ``table_names``. Unknown and duplicate ids are ignored."""
        cascade = cls()
        for table in (
            table for table in STORED_TABLES if table.name in SUBJECT_BY_TABLE
        ):
            to_delete = [
                _filter_by_ids(table, read_table(table.name), ids)
                for ids in cascade._fatal_ids(table)
            ]
            if table.name in table_names:
                requested = (
                    _filter_edits(edits, "delete", table.name).select("id").distinct()
                )
                to_delete.append(
                    prefilter_by_keys(
                        read_table(table.name).select("id"), requested
                    ).join(requested, "id")
                )
            if to_delete:
                cascade.gone[table.name] = KeySet.of(
                    union_all(df.select("id") for df in to_delete)
                )
        return cascade

    def removes_from(self, table: str) -> bool:
        """Return whether any row is deleted from the given parent table."""
        return table in self.gone and self.gone[table].count > 0

    def reaches(self, table: Table) -> bool:
        """Return whether the kinds of delete request in this cascade can affect ``table``."""
        return table.name in self.gone or any(
            fk.parent in self.gone for fk in table.foreign_keys
        )

    def filters_in_place(self, table: Table) -> bool:
        """Return whether the deleted ids can be broadcast, so that ``survivors`` needs no shuffle."""
        id_sets = [
            *self._fatal_ids(table),
            *self._pointers(table, OnDelete.SET_NULL).values(),
        ]
        return all(fits_broadcast(ids.keys, ids.count) for ids in id_sets)

    def survivors(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the remaining rows, with foreign keys to deleted rows set to null."""
        remaining = _exclude_ids(table, df, self._fatal_ids(table))
        for column, ids in self._pointers(table, OnDelete.SET_NULL).items():
            flags = ids.keys.withColumn("is_gone", lit(True))
            spread_by = table.column_besides(column)
            flagged = join_dimension(
                remaining,
                flags,
                column,
                spread_by=spread_by,
                how="left",
                dimension_rows=ids.count,
            )
            remaining = flagged.withColumn(
                column, when(isnull("is_gone"), col(column))
            ).select(*df.columns)
        return remaining

    def changed(self, table: Table, df: DataFrame) -> DataFrame:
        """Return each affected row once, with its ``effect``. Deletion takes precedence over nulling a foreign key."""
        effects = [(ids, DELETED) for ids in self._fatal_ids(table)]
        effects += [
            (ids, SET_NULL) for ids in self._pointers(table, OnDelete.SET_NULL).values()
        ]
        processed: list[KeySet] = []
        affected = []
        for ids, effect in effects:
            affected.append(
                _exclude_ids(
                    table, _filter_by_ids(table, df, ids), processed
                ).withColumn("effect", lit(effect))
            )
            processed.append(ids)
        return union_all(affected)

    def _pointers(self, table: Table, action: OnDelete) -> dict[str, KeySet]:
        foreign_keys = (
            fk
            for fk in table.foreign_keys
            if fk.parent in self.gone and fk.on_delete is action
        )
        return {fk.column: self.gone[fk.parent].named(fk.column) for fk in foreign_keys}

    def _fatal_ids(self, table: Table) -> list[KeySet]:
        if table.name in self.gone:
            return [self.gone[table.name]]
        return list(self._pointers(table, OnDelete.CASCADE).values())


def _filter_by_ids(table: Table, df: DataFrame, ids: KeySet) -> DataFrame:
    return ids.keep(df, spread_by=table.column_besides(*ids.keys.columns))


def _exclude_ids(table: Table, df: DataFrame, id_sets: list[KeySet]) -> DataFrame:
    for ids in id_sets:
        df = ids.drop(df, spread_by=table.column_besides(*ids.keys.columns))
    return df


def _get_delete_seqs(requests: DataFrame, read_table: ReadTable) -> DataFrame:
    """Return the ``seq`` that deletes each existing row referenced by ``requests``, or the max bigint if none does."""
    referenced_keys = requests.select(
        explode(array("subject", "target")).alias("subject")
    ).distinct()
    existing = union_all(
        read_table(table).select(
            _row_key(table, col("id")).alias("subject"),
            _row_key("users", col("user_id") if table == "images" else lit(None)).alias(
                "owner"
            ),
        )
        for table in SUBJECT_BY_TABLE
    )
    deletes = (
        requests.filter(col("kind").startswith("delete_"))
        .groupBy("subject")
        .agg(F.min("seq").alias("until"))
    )
    subjects = materialize(
        existing.join(referenced_keys, "subject", "left_semi").join(
            deletes, "subject", "left"
        )
    )
    owner_deletes = subjects.filter(col("until").isNotNull()).selectExpr(
        "subject AS owner", "until AS owner_until"
    )
    joined = join_dimension(
        subjects, owner_deletes, "owner", spread_by="subject", how="left"
    )
    return joined.select(
        "subject", least("until", "owner_until", lit(2**63 - 1)).alias("until")
    )


def _row_key(table: str, row_id: Column) -> Column:
    return struct(
        lit(list(SUBJECT_BY_TABLE).index(table)).alias("table"),
        row_id.cast("bigint").alias("id"),
    )


def validate_edits(edits: DataFrame, read_table: ReadTable) -> DataFrame:
    """Add the ``reason`` an edit is skipped when edits are applied in ``seq`` order, or null if it is valid.

    Edits never insert rows, so no replay is needed: a row exists until it or its owner is first deleted.
    """
    subject = coalesce(
        *(
            when(
                col("kind") == f"{action}_{SUBJECT_BY_TABLE[table]}",
                _row_key(table, col(f"{SUBJECT_BY_TABLE[table]}_id")),
            )
            for action, tables in (
                ("delete", SUBJECT_BY_TABLE),
                ("move", ("images", "categories")),
            )
            for table in tables
        )
    )
    has_target = col("kind").startswith("move_") & col("new_category_id").isNotNull()
    target = when(has_target, _row_key("categories", col("new_category_id")))
    enriched = requests = edits.withColumns({"subject": subject, "target": target})
    delete_seqs, row_count = materialize_with_count(
        _get_delete_seqs(requests, read_table)
    )
    reason = when(col("subject").isNull(), "unsupported_kind")
    for role in ("subject", "target"):
        lookup = delete_seqs.toDF(role, f"{role}_until")
        enriched = join_dimension(
            enriched,
            lookup,
            role,
            spread_by="seq",
            how="left",
            dimension_rows=row_count,
            distributed_like=requests,
        )
        exists = coalesce(col("seq") <= col(f"{role}_until"), lit(False))
        reason = reason.when(col(role).isNotNull() & ~exists, f"unknown_{role}")
    return enriched.select(*edits.columns, reason.alias("reason"))


def get_valid_moves(edits: DataFrame, table: str, categories: DataFrame) -> DataFrame:
    """Return the move requests for ``table`` whose target is an existing category or null (no category)."""
    moves = flag_parent_exists(
        _filter_edits(edits, "move", table),
        "new_category_id",
        categories,
        "known",
        spread_by="seq",
    )
    return moves.filter(col("known") | col("new_category_id").isNull()).drop("known")


def get_latest_moves(edits: DataFrame, table: str, categories: DataFrame) -> DataFrame:
    """Return the ``new_category_id`` of the latest valid move for each ``id``."""
    moves = get_valid_moves(edits, table, categories)
    return moves.groupBy("id").agg(
        max_by("new_category_id", "seq").alias("new_category_id")
    )


def apply_moves(df: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """Set ``column`` to the target category for each row of ``df`` that has a move."""
    targets = moves.select("id", "new_category_id", lit(True).alias("is_moved"))
    new_value = when(col("is_moved"), col("new_category_id")).otherwise(col(column))
    return (
        df.join(targets, "id", "left").withColumn(column, new_value).select(*df.columns)
    )


def get_category_changes(images: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the ``id``, old ``category_id`` and ``new_category_id`` of moved images, excluding no-op moves."""
    moved = images.select("id", "category_id").join(moves, "id")
    return moved.filter(~col("category_id").eqNullSafe(col("new_category_id")))


def build_transfer_deltas(tallies: DataFrame, *extra_cols: str) -> DataFrame:
    """Build deltas that subtract ``tallies`` from their ``category_id`` and add them to their ``new_category_id``."""
    columns = ("category_id", *extra_cols, *get_aggregate_columns(tallies))
    additions = tallies.withColumn("category_id", col("new_category_id"))
    return (
        negate_tallies(tallies).select(*columns).unionByName(additions.select(*columns))
    )


def aggregate_by_category_at_commit(
    tallies: DataFrame, images: DataFrame, moves: DataFrame
) -> DataFrame:
    """Sum change tallies by image and the image's ``category_id`` as of ``changed_at``.

    The category is the target of the highest-``seq`` move at or before that time, falling back to the stored category.
    Moves and changes are unioned into one timeline per image, which avoids a range join between them.
    """
    moves = moves.withColumnRenamed("id", "image_id")
    # Double the timestamp and add 1 for changes, so that moves sort before changes with the same timestamp.
    changes = aggregate_tallies(
        tallies, "image_id", (to_epoch_micros(col("changed_at")) * 2 + 1).alias("tick")
    )
    latest_move = F.max(struct("seq", "new_category_id")).alias("move")
    move_events = moves.groupBy(
        "image_id", (to_epoch_micros(col("edited_at")) * 2).alias("tick")
    ).agg(latest_move)
    events = materialize(changes.unionByName(move_events, allowMissingColumns=True))
    with_last_move = Timeline.of(events, ["image_id"], "tick").with_earlier_max(
        events, "last_move", col("move")
    )
    tallies_by_move = aggregate_tallies(
        with_last_move.filter(col("move").isNull()), "image_id", "last_move"
    )
    category = when(col("last_move").isNull(), col("category_id")).otherwise(
        col("last_move.new_category_id")
    )
    joined = tallies_by_move.join(
        select_with_id_as(images, "image_id", "category_id"), "image_id"
    )
    return joined.select("image_id", category.alias("category_id"), *COUNTERS)
