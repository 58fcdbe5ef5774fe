"""Operators for the vote change log: committed inserts and deletes, ordered by ``seq`` and delivered at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    max_by,
    month,
    raise_error,
    struct,
    when,
    year,
)

from votemart.functions.calendar import month_start
from votemart.functions.deltas import DELETE, INSERT, is_vote_op, is_vote_value, op_sign
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.keysets import KeySet
from votemart.operators.metrics import add_category_id
from votemart.operators.timeline import Timeline
from votemart.schemas import VOTE_KEY
from votemart.session import materialize_with_metric


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null if the row can be converted to a delta. ``value`` is checked before ``op``."""
    reason = when(~is_vote_value(col("value")), "invalid_value").when(
        ~is_vote_op(col("op")), "unsupported_op"
    )
    return changes.withColumn("reason", reason)


def require_valid_changes(changes: DataFrame) -> DataFrame:
    """Return ``changes`` with a lazy check that fails the job on the first row that would corrupt the counters."""
    error_message = format_string("vote change %s is refused: %s", "seq", "reason")
    checked_op = when(col("reason").isNull(), col("op")).otherwise(
        raise_error(error_message)
    )
    return validate_changes(changes).withColumn("op", checked_op).drop("reason")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per vote key: its ``seq``, value, vote time and whether it's an insert (``is_live``)."""
    return changes.groupBy(*VOTE_KEY).agg(
        max_by("value", "seq").alias("value"),
        max_by("voted_at", "seq").alias("voted_at"),
        F.max("seq").alias("seq"),
        max_by(col("op") == INSERT, "seq").alias("is_live"),
    )


def drop_superseded_changes(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop rows from a batch's ``latest`` changes whose vote key already has the same or a later change ``applied``."""
    latest, (count, min_seq) = materialize_with_metric(
        latest, struct(F.count("*"), F.min("seq"))
    )
    conflicts = KeySet(latest.select(*VOTE_KEY), count).keep(
        applied.filter(col("seq") > min_seq), spread_by="seq"
    )
    joined = latest.join(
        conflicts.groupBy(*VOTE_KEY).agg(F.max("seq").alias("applied_seq")),
        list(VOTE_KEY),
        "left",
    )
    return joined.filter("applied_seq IS NULL OR seq > applied_seq").drop("applied_seq")


def build_validity_history(votes: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per vote version and its validity interval.

    Most stored votes never change and have a single version, so only the vote keys in the change log are sorted.
    """
    timeline = Timeline.of(changes, VOTE_KEY, "seq")
    changed_keys = KeySet.of(changes.select(*VOTE_KEY))
    stored = votes.select(*VOTE_KEY, "value", "voted_at", lit(INSERT).alias("op"))
    events = changes.distinct().unionByName(
        changed_keys.keep(stored), allowMissingColumns=True
    )
    is_insert = col("op") == INSERT
    events = timeline.with_next(
        timeline.with_earlier_count(events, "earlier", is_insert), "next", "changed_at"
    )
    versions = events.filter(is_insert).unionByName(
        changed_keys.drop(stored), allowMissingColumns=True
    )
    return versions.select(
        *VOTE_KEY,
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("version"),
        "value",
        "voted_at",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        isnull("next").alias("is_current"),
    )


def count_reversals(changes: DataFrame) -> DataFrame:
    """Count vote withdrawals per image, broken down by the voter's next action on that image."""
    with_next = Timeline.of(changes, VOTE_KEY, "seq").with_next(
        changes.distinct(), "next", "op", "value"
    )
    old_value = col("value")
    new_value = when(col("next.op") == INSERT, col("next.value"))
    counts = (
        with_next.filter(col("op") == DELETE)
        .groupBy("image_id")
        .agg(
            F.count("*").alias("withdrawals"),
            count_if((old_value == 1) & (new_value == -1)).alias("up_to_down"),
            count_if((old_value == -1) & (new_value == 1)).alias("down_to_up"),
            count_if(old_value == new_value).alias("recast_same"),
        )
    )
    return counts.withColumn(
        "not_recast", expr("withdrawals - up_to_down - down_to_up - recast_same")
    )


def compute_restatements(
    votes: DataFrame, changes: DataFrame, images: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Compute how changes committed after month end revised the vote total of each category subtree and month."""
    is_late = month_start(col("changed_at")) > month_start(col("voted_at"))
    change_events = changes.distinct().select(
        "image_id",
        "voted_at",
        when(is_late, 0).otherwise(op_sign(col("op"))).alias("reported_votes"),
        (is_late & (col("op") == INSERT)).cast("int").alias("late_inserts"),
        (is_late & (col("op") == DELETE)).cast("int").alias("late_deletes"),
        when(is_late, col("changed_at")).alias("last_changed_at"),
    )
    stored = votes.select("image_id", "voted_at", lit(1).alias("reported_votes"))
    events = add_category_id(
        change_events.unionByName(stored, allowMissingColumns=True), images
    )

    count_columns = ("reported_votes", "late_inserts", "late_deletes")
    aggs = [
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("last_changed_at").alias("last_changed_at"),
    ]
    per_category = events.groupBy(
        "category_id", year("voted_at").alias("year"), month("voted_at").alias("month")
    ).agg(*aggs)
    per_subtree = (
        hierarchy.fan_out(per_category)
        .groupBy("category_id", "year", "month")
        .agg(*aggs)
    )
    restated_votes = expr("reported_votes + late_inserts - late_deletes").alias(
        "restated_votes"
    )
    revised = per_subtree.filter(col("last_changed_at").isNotNull())
    return revised.select(
        "category_id",
        "year",
        "month",
        *count_columns,
        restated_votes,
        "last_changed_at",
    )
