"""Derive effective vote changes from raw vote commands.

A user has at most one live vote on an image, and a vote is never updated: changing it is a DELETE followed by an
INSERT. After any valid INSERT the (image, user) key has a vote and after any DELETE it has none, so whether a command
takes effect depends only on the previous command. This reduces a sequential replay to two previous-row lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from votemart.functions.calendar import STRICT_WEEKS, raw_week_of_month
from votemart.functions.deltas import (
    DELETE,
    INSERT,
    UPDATE,
    delta_columns,
    is_vote_op,
    is_vote_value,
    op_sign,
)
from votemart.operators.constraints import flag_parent_exists
from votemart.operators.frames import union_all
from votemart.operators.keysets import KeySet
from votemart.operators.skew import repartition_by_row_count
from votemart.operators.timeline import Timeline
from votemart.schemas import VOTE_KEY
from votemart.session import materialize, materialize_with_count

EVENT_COLUMNS = ("seq", "op", *VOTE_KEY, "value", "voted_at")


def _has_vote_key() -> Column:
    return col("image_id").isNotNull() & col("user_id").isNotNull()


def violates_strict_week(voted_at: Column) -> Column:
    """Return true for dates on which the operational database rejects votes for categorised images."""
    return ~raw_week_of_month(voted_at.cast("date")).between(*STRICT_WEEKS)


def validate_commands(
    commands: DataFrame, images: DataFrame, users: DataFrame, strict_weeks: bool = False
) -> DataFrame:
    """Deduplicate commands, adding a ``deliveries`` count and the first rejection ``reason`` (null if valid).

    ``strict_weeks`` also rejects the votes that the operational database would reject for their week of the month.
    """
    op = col("op")
    df = commands.groupBy(*commands.columns).agg(count("*").alias("deliveries"))
    df = flag_parent_exists(
        df, "image_id", images, "known_image", spread_by="seq", like=commands
    )
    df = flag_parent_exists(
        df, "user_id", users, "known_user", spread_by="seq", like=commands
    )
    reason = (
        when(op == UPDATE, "update_not_allowed")
        .when(~op.eqNullSafe(DELETE) & ~is_vote_value(col("value")), "invalid_value")
        .when(~is_vote_op(op), "unsupported_op")
        .when(~_has_vote_key(), "missing_key")
        .when(~col("known_image"), "unknown_image")
        .when(~col("known_user"), "unknown_user")
    )
    if strict_weeks:
        categorised = images.filter(col("category_id").isNotNull())
        df = flag_parent_exists(
            df, "image_id", categorised, "categorised", spread_by="seq", like=commands
        )
        is_invalid_week = (
            (op == INSERT)
            & col("categorised")
            & violates_strict_week(coalesce("voted_at", "received_at"))
        )
        reason = reason.when(is_invalid_week, "week_out_of_range")
    return df.select(*commands.columns, "deliveries", reason.alias("reason"))


def to_ledger_events(validated: DataFrame) -> DataFrame:
    """Select the validated commands that can add or remove a vote. ``voted_at`` defaults to ``received_at``.

    A DELETE is kept even if its image or user is unknown, so that orphaned votes can still be removed.
    """
    eligible = validated.filter(
        col("reason").isNull() | ((col("op") == DELETE) & _has_vote_key())
    )
    return eligible.withColumn("voted_at", coalesce("voted_at", "received_at")).select(
        *EVENT_COLUMNS
    )


def _to_insert_events(votes: DataFrame) -> DataFrame:
    """Convert live votes to INSERT events. A null ``seq`` sorts a vote before all commands."""
    return votes.withColumn("op", lit(INSERT)).select(*EVENT_COLUMNS)


def _filter_effective_events(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the events that add or remove a vote, with that vote's value, time and INSERT sequence (``cast_seq``)."""
    is_insert = col("op") == INSERT
    transitions = timeline.with_previous(events, "before", "op").filter(
        is_insert != col("before.op").eqNullSafe(INSERT)
    )
    paired = timeline.with_previous(
        transitions.drop("before"), "removed", "value", "voted_at"
    )
    vote = when(is_insert, struct("seq", "value", "voted_at")).otherwise(col("removed"))
    return paired.withColumns(
        {"value": vote["value"], "voted_at": vote["voted_at"], "cast_seq": vote["seq"]}
    )


def _replay_events(
    votes: DataFrame, events: DataFrame, commands: DataFrame
) -> tuple[DataFrame, Timeline]:
    """Return the effective events and timeline for the keys in ``commands``, starting from each key's stored vote."""
    timeline = Timeline.of(commands, VOTE_KEY, "seq")
    stored = KeySet.of(commands.select(*VOTE_KEY)).keep(votes)
    initial_events = _to_insert_events(
        stored.withColumn("seq", lit(None).cast("bigint"))
    )
    return (
        _filter_effective_events(initial_events.unionByName(events), timeline).select(
            *EVENT_COLUMNS
        ),
        timeline,
    )


def get_effective_changes(votes: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the commands that add or remove a vote when applied to ``votes`` in ``seq`` order, with their deltas."""
    events = materialize(to_ledger_events(validated))
    changes, _ = _replay_events(votes, events, events)
    return changes.filter(col("seq").isNotNull()).withColumns(
        delta_columns(col("op"), col("value"))
    )


def get_update_attempts(votes: DataFrame, validated: DataFrame) -> DataFrame:
    """Return each UPDATE with the value of the live vote as of its ``seq``, if there was one."""
    validated = materialize(validated)
    updates = validated.filter(col("op") == UPDATE).select(*EVENT_COLUMNS)
    changes, timeline = _replay_events(
        votes, to_ledger_events(validated), validated.filter(_has_vote_key())
    )
    combined = changes.unionByName(updates.filter(_has_vote_key()))
    with_last_change = timeline.with_previous(
        combined, "last", "op", "value", among=col("op") != UPDATE
    )
    attempts = with_last_change.filter(col("op") == UPDATE).unionByName(
        updates.filter(~_has_vote_key()), allowMissingColumns=True
    )
    is_live = col("last.op") == INSERT
    return attempts.select(
        "seq",
        *VOTE_KEY,
        col("value").alias("requested_value"),
        when(is_live, col("last.value")).alias("live_value"),
        when(is_live, "blocked").otherwise("no_match").alias("outcome"),
    )


def compute_revisions(
    live_votes: DataFrame, applied_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Compute the changes needed to incorporate ``new_events`` into the result of ``applied_events``.

    ``live_votes`` holds the votes for the keys in ``new_events``, and ``applied_events`` the history of at least the
    keys with a late event. Each key is replayed with and without the new events and the difference is returned, so a
    late-arriving event is applied in sequence order and reverses any changes it invalidates.
    """
    history = _to_insert_events(live_votes).unionByName(
        applied_events.select(*EVENT_COLUMNS)
    )
    events = union_all(
        [
            history.withColumn("side", explode(lit([-1, 1]))),
            new_events.withColumn("side", lit(1)),
        ]
    )
    events, event_count = materialize_with_count(events)
    timeline = Timeline.of(events, (*VOTE_KEY, "side"), "seq")
    # Co-locate both replays of a key so that computing their difference needs no further shuffle.
    effective = _filter_effective_events(
        (
            events
            if timeline.cuts
            else repartition_by_row_count(events, event_count, *VOTE_KEY)
        ),
        timeline,
    )
    sign = F.sum(col("side") * op_sign(col("op"))).alias("sign")
    net_changes = (
        effective.groupBy("seq", *VOTE_KEY, "value", "voted_at", "cast_seq")
        .agg(sign)
        .filter(col("sign") != 0)
    )
    return net_changes.withColumn(
        "op", when(col("sign") > 0, INSERT).otherwise(DELETE)
    ).select(*EVENT_COLUMNS, "cast_seq")


def get_net_vote_changes(changes: DataFrame) -> DataFrame:
    """Return the votes that revised ``changes`` add or remove (``is_live``), excluding changes that cancel out."""
    sign = F.sum(op_sign(col("op"))).alias("sign")
    net_changes = changes.groupBy(
        *VOTE_KEY, "value", "voted_at", col("cast_seq").alias("seq")
    ).agg(sign)
    return (
        net_changes.filter(col("sign") != 0)
        .withColumn("is_live", col("sign") > 0)
        .drop("sign")
    )


def replace_votes(
    votes: DataFrame, changed_keys: KeySet, new_votes: DataFrame
) -> DataFrame:
    """Remove the votes that match ``changed_keys`` and append ``new_votes``."""
    return (
        changed_keys.sifting().drop(votes).unionByName(new_votes.select(*votes.columns))
    )


def votes_after(
    votes: DataFrame, outcomes: DataFrame, partition: Column, row_count: int
) -> DataFrame:
    """Merge ``outcomes`` into ``votes``: remove votes with a matching key and add the outcomes marked ``is_live``.

    One shuffle of about ``row_count`` rows co-locates votes with their outcomes and clusters them by ``partition``,
    which must be derived from the vote key. Range partitioning on the key spreads a popular image over several tasks.
    """
    combined = votes.unionByName(
        outcomes.select(*votes.columns, "is_live"), allowMissingColumns=True
    )
    partitioned = repartition_by_row_count(
        combined.withColumn("_partition", partition),
        row_count,
        "_partition",
        *VOTE_KEY,
        in_ranges=True,
    )
    is_replaced = _has_vote_key() & (
        count("is_live").over(Window.partitionBy("_partition", *VOTE_KEY)) > 0
    )
    return (
        partitioned.withColumn("is_live", coalesce("is_live", ~is_replaced))
        .filter("is_live")
        .select(*votes.columns)
    )


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each vote key's outcome from its latest batch. Within a batch, an insert takes precedence over a delete."""
    latest = max_by(struct("*"), col("batch_start") * 2 + col("is_live").cast("int"))
    return outcomes.groupBy(*VOTE_KEY).agg(latest.alias("last")).select("last.*")
