"""Jobs that insert and delete votes based on raw commands."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from votemart.defaults import SNAPSHOT_TIME
from votemart.functions.deltas import DELETE, INSERT, delta_columns
from votemart.functions.scoring import MEASURES
from votemart.operators import ledger
from votemart.operators.constraints import raise_on_violations
from votemart.operators.feeds import split_feed
from votemart.operators.keysets import KeySet
from votemart.operators.metrics import union_metric_levels
from votemart.plans import boards, layers
from votemart.plans.layers import CATEGORY_METRICS, IMAGE_METRICS, RETRACTIONS
from votemart.schemas import VOTE_KEY
from votemart.session import submit_in_background, materialize
from votemart.sources.mart import Mart, Release, Tables

APPLIED_COMMANDS = "applied_commands"
REJECTED_COMMANDS = "rejected_commands"


def check_commands(
    tables: Tables, commands: DataFrame, strict_weeks: bool = False
) -> DataFrame:
    """Validate commands against the mart's images and users."""
    return ledger.validate_commands(
        commands, tables.read("images"), tables.read("users"), strict_weeks
    )


def _with_commit_time(changes: DataFrame, commands: DataFrame) -> DataFrame:
    """Set ``changed_at`` to the latest ``received_at`` among the batch's commands."""
    return changes.withColumn("changed_at", commands.agg(F.max("received_at")).scalar())


def _get_late_pair_history(
    tables: Tables, events: DataFrame, vote_keys: KeySet
) -> DataFrame:
    """Return the applied commands for those ``vote_keys`` that may have a late-arriving event in ``events``.

    The live vote is sufficient for all other keys, so an in-order batch reads no history.
    """
    if not (tables.holds(APPLIED_COMMANDS) and vote_keys.count):
        return events.limit(0)
    applied, (min_seq,) = (
        tables.read(APPLIED_COMMANDS),
        events.agg(F.min("seq")).first(),
    )
    late_keys = KeySet.of(
        vote_keys.keep(applied.filter(col("seq") > min_seq), spread_by="seq").select(
            *VOTE_KEY
        )
    )
    return (
        late_keys.keep(applied, spread_by="seq") if late_keys.count else events.limit(0)
    )


@dataclass(frozen=True)
class _BatchResult:
    """The result of a batch: the prior votes for its keys (``before``), its ``changes`` and the votes it ``added``."""

    before: DataFrame
    changes: DataFrame
    added: DataFrame


def _get_unprocessed_commands(tables: Tables, validated: DataFrame) -> DataFrame | None:
    return layers.get_unprocessed_rows(
        tables, validated, APPLIED_COMMANDS, REJECTED_COMMANDS
    )


def _apply(release: Release, new_commands: DataFrame) -> _BatchResult:
    """Record validated, unprocessed commands and propagate their changes to votes, metric layers and leaderboards."""
    events = ledger.to_ledger_events(new_commands)
    release.append(REJECTED_COMMANDS, new_commands.filter(col("reason").isNotNull()))
    release.append(APPLIED_COMMANDS, events)
    vote_keys = KeySet.of(events.select(*VOTE_KEY))
    prior_votes = layers.get_live_votes(release.before, vote_keys)
    changes = materialize(
        _with_commit_time(
            ledger.compute_revisions(
                prior_votes,
                _get_late_pair_history(release.before, events, vote_keys),
                events,
            ),
            new_commands,
        )
    )
    store_future = submit_in_background(
        release.spark,
        lambda: layers.store_votes(release, ledger.get_net_vote_changes(changes)),
    )
    layers.apply_to_layers(release, changes)
    boards.update_boards(release, changes)
    return _BatchResult(prior_votes, changes, store_future.result())


def apply_commands(mart: Mart, batch: DataFrame, strict_weeks: bool = False) -> None:
    """Apply one batch of raw commands and publish the resulting votes, metric layers and leaderboards.

    Already processed commands are skipped, and late-arriving commands are replayed in ``seq`` order.
    """
    new_commands = _get_unprocessed_commands(
        mart, check_commands(mart, batch, strict_weeks)
    )
    if new_commands is not None:
        with mart.release() as release:
            _apply(release, new_commands)


def _get_unprocessed_commands_by_op(mart: Mart, op: str) -> DataFrame:
    validated = check_commands(mart, mart.read("vote_commands").filter(col("op") == op))
    new_commands = _get_unprocessed_commands(mart, validated)
    return validated.limit(0) if new_commands is None else new_commands


def vote_ingest(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    batches: int = 1,
    strict_weeks: bool = False,
    snapshot_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Insert and delete votes based on raw commands, keeping the votes and all three metric layers in sync.

    Each batch is published as one release and is idempotent. Invalid commands go to ``rejected_commands`` with their
    rejection reason. Returns the stored image and category metrics by ``level``, including rows with no votes left.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, layers.LAYERS, snapshot_time)
    for batch in split_feed(mart.read("vote_commands"), batches):
        apply_commands(mart, batch, strict_weeks)
    return union_metric_levels(
        mart.read(IMAGE_METRICS), mart.read(CATEGORY_METRICS)
    ).select("level", "id", *MEASURES)


def vote_insert(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    fail_on_repeat: bool = False,
) -> DataFrame:
    """Apply the first valid INSERT for each (image, user) pair that has no vote yet, ignoring all other commands.

    A duplicate vote by the same user on the same image is skipped, or fails the batch if ``fail_on_repeat`` is set.
    Commands already applied to the mart by any job are not reapplied. Returns the inserted votes with their new ids.
    """
    mart = Mart(spark, input_dir, mart_dir)
    new_commands = _get_unprocessed_commands_by_op(mart, INSERT)
    with mart.release() as release:
        result = _apply(release, new_commands)
        if fail_on_repeat:
            duplicates = ledger.to_ledger_events(new_commands).join(
                result.changes, "seq", "left_anti"
            )
            raise_on_violations(
                duplicates.select(*VOTE_KEY), "a user votes twice on one image"
            )
    return result.added.select(*VOTE_KEY, "id", "seq", "value", "voted_at")


def vote_delete(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Delete every stored vote that matches a DELETE command, ignoring all other commands.

    Commands already applied to the mart by any job are not reapplied, and a DELETE never removes a vote inserted by a
    later command. Appends the deleted votes to ``retractions`` and returns them with their stored value and timestamp
    and their deltas.
    """
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        result = _apply(release, _get_unprocessed_commands_by_op(mart, DELETE))
        stored = result.before.select(
            *VOTE_KEY, col("id").alias("vote_id"), col("seq").alias("stored_seq")
        )
        deleted = (
            result.changes.filter(col("op") == DELETE)
            .join(stored, list(VOTE_KEY))
            .filter("cast_seq <=> stored_seq")
        )
        retractions = materialize(
            deleted.select("vote_id", *ledger.EVENT_COLUMNS, "changed_at")
        )
        release.append(RETRACTIONS, retractions)
    return retractions.withColumns(delta_columns(col("op"), col("value"))).drop(
        "op", "changed_at"
    )


def vote_changes_resolve(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return the raw commands that would insert or delete a vote, with their signed deltas. Writes nothing.

    A DELETE reports the value and timestamp of the vote it removes, regardless of the command's own payload.
    """
    mart = Mart(spark, input_dir, mart_dir)
    return ledger.get_effective_changes(
        layers.get_live_votes(mart), check_commands(mart, mart.read("vote_commands"))
    )


def block_vote_updates(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Audit UPDATE commands, which are never applied.

    The outcome is 'blocked' if the vote key had a live vote at that point in ``seq`` order, and 'no_match' otherwise.
    """
    mart = Mart(spark, input_dir, mart_dir)
    return ledger.get_update_attempts(
        layers.get_live_votes(mart), check_commands(mart, mart.read("vote_commands"))
    )
