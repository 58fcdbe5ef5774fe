"""Streaming jobs that incrementally update a mart's votes and metric layers.

Each job reads files from ``inbox`` at the trigger interval ``every``, or until caught up if no interval is set.
Without ``inbox``, it replays the feed table from the input directory. Results are unaffected by arrival order,
duplicates, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votemart.defaults import SNAPSHOT_TIME
from votemart.operators.periodic import drop_internal_columns
from votemart.operators.tallies import VERSION_COLUMNS
from votemart.plans import layers
from votemart.plans.changes import apply_changes
from votemart.plans.votes import apply_commands
from votemart.schemas import VOTE_KEY, VOTE_CHANGES, VOTE_COMMANDS
from votemart.sources.mart import Mart
from votemart.streaming.runner import FeedStream


def command_stream(mart: Mart) -> FeedStream:
    """Build the stream that applies raw vote commands to the votes and to every layer in the mart."""
    return FeedStream(mart, "commands", VOTE_COMMANDS, apply_commands)


def change_stream(mart: Mart) -> FeedStream:
    """Build the stream that applies committed vote changes to every layer in the mart."""
    return FeedStream(mart, "changes", VOTE_CHANGES, apply_changes)


def _run_change_stream(
    mart: Mart, layer: str, inbox: str | None, every: str | None
) -> DataFrame:
    layers.ensure_layers(mart, [layer], SNAPSHOT_TIME)
    change_stream(mart).run(inbox, every)
    return mart.read(layer).drop(*VERSION_COLUMNS)


def stream_vote_mart(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the votes and all three metric layers from raw commands, publishing one release per micro-batch.

    Invalid commands go to ``rejected_commands``. Returns metrics per category subtree for months with live votes.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(mart, layers.LAYERS, SNAPSHOT_TIME)
    command_stream(mart).run(inbox, every)
    return layers.get_grain_metrics(mart, "month")


def stream_vote_ledger(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one live, immutable vote per image and user from a stream of raw commands.

    Returns the live votes, each with the ``seq`` of the command that cast it (null for votes from the snapshot).
    """
    mart = Mart(spark, input_dir, mart_dir)
    command_stream(mart).run(inbox, every)
    return layers.get_live_votes(mart).select(*VOTE_KEY, "value", "voted_at", "seq")


def stream_image_metrics(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the image metrics from the change stream. Rows with no remaining votes are kept with score 0."""
    return _run_change_stream(
        Mart(spark, input_dir, mart_dir), layers.IMAGE_METRICS, inbox, every
    )


def stream_category_metrics(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the subtree metrics from the change stream. Rows with no remaining votes are kept with score 0."""
    return _run_change_stream(
        Mart(spark, input_dir, mart_dir), layers.CATEGORY_METRICS, inbox, every
    )


def stream_periodic_metrics(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update all 19 periodic grains from the change stream, regardless of the age of the affected votes."""
    return drop_internal_columns(
        _run_change_stream(
            Mart(spark, input_dir, mart_dir), layers.PERIODIC, inbox, every
        )
    )
