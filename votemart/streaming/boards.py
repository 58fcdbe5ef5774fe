"""Live boards updated from the stream of committed vote changes.

There is a single change stream, and each micro-batch updates all of the mart's layers and boards in one release.
These jobs add a board to the mart and run that stream. ``inbox`` and ``every`` work as in ``votemart.streaming.live``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from votemart.defaults import SNAPSHOT_TIME
from votemart.operators import tags
from votemart.operators.frames import labelled
from votemart.plans import boards, layers
from votemart.plans.boards import LIVE_TAG_STATS, VOTE_BURSTS, WEEKLY_LEADERS
from votemart.sources.mart import Mart
from votemart.streaming.live import change_stream

_DEFAULT_BURST_SETTINGS = {
    boards.BURST_WINDOW: 10,
    boards.BURST_SLIDE: 5,
    boards.BURST_VOTES: 10,
}


def stream_tag_stats(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the tag statistics in ``live_tag_stats`` instead of waiting for a full refresh."""
    mart = Mart(spark, input_dir, mart_dir)
    boards.ensure_board(mart, LIVE_TAG_STATS)
    change_stream(mart).run(inbox, every)
    return mart.read(LIVE_TAG_STATS).select("tag_id", *tags.STAT_COLUMNS)


def stream_weekly_leaders(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``weekly_leaders``: the root categories with the most positive votes per week, including ties.

    Backdated votes and withdrawals update past weeks, and a root category that no longer ranks first is removed.
    """
    mart = Mart(spark, input_dir, mart_dir)
    boards.ensure_board(mart, WEEKLY_LEADERS)
    change_stream(mart).run(inbox, every)
    return mart.read(WEEKLY_LEADERS)


def stream_vote_bursts(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
    window_minutes: int = _DEFAULT_BURST_SETTINGS[boards.BURST_WINDOW],
    slide_minutes: int = _DEFAULT_BURST_SETTINGS[boards.BURST_SLIDE],
    min_votes: int = _DEFAULT_BURST_SETTINGS[boards.BURST_VOTES],
) -> DataFrame:
    """Maintain ``vote_bursts``: one alert per image and sliding commit-time window with a spike in votes.

    Withdrawals are ignored. An alert is emitted as soon as its window reaches ``min_votes``. Late-arriving votes
    still count toward their own windows, as do changes applied before this board was added to the mart.
    """
    mart = Mart(spark, input_dir, mart_dir)
    boards.ensure_board(
        mart,
        VOTE_BURSTS,
        dict(zip(_DEFAULT_BURST_SETTINGS, (window_minutes, slide_minutes, min_votes))),
    )
    change_stream(mart).run(inbox, every)
    return mart.read(VOTE_BURSTS)


def stream_layers_and_boards(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update all three metric layers and all three boards from one stream, and return each table's row count."""
    mart = Mart(spark, input_dir, mart_dir)
    all_boards = (LIVE_TAG_STATS, WEEKLY_LEADERS, VOTE_BURSTS)
    layers.ensure_layers(mart, layers.LAYERS, SNAPSHOT_TIME)
    for board in all_boards:
        boards.ensure_board(mart, board, _DEFAULT_BURST_SETTINGS | mart.counters)
    change_stream(mart).run(inbox, every)
    row_count = count("*").alias("row_count")
    return labelled(
        "table_name",
        {
            name: mart.read(name).agg(row_count)
            for name in (*layers.LAYERS, *all_boards)
        },
    )
