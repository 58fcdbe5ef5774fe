"""Tests that streams tolerate crashes, duplicate deliveries and out-of-order data."""

import random
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    LATER_TIME,
    BASE_TIME,
    create_arrow_table,
    collect_sorted_rows,
    make_small_gallery,
)
from tests.comparing import assert_matches_sql, get_reference_sql
from tests.odd_rows import generate_edge_case_tables
from votemart import Mart
from votemart.plans.build import rebuild_all_metrics
from votemart.plans.changes import votes_merge_changes
from votemart.plans.imports import user_import
from votemart.plans.layers import get_live_votes
from votemart.schemas import VOTE_CHANGES, VOTE_COMMANDS
from votemart.streaming import boards, live


def write_feed_file(inbox, feed, rows):
    """Write a Parquet file to the inbox atomically, as producers are required to do."""
    filename = f"{uuid.uuid4().hex}.parquet"
    inbox.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(feed.ddl, rows), inbox / f"_{filename}")
    (inbox / f"_{filename}").rename(inbox / filename)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (live.stream_vote_mart, VOTE_COMMANDS),
        (live.stream_vote_ledger, VOTE_COMMANDS),
        (live.stream_image_metrics, VOTE_CHANGES),
        (live.stream_category_metrics, VOTE_CHANGES),
        (live.stream_periodic_metrics, VOTE_CHANGES),
        (boards.stream_tag_stats, VOTE_CHANGES),
        (boards.stream_weekly_leaders, VOTE_CHANGES),
        (boards.stream_vote_bursts, VOTE_CHANGES),
    ],
)
def test_out_of_order_and_duplicate_deliveries_do_not_change_result(
    spark, odd_dir, mart_dir, tmp_path, job, feed
):
    rows = generate_edge_case_tables()[feed.name]
    inbox = tmp_path / "inbox"
    random.Random(6).shuffle(rows)
    for batch_rows in (rows[:170], rows[120:]):
        write_feed_file(inbox, feed, batch_rows)
        result_df = job(spark, odd_dir, mart_dir, inbox=str(inbox))
    assert_matches_sql(result_df.toArrow(), get_reference_sql(job), odd_dir)


@pytest.mark.parametrize("published", [False, True])
def test_batch_applies_exactly_once_on_crash_before_or_after_release(
    spark, make_input, mart_dir, tmp_path, published
):
    input_dir = make_input(**make_small_gallery())
    inbox = tmp_path / "inbox"
    rebuild_all_metrics(spark, input_dir, mart_dir)
    write_feed_file(
        inbox, VOTE_CHANGES, [(1, "INSERT", 30, 7, 1, BASE_TIME, LATER_TIME)]
    )
    stream = live.change_stream(Mart(spark, input_dir, mart_dir))

    def simulate_crash(mart, batch_df):
        if published:
            stream.step(mart, batch_df)
        raise RuntimeError("made to fail")

    with pytest.raises(StreamingQueryException, match="made to fail"):
        replace(stream, step=simulate_crash).run(str(inbox), every=None)

    resumed_df = live.stream_image_metrics(spark, input_dir, mart_dir, inbox=str(inbox))
    assert collect_sorted_rows(resumed_df, "image_id", "total_votes") == [
        (10, 3),
        (20, 2),
        (30, 1),
    ]
    assert Mart(spark, input_dir, mart_dir).release_no == 2


def test_running_stream_publishes_each_batch_and_reads_releases_from_other_jobs(
    spark, make_input, mart_dir, tmp_path
):
    input_dir = make_input(
        **make_small_gallery(),
        user_signups=[(1, 50, "newcomer", "newcomer@example.com")],
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = live.command_stream(Mart(spark, input_dir, mart_dir)).start(
        str(inbox), every="200 milliseconds"
    )

    def apply_and_collect_vote_ids(seq, op):
        write_feed_file(inbox, VOTE_COMMANDS, [(seq, op, 30, 50, 1, None, LATER_TIME)])
        # Wait twice: the first call can return after an inbox listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_rows(
            get_live_votes(Mart(spark, input_dir, mart_dir)).filter("user_id = 50"),
            "id",
        )

    try:
        user_import(spark, input_dir, mart_dir)
        assert apply_and_collect_vote_ids(1, "INSERT") == [(6,)]
        assert apply_and_collect_vote_ids(2, "DELETE") == []
        assert apply_and_collect_vote_ids(3, "INSERT") == [(7,)]
    finally:
        query.stop()


def test_late_starting_leaderboard_does_not_double_count_applied_changes(
    spark, make_input, mart_dir
):
    input_dir = make_input(
        **make_small_gallery(),
        vote_changes=[(1, "INSERT", 20, 9, 1, BASE_TIME, LATER_TIME)],
    )
    votes_merge_changes(spark, input_dir, mart_dir)
    assert collect_sorted_rows(
        boards.stream_weekly_leaders(spark, input_dir, mart_dir)
    ) == [(2025, 11, 1, 3)]
