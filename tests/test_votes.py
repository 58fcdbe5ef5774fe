"""Tests for inserting and deleting votes from raw commands."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from tests.building import (
    LATER_TIME,
    BASE_TIME,
    create_df,
    image,
    collect_sorted_rows,
    make_small_gallery,
    users,
)
from tests.checking import assert_layers_match_recomputation, read_mart_contents, stored
from tests.comparing import assert_matches_sql
from tests.odd_rows import generate_edge_case_tables
from votemart import Mart
from votemart.defaults import SNAPSHOT_TIME
from votemart.functions.scoring import MEASURES
from votemart.operators.constraints import BatchRejectedError
from votemart.operators.metrics import union_metric_levels
from votemart.plans import layers, votes, votes_sql
from votemart.plans.build import rebuild_all_metrics
from votemart.plans.quality import validate_vote_commands
from votemart.schemas import VOTE_COMMANDS
from votemart.streaming import live_sql


def make_command(seq, op, image_id, user_id, value=None, voted_at=None):
    return seq, op, image_id, user_id, value, voted_at, LATER_TIME


def test_inserts_and_deletes_propagate_to_image_ancestors_and_all_grains(
    spark, make_input, mart_dir
):
    categories = [(-1, "top", None), (-2, "middle", -1), (-3, "leaf", -2)]
    mart = Mart(
        spark,
        make_input(users=users(1, 2), categories=categories, images=[image(-9, 1, -3)]),
        mart_dir,
    )
    layers.ensure_layers(mart, layers.LAYERS, SNAPSHOT_TIME)
    voted_at = datetime(2025, 3, 10, 21, 15)

    def apply_and_collect_measures(*commands):
        votes.apply_commands(mart, create_df(spark, VOTE_COMMANDS.ddl, commands))
        return [
            collect_sorted_rows(mart.read(layer), *MEASURES) for layer in layers.LAYERS
        ]

    upvoted = (1, 1, 0, Decimal(100))
    tied = (2, 1, 1, Decimal(0))
    assert apply_and_collect_measures(
        make_command(1, "INSERT", -9, 1, 1, voted_at)
    ) == [[upvoted], [upvoted] * 3, [upvoted] * 57]
    day_buckets_df = mart.read(layers.PERIODIC).filter(
        "category_id = -3 AND month = 3 AND day = 10"
    )
    assert collect_sorted_rows(day_buckets_df, "day_period", "hour") == [
        (None, None),
        (None, 21),
        ("night", None),
    ]
    assert apply_and_collect_measures(
        make_command(2, "INSERT", -9, 2, -1, voted_at)
    ) == [[tied], [tied] * 3, [tied] * 57]
    after_deletes = apply_and_collect_measures(
        make_command(3, "DELETE", -9, 2),
        make_command(4, "UPDATE", -9, 1, -1),
        make_command(5, "DELETE", -9, 1),
    )
    assert after_deletes == [[(0, 0, 0, 0)], [(0, 0, 0, 0)] * 3, [(0, 0, 0, None)] * 57]
    assert stored(spark, mart_dir, "rejected_commands", "seq", "reason") == [
        (4, "update_not_allowed")
    ]


def test_only_state_changing_inserts_and_deletes_take_effect(spark, make_input):
    day_1, day_2, day_3 = (datetime(2025, 10, day) for day in (1, 2, 3))
    operations = [
        ("DELETE",),
        ("INSERT", 1, day_1),
        ("INSERT", -1, day_2),
        ("UPDATE", -1),
        ("DELETE", -1, day_3),
    ]
    operations += [("DELETE",), ("UPDATE", 1), ("INSERT", -1, None)]
    commands = [
        make_command(seq, op, 5, 1, *args) for seq, (op, *args) in enumerate(operations)
    ]
    input_dir = make_input(users=users(1), images=[image(5, 1)], vote_commands=commands)
    assert collect_sorted_rows(
        votes.vote_changes_resolve(spark, input_dir),
        "seq",
        "op",
        "value",
        "voted_at",
        "d_tot",
    ) == [
        (1, "INSERT", 1, day_1, 1),
        (4, "DELETE", 1, day_1, -1),
        (7, "INSERT", -1, LATER_TIME, 1),
    ]
    audit_rows = collect_sorted_rows(
        votes.block_vote_updates(spark, input_dir), "seq", "live_value", "outcome"
    )
    assert audit_rows == [(3, 1, "blocked"), (6, None, "no_match")]


def test_handles_out_of_order_and_duplicate_commands(large_spark, odd_dir, mart_dir):
    spark = large_spark
    commands = generate_edge_case_tables()["vote_commands"]
    random.Random(2).shuffle(commands)
    mart = Mart(spark, odd_dir, mart_dir)
    layers.ensure_layers(mart, layers.LAYERS, SNAPSHOT_TIME)
    for start in range(0, len(commands), 100):
        votes.apply_commands(
            mart, create_df(spark, VOTE_COMMANDS.ddl, commands[start : start + 120])
        )

    live_votes_df = layers.get_live_votes(mart)
    assert_matches_sql(
        live_votes_df.drop("id").toArrow(), live_sql.STREAM_VOTE_LEDGER, odd_dir
    )
    assert (
        live_votes_df.select("id").dropna().distinct().count() == live_votes_df.count()
    )
    metrics_df = union_metric_levels(
        mart.read(layers.IMAGE_METRICS), mart.read(layers.CATEGORY_METRICS)
    )
    assert_matches_sql(
        metrics_df.select("level", "id", *MEASURES).toArrow(),
        votes_sql.VOTE_INGEST,
        odd_dir,
    )
    assert_layers_match_recomputation(spark, odd_dir, mart_dir)

    votes.vote_ingest(spark, odd_dir, mart_dir)
    assert Mart(spark, odd_dir, mart_dir).release_no == mart.release_no


def test_insert_skips_or_rejects_duplicate_votes_and_updates_metrics(
    spark, make_input, mart_dir
):
    commands = [
        make_command(4, "INSERT", 30, 7, -1),
        make_command(3, "INSERT", 30, 7, 1),
        make_command(1, "INSERT", 10, 7, -1),
    ]
    input_dir = make_input(
        **make_small_gallery(),
        vote_commands=[*commands, make_command(2, "INSERT", 20, 9, 1, BASE_TIME)]
    )
    rebuild_all_metrics(spark, input_dir, mart_dir)
    with pytest.raises(BatchRejectedError, match="votes twice"):
        votes.vote_insert(spark, input_dir, mart_dir, fail_on_repeat=True)

    assert collect_sorted_rows(votes.vote_insert(spark, input_dir, mart_dir)) == [
        (20, 9, 6, 2, 1, BASE_TIME),
        (30, 7, 7, 3, 1, LATER_TIME),
    ]
    assert collect_sorted_rows(votes.vote_insert(spark, input_dir, mart_dir)) == []
    assert stored(spark, mart_dir, "votes", "id") == list(zip(range(1, 8)))
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


def test_delete_removes_votes_and_records_retractions(spark, make_input, mart_dir):
    commands = [
        make_command(9, "DELETE", 10, 9, 1, LATER_TIME),
        make_command(8, "DELETE", 10, 9),
        make_command(1, "DELETE", 30, None),
    ]
    input_dir = make_input(**make_small_gallery(), vote_commands=commands)
    rebuild_all_metrics(spark, input_dir, mart_dir)
    assert collect_sorted_rows(votes.vote_delete(spark, input_dir, mart_dir)) == [
        (3, 8, 10, 9, -1, BASE_TIME, 0, -1, -1)
    ]
    assert stored(spark, mart_dir, "votes", "id") == [(1,), (2,), (4,), (5,)]
    assert stored(spark, mart_dir, "retractions", "vote_id", "op") == [(3, "DELETE")]
    assert_layers_match_recomputation(spark, input_dir, mart_dir)

    contents_before = read_mart_contents(spark, mart_dir)
    assert collect_sorted_rows(votes.vote_delete(spark, input_dir, mart_dir)) == []
    assert read_mart_contents(spark, mart_dir) == contents_before


def test_validation_deduplicates_valid_commands_and_supports_strict_mode(
    spark, make_input, mart_dir
):
    sixth_week = datetime(2025, 3, 31)
    commands = [make_command(1, "INSERT", 10, 7, 1, sixth_week)] * 2 + [
        make_command(2, "INSERT", 30, 7, 1, sixth_week)
    ]
    input_dir = make_input(**make_small_gallery(), vote_commands=commands)
    assert (
        collect_sorted_rows(
            validate_vote_commands(spark, input_dir, mart_dir, fail_on_reject=True)
        )
        == []
    )
    with pytest.raises(BatchRejectedError, match="week_out_of_range"):
        validate_vote_commands(
            spark, input_dir, mart_dir, fail_on_reject=True, strict_weeks=True
        )
    assert stored(spark, mart_dir, "valid_commands", "seq") == [(1,), (2,)]
    assert collect_sorted_rows(
        validate_vote_commands(spark, input_dir, strict_weeks=True)
    ) == [(1, "INSERT", "week_out_of_range", 2)]
