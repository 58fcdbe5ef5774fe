"""The final ledger state matches a sequential replay, regardless of command batching and arrival order."""

from collections import Counter
from datetime import timedelta
from itertools import product

from tests.building import (
    BASE_TIME,
    create_df,
    image,
    collect_sorted_rows,
    users,
    votes,
)
from votemart import Mart
from votemart.defaults import SNAPSHOT_TIME
from votemart.plans import layers
from votemart.plans.votes import apply_commands
from votemart.schemas import VOTE_COMMANDS

COMMANDS_PER_PAIR = 4
BATCHES = 3


def test_ledger_matches_sequential_replay_for_any_arrival_order(
    spark, make_input, mart_dir
):
    """Each image covers one scenario: an optional existing vote, four commands, and the batch each arrives in."""
    command_types = [("INSERT", 1), ("INSERT", -1), ("DELETE", None)]
    histories = product(command_types, repeat=COMMANDS_PER_PAIR)
    batch_assignments = product(range(BATCHES), repeat=COMMANDS_PER_PAIR)
    scenarios = list(product([False, True], histories, batch_assignments))
    initial_votes, expected, batches = [], [], [[] for _ in range(BATCHES)]
    for image_id, (has_vote, history, batch_assignment) in enumerate(scenarios):
        live_vote = (-1, BASE_TIME, None) if has_vote else None
        initial_votes += [(image_id, 1, -1)] * has_vote
        for step, ((op, value), batch) in enumerate(zip(history, batch_assignment)):
            seq = step * len(scenarios) + image_id
            voted_at = BASE_TIME - timedelta(days=step + 1)
            batches[batch].append((seq, op, image_id, 1, value, voted_at, BASE_TIME))
            live_vote = None if op == "DELETE" else live_vote or (value, voted_at, seq)
        expected += [(image_id, *live_vote)] if live_vote else []

    images = [image(image_id, 1) for image_id in range(len(scenarios))]
    mart = Mart(
        spark,
        make_input(users=users(1), images=images, votes=votes(*initial_votes)),
        mart_dir,
    )
    layers.ensure_layers(mart, [layers.IMAGE_METRICS], SNAPSHOT_TIME)
    for batch in batches:
        apply_commands(mart, create_df(spark, VOTE_COMMANDS.ddl, batch))

    assert (
        collect_sorted_rows(
            layers.get_live_votes(mart), "image_id", "value", "voted_at", "seq"
        )
        == expected
    )
    assert (
        max(Counter(collect_sorted_rows(layers.get_live_votes(mart), "id")).values())
        == 1
    )
    metrics = collect_sorted_rows(
        mart.read(layers.IMAGE_METRICS),
        "image_id",
        "total_votes",
        "positive_votes",
        "negative_votes",
    )
    assert [row for row in metrics if any(row[1:])] == [
        (row[0], 1, row[1] == 1, row[1] == -1) for row in expected
    ]
