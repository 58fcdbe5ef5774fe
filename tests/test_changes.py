"""Tests for incremental processing of the committed change log."""

import random

import pytest
from pyspark.errors import PySparkException

from tests.building import (
    LATER_TIME,
    BASE_TIME,
    create_df,
    collect_sorted_rows,
    make_small_gallery,
)
from tests.checking import assert_layers_match_recomputation
from tests.comparing import assert_matches_sql
from tests.odd_rows import generate_edge_case_tables
from votemart import Mart
from votemart.defaults import SNAPSHOT_TIME
from votemart.plans import changes, changes_sql, layers
from votemart.schemas import VOTE_CHANGES

CHANGE_LOG = [
    (1, "DELETE", 20, 7, -1, BASE_TIME, LATER_TIME),
    (2, "INSERT", 20, 7, 1, LATER_TIME, LATER_TIME),
]


def test_handles_out_of_order_and_duplicate_changes(large_spark, odd_dir, mart_dir):
    spark = large_spark
    change_log = generate_edge_case_tables()["vote_changes"]
    random.Random(3).shuffle(change_log)
    mart = Mart(spark, odd_dir, mart_dir)
    layers.ensure_layers(mart, layers.LAYERS, SNAPSHOT_TIME)
    for start in range(0, len(change_log), 100):
        changes.apply_changes(
            mart,
            create_df(spark, VOTE_CHANGES.ddl, change_log[start : start + 120]),
            keep_votes=True,
        )

    for job, reference_sql in (
        (changes.image_metrics_incremental, changes_sql.IMAGE_METRICS_INCREMENTAL),
        (
            changes.category_metrics_incremental,
            changes_sql.CATEGORY_METRICS_INCREMENTAL,
        ),
        (changes.periodic_incremental, changes_sql.PERIODIC_INCREMENTAL),
    ):
        assert_matches_sql(
            job(spark, odd_dir, mart_dir, batches=1).toArrow(), reference_sql, odd_dir
        )
    assert Mart(spark, odd_dir, mart_dir).release_no == mart.release_no

    # The first merge compacts the appended outcomes into the votes table; the second is a no-op.
    for _ in range(2):
        merged_df = changes.votes_merge_changes(spark, odd_dir, mart_dir)
        assert_matches_sql(
            merged_df.toArrow(), changes_sql.VOTES_MERGE_CHANGES, odd_dir
        )
        assert Mart(spark, odd_dir, mart_dir).release_no == mart.release_no + 1


def test_votes_are_not_read_after_initial_load(spark, make_input, mart_dir):
    gallery = make_small_gallery()
    changes.category_metrics_incremental(spark, make_input(**gallery), mart_dir)
    no_votes_dir = make_input(**{**gallery, "votes": []}, vote_changes=CHANGE_LOG)
    metrics_df = changes.category_metrics_incremental(
        spark, no_votes_dir, mart_dir, batches=1
    )
    assert collect_sorted_rows(
        metrics_df, "category_id", "positive_votes", "negative_votes", "updated_at"
    ) == [
        (1, 3, 2, LATER_TIME),
        (2, 3, 2, LATER_TIME),
        (3, 2, 1, SNAPSHOT_TIME),
        (4, 1, 1, LATER_TIME),
    ]


def test_new_layer_includes_previously_applied_changes(spark, make_input, mart_dir):
    input_dir = make_input(**make_small_gallery(), vote_changes=CHANGE_LOG)
    changes.image_metrics_incremental(spark, input_dir, mart_dir, batches=1)
    new_layer_df = changes.category_metrics_incremental(
        spark, input_dir, mart_dir, batches=1
    )
    assert collect_sorted_rows(
        new_layer_df.filter("category_id = 4"), "positive_votes", "negative_votes"
    ) == [(1, 1)]
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


@pytest.mark.parametrize(
    ("op", "value", "reason"),
    [("INSERT", 0, "invalid_value"), ("UPSERT", 1, "unsupported_op")],
)
def test_corrupt_change_fails_entire_batch(
    spark, make_input, mart_dir, op, value, reason
):
    input_dir = make_input(
        **make_small_gallery(),
        vote_changes=[*CHANGE_LOG, (3, op, 10, 7, value, BASE_TIME, LATER_TIME)],
    )
    with pytest.raises(PySparkException, match=f"vote change 3 is refused: {reason}"):
        changes.image_metrics_incremental(spark, input_dir, mart_dir, batches=1)
    assert Mart(spark, input_dir, mart_dir).names() == ["image_metrics"]
