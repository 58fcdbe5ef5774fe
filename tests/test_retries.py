"""Tests that retrying a partially completed task does not affect rows, counts or IDs."""

import pytest
from pyspark import TaskContext

from tests.building import collect_sorted_rows
from votemart import Mart
from votemart.operators.numbering import add_row_numbers
from votemart.session import materialize_with_count

ROWS = 30_000


@pytest.fixture
def flaky(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")

    return spark.range(0, ROWS, 1, 2).mapInArrow(fail_first_attempt, "id bigint")


def test_checkpoint_counts_each_row_once_after_retry(flaky):
    df, row_count = materialize_with_count(flaky)
    assert row_count == df.distinct().count() == df.count() == ROWS


def test_release_contains_each_row_once_after_retry(spark, flaky, mart_dir):
    mart = Mart(spark, "", mart_dir)
    with mart.release() as release:
        release.write("table", flaky)
    assert mart.rows_written("table") == mart.read("table").count() == ROWS


def test_row_numbers_have_no_gaps_or_duplicates_after_retry(flaky):
    assert collect_sorted_rows(add_row_numbers(flaky, ["id"], "number")) == [
        (row_id, row_id + 1) for row_id in range(ROWS)
    ]
