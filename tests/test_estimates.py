"""Approximate aggregations stay within their error bounds."""

import pytest

from tests.comparing import connect_duckdb
from votemart.plans import estimates, estimates_sql


@pytest.fixture(params=["shared", "odd"])
def folder(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.1")


def fetch_exact_rows(input_dir, statement):
    with connect_duckdb(input_dir) as connection:
        return connection.execute(statement).fetchall()


@pytest.mark.parametrize(
    ("job", "statement", "exact_columns"),
    [
        (estimates.approx_category_voters, estimates_sql.EXACT_CATEGORY_VOTERS, 3),
        (
            estimates.approx_rolling_active_voters,
            estimates_sql.EXACT_ROLLING_ACTIVE_VOTERS,
            2,
        ),
    ],
    ids=["per_category", "rolling"],
)
def test_distinct_voters_are_within_five_percent(
    spark, folder, job, statement, exact_columns
):
    estimated, exact = (
        {row[:exact_columns]: row[exact_columns:] for row in rows}
        for rows in (job(spark, folder).collect(), fetch_exact_rows(folder, statement))
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05), key


def test_heavy_hitters_include_all_frequent_images_and_exclude_infrequent_ones(
    spark, folder
):
    exact = {
        row[:3]: row[3:]
        for row in fetch_exact_rows(folder, estimates_sql.EXACT_MONTHLY_IMAGE_VOTES)
    }
    heavy_hitters = {
        row[:3]: row[3:]
        for row in estimates.approx_heavy_images(spark, folder).collect()
    }
    assert {
        key
        for key, (votes, month_votes) in exact.items()
        if votes >= 0.002 * month_votes
    } <= heavy_hitters.keys()
    for key, (month_votes, estimate) in heavy_hitters.items():
        assert exact[key][1] == month_votes
        assert exact[key][0] >= 0.001 * month_votes >= abs(estimate - exact[key][0])
