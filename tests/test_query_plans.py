"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from votemart import Mart
from votemart.operators import metrics as metric_operators
from votemart.operators import periodic
from votemart.operators.tallies import votes_to_tallies
from votemart.plans import (
    audience,
    calendar,
    layers,
    metrics,
    quality,
    rankings,
    tags,
    trends,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_category_metrics_scan_votes_once_with_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(metrics.category_metrics(spark, odd_dir))
    assert plan.count("votes.parquet") == 1
    assert "ReadSchema: struct<image_id:bigint,value:smallint>" in plan
    assert "ReadSchema: struct<id:bigint,category_id:bigint>" in plan


def test_aggregate_all_grains_scans_votes_once_without_shuffling_exploded_rows(
    spark, odd_dir, plan_of
):
    mart = Mart(spark, odd_dir)
    tallies_df = metric_operators.add_category_id(
        votes_to_tallies(mart.read("votes")), mart.read("images")
    )
    plan = plan_of(
        periodic.aggregate_all_grains(tallies_df, layers.get_hierarchy(mart))
    )
    assert (
        plan.count("votes.parquet"),
        steps(plan, "Exchange"),
        steps(plan, "SortAggregate"),
    ) == (1, 3, 0)
    assert plan.index("Generate") < plan.index("Exchange")


def test_row_level_checks_do_not_shuffle(spark, odd_dir, plan_of):
    for job in (
        quality.validate_required_and_length,
        quality.validate_periodic_domains,
        calendar.vote_category_lookup,
    ):
        assert not steps(plan_of(job(spark, odd_dir)), "Exchange")


def test_top_n_queries_apply_limit_before_shuffle(spark, odd_dir, plan_of):
    assert (
        steps(plan_of(rankings.top_by_score(spark, odd_dir)), "TakeOrderedAndProject")
        == 2
    )
    assert (
        plan_of(rankings.top_images_per_category(spark, odd_dir)).count("10, Partial")
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        trends.quarterly_engagement_trend,
        tags.tag_cooccurrence,
        audience.voter_profiles,
        rankings.image_score_ranks,
    ],
)
def test_jobs_respect_session_broadcast_threshold(large_spark, odd_dir, plan_of, job):
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython", plan_of(job(large_spark, odd_dir))
    )
