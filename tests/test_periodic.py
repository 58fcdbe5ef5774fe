from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.building import (
    LATER_TIME,
    BASE_TIME,
    collect_sorted_rows,
    make_small_gallery,
    votes,
)
from tests.checking import read_mart_contents, stored
from tests.comparing import assert_matches_sql
from votemart import Mart
from votemart.functions.grains import GRAINS
from votemart.operators.periodic import select_grain
from votemart.plans import periodic
from votemart.plans.common_sql import grain_query
from votemart.plans.layers import PERIODIC


@pytest.fixture(scope="module")
def odd_mart(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("mart"))
    periodic.category_metrics_periodic(spark, odd_dir, output_dir)
    return Mart(spark, odd_dir, output_dir)


@pytest.mark.parametrize("grain", GRAINS)
def test_slice_by_grain_and_year_matches_sql(spark, odd_mart, grain):
    slice_df = periodic.periodic_grain_slice(
        spark, odd_mart.input_dir, odd_mart.folder, grain=grain, year=2021
    )
    assert_matches_sql(
        slice_df.toArrow(), grain_query(grain, where="year = 2021"), odd_mart.input_dir
    )


@pytest.mark.parametrize("grain", ["year", "month+day"])
def test_select_grain_uses_null_dimensions_when_grain_column_is_missing(
    odd_mart, grain
):
    slice_df = select_grain(odd_mart.read(PERIODIC).drop("grain"), grain)
    assert_matches_sql(slice_df.toArrow(), grain_query(grain), odd_mart.input_dir)


def test_slice_prunes_partitions_by_grain_and_year(spark, odd_mart, capsys):
    periodic.periodic_grain_slice(
        spark, odd_mart.input_dir, odd_mart.folder, grain="hour"
    ).explain("formatted")
    (partition_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "= hour" in partition_filters and "= 2024" in partition_filters


def test_every_grain_sums_to_the_same_totals(odd_mart):
    totals_df = (
        odd_mart.read(PERIODIC)
        .groupBy("category_id", "grain")
        .agg(F.sum("total_votes").alias("votes"))
    )
    assert {
        count
        for _, _, count in totals_df.groupBy("category_id", "votes").count().collect()
    } == {19}


def test_backfill_drops_empty_buckets_and_preserves_other_year_partitions(
    spark, make_input, mart_dir
):
    prior_year_time = datetime(2024, 6, 1)
    tables = {
        **make_small_gallery(),
        "votes": votes(
            (10, 7, 1, prior_year_time),
            (20, 7, 1, prior_year_time),
            (20, 8, 1, BASE_TIME),
        ),
    }
    change_log = [
        (1, "DELETE", 20, 7, 1, prior_year_time, LATER_TIME),
        (2, "DELETE", 20, 8, 1, BASE_TIME, LATER_TIME),
    ]
    input_dir = make_input(**tables, vote_changes=change_log)
    original_files = set(
        periodic.category_metrics_periodic(spark, input_dir, mart_dir).inputFiles()
    )

    periodic.periodic_backfill_year(spark, input_dir, mart_dir, year=2024)
    periodic_df = Mart(spark, input_dir, mart_dir).read(PERIODIC)
    assert original_files & set(periodic_df.inputFiles()) == {
        path for path in original_files if "year=2025" in path
    }
    yearly_totals = collect_sorted_rows(
        periodic_df.filter("grain = 'year'"), "year", "category_id", "total_votes"
    )
    assert yearly_totals == [
        (2024, 1, 1),
        (2024, 2, 1),
        (2024, 3, 1),
        (2025, 1, 1),
        (2025, 2, 1),
        (2025, 4, 1),
    ]


def test_upsert_applies_corrections_to_individual_buckets_idempotently(
    spark, make_input, mart_dir
):
    def correction(seq, category_id, year, **dimensions):
        delta = {"d_pos": 1, "d_neg": 0, "d_tot": 1, "event_at": LATER_TIME}
        return {
            "seq": seq,
            "category_id": category_id,
            "year": year,
            **delta,
            **dimensions,
        }

    valid_rows = [
        correction(1, 3, 2025, month=3),
        correction(2, 3, 2025, quarter=1, hour=0),
    ]
    invalid_rows = [
        correction(3, 3, None),
        correction(4, 99, 2025),
        correction(5, 3, 2025, day_period="Night"),
    ]
    input_dir = make_input(
        **make_small_gallery(), periodic_deltas=valid_rows + invalid_rows
    )
    periodic.category_metrics_periodic(spark, input_dir, mart_dir)
    periodic.periodic_upsert(spark, input_dir, mart_dir, batches=1)

    periodic_df = Mart(spark, input_dir, mart_dir).read(PERIODIC)
    assert collect_sorted_rows(
        periodic_df.filter("grain IN ('month', 'other')"),
        "grain",
        "category_id",
        "total_votes",
    ) == [
        *(("month", 1, 5), ("month", 2, 5), ("month", 3, 4), ("month", 4, 2)),
        ("other", 3, 1),
    ]
    expected_rejections = [
        (3, "missing_year"),
        (4, "unknown_category"),
        (5, "invalid_day_period"),
    ]
    assert (
        stored(spark, mart_dir, "rejected_corrections", "seq", "reason")
        == expected_rejections
    )
    contents_before_rerun = read_mart_contents(spark, mart_dir)
    periodic.periodic_upsert(spark, input_dir, mart_dir, batches=2)
    assert read_mart_contents(spark, mart_dir) == contents_before_rerun
