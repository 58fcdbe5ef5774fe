from datetime import datetime
from decimal import Decimal

import pytest

from tests.building import (
    BASE_TIME,
    image,
    collect_sorted_rows,
    make_small_gallery,
    users,
)
from tests.checking import read_mart_contents, stored
from votemart import Mart
from votemart.functions.scoring import MEASURES
from votemart.operators.constraints import BatchRejectedError
from votemart.plans import metrics, trends
from votemart.plans.build import mart_initial_load, rebuild_all_metrics
from votemart.plans.tags import tag_stats_refresh

BIRDS = (3, 2, 1, Decimal("33.33"))
FISH = (2, 0, 2, Decimal("-100.00"))
BOTH = (5, 2, 3, Decimal("-20.00"))


def test_initial_load_publishes_all_layers_in_one_release_and_is_idempotent(
    spark, make_input, mart_dir
):
    source = make_input(**make_small_gallery())
    mart_initial_load(spark, source, mart_dir)
    assert Mart(spark, source, mart_dir).release_no == 1
    assert stored(spark, mart_dir, "image_metrics", "image_id", *MEASURES) == [
        (10, *BIRDS),
        (20, *FISH),
    ]
    subtree_metrics = [(1, *BOTH), (2, *BOTH), (3, *BIRDS), (4, *FISH)]
    assert (
        stored(spark, mart_dir, "category_metrics", "category_id", *MEASURES)
        == subtree_metrics
    )
    assert stored(
        spark, mart_dir, "category_metrics_periodic", "category_id", *MEASURES
    ) == sorted(subtree_metrics * 19)
    assert stored(
        spark,
        mart_dir,
        "tag_stats",
        "tag_name",
        "image_count",
        "total_votes",
        "avg_score",
    ) == [
        ("unseen", 1, 0, Decimal("0.00")),
        ("wild", 3, 5, Decimal("-33.34")),
    ]
    assert stored(spark, mart_dir, "violations") == []

    initial_contents = read_mart_contents(spark, mart_dir)
    mart_initial_load(spark, source, mart_dir)
    assert read_mart_contents(spark, mart_dir) == initial_contents

    for report in (
        metrics.category_metrics,
        trends.top_categories_by_week,
        trends.weekday_hour_heatmap,
    ):
        mart_report_df = report(spark, source, mart_dir)
        assert not any("votes.parquet" in path for path in mart_report_df.inputFiles())
        assert collect_sorted_rows(mart_report_df) == collect_sorted_rows(
            report(spark, source)
        )


def test_initial_load_reports_all_violation_types_and_can_skip_tags(
    spark, make_input, mart_dir
):
    source = make_input(
        users=[*users(1), (2, "user1", None), (3, "n" * 51, "three@example.com")],
        images=[image(10, 1, category=5)],
        votes=[(1, 10, 1, 1, BASE_TIME), (2, 10, 1, 0, BASE_TIME)],
        image_tags=[(10, 404)],
    )
    with pytest.raises(BatchRejectedError):
        mart_initial_load(spark, source, mart_dir, fail_on_violation=True)
    assert Mart(spark, source, mart_dir).names() == []

    summary_df = mart_initial_load(spark, source, mart_dir, with_tags=False)
    assert collect_sorted_rows(summary_df) == [
        ("category", 0, 0, 0, 0),
        ("image", 1, 2, 1, 0),
        ("periodic", 0, 0, 0, 0),
    ]
    assert stored(spark, mart_dir, "violations") == [
        ("duplicate", "users.username", "user1", 2),
        ("duplicate", "votes.image_id+user_id", "10:1", 2),
        ("not_allowed", "votes.value", "10:1", 1),
        ("orphan", "images.category_id", "5", 1),
        ("required", "users.email", "2", 1),
        ("too_long", "users.username", "3", 1),
    ]


def test_rebuild_replaces_corrupt_metrics_and_leaves_tag_stats_stale_until_refresh(
    spark, make_input, mart_dir
):
    source = make_input(**make_small_gallery())
    expected = collect_sorted_rows(rebuild_all_metrics(spark, source, mart_dir))
    mart = Mart(spark, source, mart_dir)
    with mart.release() as release:
        for table in ("image_metrics", "category_metrics"):
            release.write(
                table,
                mart.read(table).replace(
                    {2: 999, 3: 999, 5: 999}, subset=["total_votes"]
                ),
            )
    stale_tag_stats = collect_sorted_rows(tag_stats_refresh(spark, source, mart_dir))
    assert [row[3] for row in stale_tag_stats] == [1998, 0]

    assert collect_sorted_rows(rebuild_all_metrics(spark, source, mart_dir)) == expected
    assert stored(spark, mart_dir, "tag_stats") == stale_tag_stats
    refreshed_df = tag_stats_refresh(
        spark, source, mart_dir, run_time=datetime(1970, 1, 2)
    )
    refreshed_rows = collect_sorted_rows(
        refreshed_df.selectExpr(
            "total_votes", "unix_seconds(last_refreshed) AS seconds"
        )
    )
    assert refreshed_rows == [(0, 86_400), (5, 86_400)]
