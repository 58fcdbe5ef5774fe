"""Test report boundary conditions against manually computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.building import (
    LATER_TIME,
    BASE_TIME,
    make_edit,
    image,
    collect_sorted_rows,
    make_small_gallery,
    users,
    votes,
    write_tables,
)
from votemart.plans import (
    audience,
    changes,
    estimates,
    hierarchy,
    metrics,
    moves,
    periodic,
    quality,
    rankings,
    tags,
    trends,
)

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ONE_THIRD_SCORE = Decimal("33.33")


def bucket(seq, category_id, **dimensions):
    return {
        "seq": seq,
        "category_id": category_id,
        "year": 2025,
        "d_pos": 1,
        "d_neg": 0,
        "d_tot": 1,
        **dimensions,
    }


@pytest.fixture(scope="module")
def gallery(tmp_path_factory):
    """Write the small gallery plus a few rows per feed. Image 20 moves to category 3 (birds) between vote deletes."""
    return write_tables(
        tmp_path_factory.mktemp("gallery"),
        **make_small_gallery(),
        vote_changes=[
            (1, "DELETE", 20, 7, -1, BASE_TIME, LATER_TIME),
            (2, "INSERT", 20, 7, 1, LATER_TIME + HOUR, LATER_TIME + HOUR),
            *[(3, "DELETE", 20, 8, -1, BASE_TIME, LATER_TIME + 2 * HOUR)] * 2,
        ],
        catalog_edits=[
            make_edit(1, "move_image", 20, 3, LATER_TIME + HOUR),
            make_edit(2, "delete_image", 30),
            make_edit(3, "delete_category", 4),
        ],
        periodic_deltas=[
            bucket(1, 3, month=3),
            bucket(2, 3, month=3),
            bucket(3, 3, month=3, week_of_month=6),
            bucket(4, 3, quarter=1, hour=24),
            bucket(5, 3, quarter=1, hour=24),
        ],
        user_signups=[
            (1, 7, "new", "a@example.com"),
            (2, None, "new", "USER7@example.com"),
        ],
        vote_commands=[
            *[(1, "INSERT", 30, 7, 1, None, LATER_TIME)] * 2,
            (2, "INSERT", 10, 7, 1, None, LATER_TIME),
        ],
    )


@pytest.fixture(scope="module")
def seasons(tmp_path_factory):
    """Write two root categories, each upvoted in the same 2024 week. Root 1 gets more votes after three empty quarters."""
    monday = datetime(2024, 1, 8, 11, 59)
    feb_2025 = datetime(2025, 2, 3, 12)
    return write_tables(
        tmp_path_factory.mktemp("seasons"),
        categories=[(1, "land", None), (2, "sea", None), (3, "loop", 3)],
        images=[image(10, 7, 1), image(20, 7, 2), image(30, 7), image(40, 7, 3)],
        votes=votes(
            *(
                (10, 1, 1, monday),
                (20, 1, 1, monday + 6 * DAY),
                (10, 2, 1, feb_2025),
                (10, 3, -1, feb_2025),
            ),
            *(
                (10, 4, -1, feb_2025 + 60 * DAY),
                (30, 1, 1, feb_2025 + 90 * DAY),
                (40, 1, 1, feb_2025 + 90 * DAY),
            ),
        ),
    )


def test_tied_categories_share_top_weekly_rank(spark, seasons):
    top_categories = collect_sorted_rows(
        trends.top_categories_by_week(spark, seasons),
        "year",
        "week_of_year",
        "category_id",
        "week_rank",
    )
    assert top_categories == [(2024, 2, 1, 1), (2024, 2, 2, 1), (2025, 6, 1, 1)]


def test_empty_quarters_are_gap_filled_with_no_score_or_growth_baseline(spark, seasons):
    trend_df = trends.quarterly_engagement_trend(spark, seasons).filter(
        "category_id = 1"
    )
    assert collect_sorted_rows(
        trend_df.drop("category_id", "positive_votes", "negative_votes")
    ) == [
        (2024, 1, 1, 100, None, None, None),
        (2024, 2, 0, None, 1, None, -1.0),
        (2024, 3, 0, None, 0, None, None),
        (2024, 4, 0, None, 0, None, None),
        (2025, 1, 2, 0, 0, 1, None),
        (2025, 2, 1, -100, 2, 0, -0.5),
    ]


def test_score_history_extends_to_last_month_with_any_vote(spark, seasons):
    history_df = trends.category_score_history(spark, seasons).filter(
        "category_id = 1 AND month_start >= '2025-01-01'"
    )
    months = [
        (1, 0, 1, 100),
        (2, 2, 3, ONE_THIRD_SCORE),
        (3, 0, 3, ONE_THIRD_SCORE),
        (4, 1, 4, 0),
        (5, 0, 4, 0),
    ]
    expected = [(date(2025, month, 1), *measures) for month, *measures in months]
    assert (
        collect_sorted_rows(
            history_df, "month_start", "month_votes", "total_votes", "score"
        )
        == expected
    )


def test_morning_period_ends_at_noon(spark, seasons):
    overall_df = trends.peak_activity_time(spark, seasons).filter("root_id IS NULL")
    assert collect_sorted_rows(
        overall_df, "year", "dimension", "slot", "total_votes", "share"
    ) == [
        (2024, "day_period", "morning", 2, 1.0),
        (2024, "hour", "11", 2, 1.0),
        (2025, "day_period", "afternoon", 3, 1.0),
        (2025, "hour", "12", 3, 1.0),
    ]


def test_heatmap_is_dense_and_sunday_is_day_seven(spark, seasons):
    cells = collect_sorted_rows(
        trends.weekday_hour_heatmap(spark, seasons).filter("root_id = 2"),
        "day_of_week",
        "hour",
        "total_votes",
    )
    assert cells == [
        (day, hour, int((day, hour) == (7, 11)))
        for day in range(1, 8)
        for hour in range(24)
    ]


def test_coverage_audit_separates_uncategorised_votes_from_cyclic_category_votes(
    spark, seasons
):
    months = collect_sorted_rows(trends.vote_coverage_audit(spark, seasons))
    assert months == [
        (2024, 1, 2, 2, 0, 0),
        (2025, 2, 2, 2, 0, 0),
        (2025, 4, 1, 1, 0, 0),
        (2025, 5, 2, 0, 1, 1),
    ]


def test_spike_must_exceed_threshold_over_exact_lookback_window(spark, make_input):
    votes_per_day = {0: 70, 28: 10, 29: 10, 100: 9}
    vote_rows = [
        (10, 1_000 * day + user, 1, BASE_TIME + day * DAY)
        for day, count in votes_per_day.items()
        for user in range(count)
    ]
    source = make_input(
        categories=[(1, "all", None)], images=[image(10, 7, 1)], votes=votes(*vote_rows)
    )
    spikes = collect_sorted_rows(
        trends.category_vote_spikes(spark, source), "vote_date", "prior_votes", "ratio"
    )
    assert spikes == [(date(2025, 3, 10), 0, None), (date(2025, 4, 8), 10, 28.0)]


def test_tied_scores_share_rank_and_are_ordered_by_votes_then_id(spark, make_input):
    vote_rows = votes((3, 1, 1), (2, 1, 1), (4, 1, 1), (4, 2, 1), (1, 1, -1))
    categories = [(1, "all", None), (2, "some", 1)]
    source = make_input(
        categories=categories,
        images=[image(image_id, 7, 1 + image_id % 2) for image_id in range(5)],
        votes=vote_rows,
    )
    ranks = collect_sorted_rows(
        rankings.image_score_ranks(spark, source),
        "position",
        "image_id",
        "score_rank",
        "percentile",
    )
    assert ranks == [(1, 4, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1.0), (4, 1, 4, 0.25)]
    top_images = collect_sorted_rows(
        rankings.top_images_per_category(spark, source, count=3),
        "category_id",
        "position",
        "image_id",
    )
    assert top_images == [(1, 1, 4), (1, 2, 2), (1, 3, 3), (2, 1, 3), (2, 2, 1)]
    assert collect_sorted_rows(
        rankings.ordered_preview(spark, source, count=2), "id", "position"
    ) == [(0, 1), (1, 2)]


def test_unvoted_tags_score_zero_and_unvoted_images_sort_last(spark, gallery):
    top_rows = collect_sorted_rows(rankings.top_by_score(spark, gallery, count=1))
    assert top_rows == [("image", 10, 1, 3, ONE_THIRD_SCORE), ("tag", 2, 1, 0, 0)]
    tagged_images = collect_sorted_rows(
        tags.tagged_image_metrics(spark, gallery),
        "tag_id",
        "position",
        "image_id",
        "score",
    )
    assert tagged_images == [
        (1, 1, 10, ONE_THIRD_SCORE),
        (1, 2, 20, -100),
        (1, 3, 30, None),
        (2, 1, 30, None),
    ]


def test_tag_metrics_count_distinct_daily_voters_and_average_scores_per_subtree(
    spark, gallery
):
    assert collect_sorted_rows(tags.tag_daily_metrics(spark, gallery)) == [
        (1, BASE_TIME.date(), 5, 2, 3, -20, 2, 3)
    ]
    rollup_metrics = (2, Decimal("-33.34"))
    per_subtree = collect_sorted_rows(
        tags.tag_category_metrics(spark, gallery),
        "category_id",
        "image_count",
        "avg_score",
    )
    assert per_subtree == [
        (1, *rollup_metrics),
        (2, *rollup_metrics),
        (3, 1, ONE_THIRD_SCORE),
        (4, 1, -100),
    ]


def test_median_of_two_scores_is_lower_value(spark, gallery):
    quantiles = collect_sorted_rows(
        estimates.approx_score_quantiles(spark, gallery),
        "category_id",
        "voted_images",
        "p50",
        "p90",
    )
    assert quantiles == [
        (1, 2, -100, ONE_THIRD_SCORE),
        (2, 2, -100, ONE_THIRD_SCORE),
        (3, 1, ONE_THIRD_SCORE, ONE_THIRD_SCORE),
        (4, 1, -100, -100),
    ]


def test_subtree_summary_and_metrics_lookup(spark, gallery):
    summary_df = hierarchy.category_subtree_summary(spark, gallery)
    assert collect_sorted_rows(summary_df.drop("own_images", "subtree_images")) == [
        (1, 4, 2, 0, 5, None),
        (2, 3, 1, 0, 5, 1.0),
        (3, 1, 0, 3, 3, 0.6),
        (4, 1, 0, 2, 2, 0.4),
    ]
    lookup_rows = collect_sorted_rows(
        metrics.metrics_lookup(spark, gallery), "level", "id", "found", "total_votes"
    )
    assert lookup_rows == [
        ("category", 4, True, 2),
        ("image", 20, True, 2),
        ("image", 30, False, None),
    ]


def test_uploader_metrics_and_voter_profiles(spark, gallery):
    uploaders_df = audience.uploader_metrics(spark, gallery)
    assert collect_sorted_rows(
        uploaders_df,
        "user_id",
        "voted_images",
        "total_votes",
        "score",
        "self_votes",
        "voters",
    ) == [
        (7, 1, 3, ONE_THIRD_SCORE, 1, 3),
        (8, 1, 2, -100, 1, 2),
        (9, 0, 0, 0, 0, 0),
    ]
    # For users 7 and 8, the other votes on image 10 are tied, so theirs count as neither agreeing nor dissenting.
    profiles_df = audience.voter_profiles(spark, gallery)
    assert collect_sorted_rows(
        profiles_df, "user_id", "active_days", "agreeing_votes", "dissenting_votes"
    ) == [
        (7, 1, 1, 0),
        (8, 1, 1, 0),
        (9, 1, 0, 1),
    ]


def test_retention_uses_calendar_months_and_ignores_votes_before_signup_month(
    spark, make_input
):
    april = datetime(2025, 4, 1)
    vote_rows = votes(
        (1, 7, 1, april - TICK),
        (2, 7, 1, april),
        (3, 7, 1, april),
        (1, 8, 1, datetime(2025, 2, 28)),
    )
    cohorts_df = audience.voter_retention_cohorts(
        spark, make_input(users=users(7, 8), votes=vote_rows)
    )
    assert collect_sorted_rows(cohorts_df) == [
        (date(2025, 3, 1), 0, 2, 1, 1, 0.5),
        (date(2025, 3, 1), 1, 2, 1, 2, 0.5),
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(spark, make_input):
    times = [BASE_TIME, BASE_TIME + HOUR / 2, BASE_TIME + HOUR + TICK]
    source = make_input(
        votes=votes(*((image_id, 7, 1, time) for image_id, time in enumerate(times)))
    )
    sessions = collect_sorted_rows(
        audience.voting_sessions(spark, source),
        "session_no",
        "started_at",
        "ended_at",
        "total_votes",
    )
    assert sessions == [(1, times[0], times[1], 2), (2, times[2], times[2], 1)]


def test_early_reception_window_ends_after_exactly_168_hours(spark, make_input):
    vote_rows = votes(
        (1, 1, -1, BASE_TIME - TICK),
        (1, 2, 1, BASE_TIME),
        (1, 3, 1, BASE_TIME + 168 * HOUR - TICK),
        (1, 4, -1, BASE_TIME + 168 * HOUR),
    )
    source = make_input(
        images=[
            {"id": 1, "uploaded_at": BASE_TIME},
            {"id": 2, "uploaded_at": BASE_TIME},
            {"id": 3},
        ],
        votes=vote_rows,
    )
    assert collect_sorted_rows(audience.image_early_reception(spark, source)) == [
        (1, BASE_TIME, 2, 1, 100, -100),
        (2, None, 0, 0, None, None),
    ]


def test_dangling_node_reputation_is_redistributed_to_all_users(spark, make_input):
    source = make_input(
        users=users(1, 2), images=[image(5, 2)], votes=votes((5, 1, 1), (5, 2, 1))
    )
    ranks = dict(
        collect_sorted_rows(
            audience.uploader_reputation(spark, source, steps=1, damping=0.8)
        )
    )
    assert ranks == pytest.approx({1: 0.1 + 0.8 * 0.25, 2: 0.1 + 0.8 * (0.25 + 0.5)})


def test_history_tracks_changed_and_deleted_votes(spark, gallery):
    history_df = changes.vote_validity_history(spark, gallery).filter("image_id = 20")
    assert collect_sorted_rows(
        history_df,
        "user_id",
        "version",
        "value",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (7, 1, -1, None, LATER_TIME, False),
        (7, 2, 1, LATER_TIME + HOUR, None, True),
        (8, 1, -1, None, LATER_TIME + 2 * HOUR, False),
    ]
    assert collect_sorted_rows(changes.vote_reversals(spark, gallery)) == [
        (20, 2, 0, 1, 0, 1)
    ]
    restated_df = changes.closed_month_restatements(spark, gallery)
    assert collect_sorted_rows(
        restated_df,
        "category_id",
        "month",
        "reported_votes",
        "late_deletes",
        "restated_votes",
    ) == [
        (1, 3, 5, 2, 3),
        (2, 3, 5, 2, 3),
        (4, 3, 2, 2, 0),
    ]


def test_change_at_move_timestamp_is_attributed_to_new_category(spark, gallery):
    leaf_metrics_df = moves.category_metrics_under_moves(spark, gallery).filter(
        "category_id > 2"
    )
    assert collect_sorted_rows(
        leaf_metrics_df, "category_id", "positive_votes", "negative_votes"
    ) == [(3, 3, 0), (4, 0, 1)]


def test_incoming_buckets_are_matched_and_validated(spark, gallery):
    matched = collect_sorted_rows(
        periodic.periodic_bucket_match(spark, gallery), "seq", "total_votes"
    )
    assert matched == [(1, 3), (2, 3), (3, None), (4, None), (5, None)]
    assert collect_sorted_rows(quality.validate_periodic_domains(spark, gallery)) == [
        (3, "week_of_month", "6", True),
        (4, "hour", "24", False),
        (5, "hour", "24", False),
    ]
    duplicates = collect_sorted_rows(
        quality.validate_grain_uniqueness(spark, gallery),
        "grain",
        "row_count",
        "first_seq",
        "last_seq",
    )
    assert duplicates == [("month", 2, 1, 2)]


def test_unique_key_validation_uses_exact_match_and_ignores_duplicate_commands(
    spark, gallery
):
    conflicts = collect_sorted_rows(quality.validate_unique_keys(spark, gallery))
    assert conflicts == [
        ("user_id", "7", 1, 1),
        ("username", "new", 0, 2),
        ("vote_pair", "10:7", 1, 1),
    ]
