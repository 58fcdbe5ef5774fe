"""Tests that successive jobs on a shared mart apply each feed row exactly once and touch only the affected data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.building import (
    LATER_TIME,
    BASE_TIME,
    make_edit,
    create_df,
    image,
    collect_sorted_rows,
    make_small_gallery,
    users,
    votes,
)
from tests.checking import assert_layers_match_recomputation, read_mart_contents, stored
from tests.comparing import assert_matches_sql, get_reference_sql
from votemart import Mart
from votemart.operators.keysets import KeySet
from votemart.plans import (
    build,
    changes,
    deletes,
    layers,
    moves,
    periodic,
    tags,
    trends,
)
from votemart.plans import votes as commands
from votemart.plans.layers import IMAGE_METRICS, PERIODIC
from votemart.schemas import VOTE_CHANGES, VOTE_COMMANDS
from votemart.streaming import boards

OLD_TIME = datetime(2024, 6, 1)


def get_input_files(mart, table_name):
    return set(mart.read(table_name).inputFiles())


def make_correction(seq, category_id, year, **dimensions):
    delta = {"d_pos": 20, "d_neg": 0, "d_tot": 20, "event_at": LATER_TIME}
    return {"seq": seq, "category_id": category_id, "year": year, **delta, **dimensions}


def test_single_command_reads_one_vote_partition_without_rewriting_votes_or_other_years(
    spark, make_input, mart_dir
):
    vote_rows = [
        (image_id, user, 1, time)
        for image_id in range(20)
        for user, time in ((7, OLD_TIME), (8, BASE_TIME))
    ]
    tables = {
        "users": users(7, 8, 9),
        "categories": [(1, "all", None)],
        "votes": votes(*vote_rows),
    }
    input_dir = make_input(
        **tables, images=[image(image_id, 7, 1) for image_id in range(20)]
    )
    build.merge_votes(spark, input_dir, mart_dir)
    build.mart_initial_load(spark, input_dir, mart_dir, with_tags=False)
    mart_before = Mart(spark, input_dir, mart_dir)
    mart = Mart(spark, input_dir, mart_dir)

    commands.apply_commands(
        mart,
        create_df(
            spark, VOTE_COMMANDS.ddl, [(1, "DELETE", 5, 7, None, None, LATER_TIME)]
        ),
    )
    assert get_input_files(mart, "votes") == get_input_files(mart_before, "votes")
    unchanged_files = get_input_files(mart, PERIODIC) & get_input_files(
        mart_before, PERIODIC
    )
    assert unchanged_files == {
        path for path in get_input_files(mart_before, PERIODIC) if "year=2025" in path
    }
    assert (
        len(
            get_input_files(mart, IMAGE_METRICS)
            - get_input_files(mart_before, IMAGE_METRICS)
        )
        == 1
    )
    matched_df = layers.get_live_votes(
        mart,
        KeySet.of(
            create_df(spark, "image_id bigint, user_id bigint", [(5, 7), (5, 8)])
        ),
    )
    assert (
        len(set(matched_df.inputFiles()) & get_input_files(mart, "votes"))
        == 1
        < len(get_input_files(mart, "votes"))
    )
    assert collect_sorted_rows(matched_df, "image_id", "user_id") == [(5, 8)]

    live_votes = collect_sorted_rows(layers.get_live_votes(mart))
    assert (
        len(live_votes) == 39
        and collect_sorted_rows(build.merge_votes(spark, input_dir, mart_dir))
        == live_votes
    )
    assert not Mart(spark, input_dir, mart_dir).holds(layers.VOTE_OUTCOMES)


@pytest.mark.parametrize(
    "between", [None, moves.periodic_under_moves, deletes.delete_users_cascade]
)
def test_backfilled_changes_are_not_double_counted(
    spark, make_input, mart_dir, between
):
    change_log = [
        (1, "DELETE", 20, 7, 1, OLD_TIME, LATER_TIME),
        (2, "INSERT", 20, 9, -1, OLD_TIME, LATER_TIME),
        (3, "DELETE", 20, 8, 1, BASE_TIME, LATER_TIME),
    ]
    tables = {
        **make_small_gallery(),
        "votes": votes(
            (10, 7, 1, OLD_TIME), (20, 7, 1, OLD_TIME), (20, 8, 1, BASE_TIME)
        ),
    }
    input_dir = make_input(
        **tables,
        vote_changes=change_log,
        catalog_edits=[
            make_edit(1, "move_image", 20, 3),
            make_edit(2, "delete_user", 9),
        ],
    )
    periodic.periodic_backfill_year(spark, input_dir, mart_dir, year=2024)
    (between or periodic.periodic_backfill_year)(spark, input_dir, mart_dir)
    changes.periodic_incremental(spark, input_dir, mart_dir, batches=1)
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


def test_inserts_and_deletes_are_applied_exactly_once_across_jobs(
    spark, make_input, mart_dir
):
    operations = [
        ("DELETE", 10, 7),
        ("INSERT", 10, 7),
        ("INSERT", 20, 9),
        ("DELETE", 20, 9),
    ]
    feed = [
        (seq, *operation, -1, None, LATER_TIME)
        for seq, operation in enumerate(operations)
    ]
    input_dir = make_input(**make_small_gallery(), vote_commands=feed)
    expected = [(10, 7, -1), (10, 8, 1), (10, 9, -1), (20, 7, -1), (20, 8, -1)]

    def collect_live_votes(path):
        return collect_sorted_rows(
            layers.get_live_votes(Mart(spark, input_dir, path)),
            "image_id",
            "user_id",
            "value",
        )

    commands.apply_commands(
        Mart(spark, input_dir, mart_dir), create_df(spark, VOTE_COMMANDS.ddl, feed)
    )
    for job in (commands.vote_delete, commands.vote_insert):
        assert job(spark, input_dir, mart_dir).isEmpty()
        job(spark, input_dir, f"{mart_dir}-by-kind")
    assert (
        collect_live_votes(mart_dir)
        == collect_live_votes(f"{mart_dir}-by-kind")
        == expected
    )


def test_corrections_are_preserved_after_repair_backfill_and_other_category_deletes(
    spark, make_input, mart_dir
):
    feed = [make_correction(1, 3, 2025, month=3), make_correction(2, 4, 2025, month=3)]
    input_dir = make_input(
        **make_small_gallery(),
        periodic_deltas=feed,
        catalog_edits=[make_edit(1, "delete_category", 4)],
    )

    def collect_march_totals():
        leaf_metrics_df = (
            Mart(spark, input_dir, mart_dir)
            .read(PERIODIC)
            .filter("grain = 'month' AND category_id > 2")
        )
        return collect_sorted_rows(leaf_metrics_df, "category_id", "total_votes")

    periodic.category_metrics_periodic(spark, input_dir, mart_dir)
    periodic.periodic_upsert(spark, input_dir, mart_dir, batches=1)
    moves.repair_metrics(spark, input_dir, mart_dir)
    assert collect_march_totals() == [(3, 23), (4, 22)]
    periodic.periodic_backfill_year(spark, input_dir, mart_dir, year=2025)
    periodic.periodic_upsert(spark, input_dir, mart_dir, batches=1)
    assert collect_march_totals() == [(3, 23), (4, 22)]
    deletes.delete_categories_set_null(spark, input_dir, mart_dir)
    assert collect_march_totals() == [(3, 23)]


def test_late_changes_for_deleted_users_and_images_are_rejected(
    spark, make_input, mart_dir
):
    vote_keys = [(20, 9), (30, 7), (10, 404)]
    change_log = [
        (seq, "INSERT", *key, 1, LATER_TIME, LATER_TIME)
        for seq, key in enumerate(vote_keys)
    ]
    input_dir = make_input(
        **make_small_gallery(),
        vote_changes=change_log,
        catalog_edits=[make_edit(1, "delete_user", 9)],
    )
    deletes.catalog_deletes_apply(spark, input_dir, mart_dir)
    merged_df = changes.votes_merge_changes(spark, input_dir, mart_dir)
    assert collect_sorted_rows(merged_df, "image_id", "user_id") == [
        (10, 7),
        (10, 8),
        (10, 404),
        (20, 7),
        (20, 8),
    ]
    assert stored(spark, mart_dir, "rejected_changes", "seq", "reason") == [
        (0, "deleted_user"),
        (1, "deleted_image"),
    ]
    assert stored(spark, mart_dir, IMAGE_METRICS, "image_id", "total_votes") == [
        (10, 3),
        (20, 2),
    ]


def test_user_delete_cascades_to_votes_and_appended_outcomes(
    spark, make_input, mart_dir
):
    change_log = [
        (1, "DELETE", 10, 9, -1, BASE_TIME, LATER_TIME),
        (2, "INSERT", 20, 9, 1, LATER_TIME, LATER_TIME),
    ]
    input_dir = make_input(
        **make_small_gallery(),
        vote_changes=change_log,
        catalog_edits=[make_edit(1, "delete_user", 9)],
    )
    build.merge_votes(spark, input_dir, mart_dir)
    changes.image_metrics_incremental(spark, input_dir, mart_dir, batches=1)
    deletes.delete_users_cascade(spark, input_dir, mart_dir)
    assert all(
        (9,) not in stored(spark, mart_dir, table, "user_id")
        for table in ("votes", layers.VOTE_OUTCOMES)
    )
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


def test_staleness_is_measured_against_the_last_refresh(spark, make_input, mart_dir):
    input_dir = make_input(
        **make_small_gallery(),
        vote_changes=[(1, "DELETE", 10, 9, -1, BASE_TIME, LATER_TIME)],
    )
    expected_stale = [(1, 5, 4, Decimal("-33.34"), Decimal("0.00"))]
    tags.tag_stats_refresh(spark, input_dir, mart_dir)
    assert (
        collect_sorted_rows(tags.tag_stats_staleness(spark, input_dir, mart_dir))
        == expected_stale
    )
    changes.image_metrics_incremental(spark, input_dir, mart_dir, batches=1)
    assert (
        collect_sorted_rows(tags.tag_stats_staleness(spark, input_dir, mart_dir))
        == expected_stale
    )
    tags.tag_stats_refresh(spark, input_dir, mart_dir)
    assert tags.tag_stats_staleness(spark, input_dir, mart_dir).isEmpty()


def test_trends_on_built_mart_skip_vote_scan_and_end_at_latest_vote_overall(
    spark, make_input, mart_dir, capsys
):
    input_dir = make_input(
        **make_small_gallery(),
        vote_changes=[(1, "INSERT", 30, 7, 1, LATER_TIME, LATER_TIME)],
    )
    changes.periodic_incremental(spark, input_dir, mart_dir, batches=1)
    quarterly_df = trends.quarterly_engagement_trend(spark, input_dir, mart_dir)
    monthly_df = trends.category_score_history(spark, input_dir, mart_dir)
    for report_df in (quarterly_df, monthly_df):
        report_df.explain("formatted")
        assert "votes.parquet" not in capsys.readouterr().out
    assert collect_sorted_rows(
        quarterly_df.filter("category_id = 4"), "quarter", "total_votes"
    ) == [(1, 2), (2, 0), (3, 0), (4, 0)]
    assert collect_sorted_rows(monthly_df, "month_start")[-1] == (date(2025, 10, 1),)


def test_vote_bursts_on_existing_mart_match_reference_and_rewrite_only_affected_days(
    spark, odd_dir, mart_dir
):
    changes.image_metrics_incremental(spark, odd_dir, mart_dir, batches=1)
    alerts_df = boards.stream_vote_bursts(spark, odd_dir, mart_dir)
    assert_matches_sql(
        alerts_df.toArrow(), get_reference_sql(boards.stream_vote_bursts), odd_dir
    )

    mart = Mart(spark, odd_dir, mart_dir)
    next_year = LATER_TIME + timedelta(days=365)
    burst_rows = [
        (1_000 + user, "INSERT", 1, user, 1, next_year, next_year)
        for user in range(100, 110)
    ]
    changes.apply_changes(mart, create_df(spark, VOTE_CHANGES.ddl, burst_rows))
    assert set(alerts_df.inputFiles()) < get_input_files(mart, "vote_bursts")
    assert mart.read("vote_bursts").count() == alerts_df.count() + 2


def test_single_stream_updates_all_layers_and_boards(spark, make_input, mart_dir):
    change_log = [
        (user, "INSERT", 20, user, 1, LATER_TIME, LATER_TIME)
        for user in range(100, 110)
    ]
    input_dir = make_input(**make_small_gallery(), vote_changes=change_log)
    inbox = f"{mart_dir}-inbox"
    create_df(spark, VOTE_CHANGES.ddl, change_log).write.parquet(inbox)
    boards.stream_layers_and_boards(spark, input_dir, mart_dir, inbox=inbox)
    assert_layers_match_recomputation(spark, input_dir, mart_dir)
    contents_before = read_mart_contents(spark, mart_dir)
    for job in (
        boards.stream_tag_stats,
        boards.stream_weekly_leaders,
        boards.stream_vote_bursts,
    ):
        assert_matches_sql(
            job(spark, input_dir, mart_dir, inbox=inbox).toArrow(),
            get_reference_sql(job),
            input_dir,
        )
    assert read_mart_contents(spark, mart_dir) == contents_before
