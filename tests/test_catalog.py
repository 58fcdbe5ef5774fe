"""Deletes and moves keep the mart's tables and aggregate layers consistent."""

from decimal import Decimal

from tests.building import (
    LATER_TIME,
    BASE_TIME,
    make_edit,
    create_df,
    collect_sorted_rows,
    make_small_gallery,
)
from tests.checking import assert_layers_match_recomputation, read_mart_contents, stored
from votemart import Mart
from votemart.functions.scoring import MEASURES
from votemart.operators.constraints import violations
from votemart.plans import catch_up, deletes, layers, moves
from votemart.plans.periodic import category_metrics_periodic
from votemart.plans.votes import apply_commands
from votemart.schemas import STORED_TABLES, VOTE_COMMANDS


def test_image_delete_updates_category_metrics(spark, make_input, mart_dir):
    input_dir = make_input(
        **make_small_gallery(),
        catalog_edits=[make_edit(1, "delete_image", 20), make_edit(2, "delete_user", 7)]
    )
    deletes.delete_images_cascade(spark, input_dir, mart_dir)
    remaining = (3, 2, 1, Decimal("33.33"))
    assert stored(spark, mart_dir, "image_metrics", "image_id", *MEASURES) == [
        (10, *remaining)
    ]
    category_metrics = stored(
        spark, mart_dir, "category_metrics", "category_id", *MEASURES
    )
    assert category_metrics == [
        (1, *remaining),
        (2, *remaining),
        (3, *remaining),
        (4, 0, 0, 0, 0),
    ]
    assert stored(spark, mart_dir, "image_tags") == [(10, 1), (30, 1), (30, 2)]
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


def test_applies_all_delete_types_in_one_batch(large_spark, make_input, mart_dir):
    spark = large_spark
    requests = [
        ("delete_user", 7),
        ("delete_image", 10),
        ("delete_category", 2),
        ("delete_tag", 2),
    ]
    input_dir = make_input(
        **make_small_gallery(),
        catalog_edits=[make_edit(seq, *request) for seq, request in enumerate(requests)]
    )
    category_metrics_periodic(spark, input_dir, mart_dir)
    deletes.catalog_deletes_apply(spark, input_dir, mart_dir)

    assert stored(spark, mart_dir, "votes", "image_id", "user_id") == [(20, 8)]
    assert stored(spark, mart_dir, "retractions", "vote_id", "op") == [
        (vote_id, "DELETE") for vote_id in (1, 2, 3, 4)
    ]
    assert stored(spark, mart_dir, "categories", "id", "parent_id") == [
        (1, None),
        (3, None),
        (4, None),
    ]
    assert (
        collect_sorted_rows(violations(Mart(spark, "", mart_dir).read, STORED_TABLES))
        == []
    )
    assert_layers_match_recomputation(spark, input_dir, mart_dir)

    before = read_mart_contents(spark, mart_dir)
    assert deletes.catalog_deletes_apply(spark, input_dir, mart_dir).isEmpty()
    assert read_mart_contents(spark, mart_dir) == before


def test_late_command_does_not_restore_deleted_user_vote(spark, make_input, mart_dir):
    input_dir = make_input(
        **make_small_gallery(), catalog_edits=[make_edit(1, "delete_user", 9)]
    )

    def apply_batch(*commands):
        apply_commands(
            Mart(spark, input_dir, mart_dir),
            create_df(spark, VOTE_COMMANDS.ddl, commands),
        )

    apply_batch(
        (1, "INSERT", 20, 9, 1, None, LATER_TIME),
        (3, "INSERT", 20, 9, -1, None, LATER_TIME),
    )
    affected_images_df = deletes.delete_users_cascade(spark, input_dir, mart_dir)
    assert collect_sorted_rows(
        affected_images_df, "image_id", "removed_votes", "total_votes"
    ) == [(10, 1, 2), (20, 1, 2)]
    apply_batch((2, "DELETE", 20, 9, None, None, LATER_TIME))
    assert (9,) not in stored(spark, mart_dir, "votes", "user_id")
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


def test_image_move_transfers_votes_in_every_layer(spark, make_input, mart_dir):
    edits = [
        make_edit(1, "move_image", 10, None),
        make_edit(2, "move_image", 10, 4),
        make_edit(3, "move_image", 10, 404),
    ]
    input_dir = make_input(**make_small_gallery(), catalog_edits=edits)
    category_metrics_periodic(spark, input_dir, mart_dir)
    deltas_df = moves.category_metrics_apply_delta(spark, input_dir, mart_dir)
    assert collect_sorted_rows(deltas_df, "category_id", "d_tot", "total_votes") == [
        (3, -3, 0),
        (4, 3, 5),
    ]
    assert stored(spark, mart_dir, "images", "id", "category_id") == [
        (10, 4),
        (20, 4),
        (30, None),
    ]
    assert_layers_match_recomputation(spark, input_dir, mart_dir)

    before = read_mart_contents(spark, mart_dir)
    assert moves.category_metrics_apply_delta(spark, input_dir, mart_dir).isEmpty()
    assert read_mart_contents(spark, mart_dir) == before


def test_cyclic_category_move_is_reported_and_drift_is_repaired(
    spark, make_input, mart_dir
):
    input_dir = make_input(
        **make_small_gallery(), catalog_edits=[make_edit(1, "move_category", 2, 3)]
    )
    assert moves.repair_metrics(spark, input_dir, mart_dir).isEmpty()
    closure_changes = collect_sorted_rows(
        moves.category_moves_apply(spark, input_dir, mart_dir)
    )
    assert closure_changes == [
        (2, 1, "lost"),
        (2, 3, "gained"),
        (3, 1, "lost"),
        (4, 1, "lost"),
        (4, 3, "gained"),
    ]
    assert stored(spark, mart_dir, "category_cycles") == [
        (2, 2, 2, 0),
        (3, 2, 2, 0),
        (4, 2, 2, 1),
    ]

    drift = collect_sorted_rows(
        moves.repair_metrics(spark, input_dir, mart_dir, verify=True),
        "side",
        "id",
        "total_votes",
    )
    assert drift == [("rebuilt", 3, 5), ("stored", 1, 5), ("stored", 3, 3)]
    assert moves.repair_metrics(spark, input_dir, mart_dir).isEmpty()


def test_catch_up_applies_edits_in_order_and_quarantines_invalid_records(
    spark, make_input, mart_dir
):
    requests = [
        ("move_image", 10, 4),
        ("delete_user", 9),
        ("move_image", 30, 3),
        ("delete_tag", 2),
    ]
    requests += [
        ("delete_category", 3),
        ("move_image", 20, 3),
        ("move_category", 4, 1),
        ("move_user", 7),
    ]
    change_log = [
        (1, "INSERT", 10, 7, -1, LATER_TIME, LATER_TIME),
        (2, "INSERT", 20, 404, 1, LATER_TIME, LATER_TIME),
    ]
    change_log += [
        (3, "DELETE", 20, 8, -1, BASE_TIME, LATER_TIME),
        (4, "INSERT", 20, 9, 1, LATER_TIME, LATER_TIME),
    ]
    edits = [make_edit(seq, *request) for seq, request in enumerate(requests)]
    input_dir = make_input(
        **make_small_gallery(), vote_changes=change_log, catalog_edits=edits
    )

    result_df = catch_up.mart_catch_up(spark, input_dir, mart_dir)
    assert collect_sorted_rows(
        result_df, "level", "id", "month", "positive_votes", "negative_votes"
    ) == [
        *(("category", 1, None, 1, 2), ("category", 4, None, 1, 2)),
        *(("image", 10, None, 1, 1), ("image", 20, None, 0, 1)),
        *(
            ("month", 1, 3, 1, 1),
            ("month", 1, 10, 0, 1),
            ("month", 4, 3, 1, 1),
            ("month", 4, 10, 0, 1),
        ),
        ("tag", 1, None, 1, 2),
    ]
    expected_skipped = [
        (2, "unknown_subject"),
        (5, "unknown_target"),
        (7, "unsupported_kind"),
    ]
    assert stored(spark, mart_dir, "skipped_edits", "seq", "reason") == expected_skipped
    assert stored(spark, mart_dir, "rejected_changes", "seq", "reason") == [
        (2, "unknown_user"),
        (4, "deleted_user"),
    ]
    mart = Mart(spark, "", mart_dir)
    assert (
        collect_sorted_rows(violations(layers.make_table_reader(mart), STORED_TABLES))
        == []
    )
    assert_layers_match_recomputation(spark, input_dir, mart_dir)

    catch_up.mart_catch_up(spark, input_dir, mart_dir, batches=1)
    assert Mart(spark, input_dir, mart_dir).release_no == mart.release_no == 3
