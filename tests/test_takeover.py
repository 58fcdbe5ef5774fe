"""Tests for importing metric tables and corrections from external systems."""

import json
from decimal import Decimal

from tests.building import create_df, collect_sorted_rows, make_small_gallery
from tests.checking import stored
from votemart import Mart
from votemart.defaults import RUN_TIME, SNAPSHOT_TIME
from votemart.plans import takeover
from votemart.plans.build import rebuild_all_metrics
from votemart.plans.transfer import load_table
from votemart.schemas import IMAGE_CORRECTIONS


def test_metric_import_applies_defaults_and_reconciles_against_votes(
    spark, make_input, mart_dir, tmp_path
):
    measures = {"total_votes": 2, "negative_votes": 2, "score": -100}
    march = {"year": 2025, "month": 3}
    # Synthetic exports with one deliberately malformed record.
    exports = {
        "image_metrics": [
            {"image_id": 20, **measures},
            {"image_id": 30},
            {"image_id": 404},
            {"image_id": 10, "score": None},
        ],
        "category_metrics": [
            {"category_id": 3},
            {"category_id": 4, **measures, "score": 7},
            *[{"category_id": 1}] * 2,
            "{",
        ],
        "category_metrics_periodic": [
            {"category_id": 4, **march, **measures},
            {"category_id": 3, **march, "score": None},
            {"category_id": 3, "year": 2025, "month": 13},
            {"category_id": 3},
        ],
    }
    for table, records in exports.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "rows.json").write_text("\n".join(map(json.dumps, records)))

    loaded_df = takeover.import_metric_tables(
        spark, make_input(**make_small_gallery()), mart_dir, exports=str(tmp_path)
    )
    assert collect_sorted_rows(loaded_df) == [
        ("category", 3, None, None, 0, 0, 0, 0, RUN_TIME, False),
        ("category", 4, None, None, 2, 0, 2, 7, RUN_TIME, True),
        ("image", 20, None, None, 2, 0, 2, -100, RUN_TIME, True),
        ("image", 30, None, None, 0, 0, 0, 0, RUN_TIME, True),
        ("month", 3, 2025, 3, 0, 0, 0, None, RUN_TIME, False),
        ("month", 4, 2025, 3, 2, 0, 2, -100, RUN_TIME, True),
    ]
    assert [
        [reason for (reason,) in stored(spark, mart_dir, f"rejected_{table}", "reason")]
        for table in exports
    ] == [
        ["missing_value", "unknown_image_id"],
        ["duplicate", "duplicate"],
        ["invalid_month", "missing_value"],
    ]
    mart = Mart(spark, "", mart_dir)
    assert (mart.release_no, mart.rows_written("unreadable_category_metrics")) == (1, 1)
    drift_df = mart.read("imported_metrics_drift")
    assert collect_sorted_rows(drift_df.filter("level = 'image'"), "side", "id") == [
        ("rebuilt", 10)
    ]
    assert collect_sorted_rows(
        drift_df.filter("level = 'category' AND id = 4"), "side", "score"
    ) == [("rebuilt", -100), ("stored", 7)]
    assert (
        drift_df.filter("level = 'periodic' AND side = 'rebuilt'").count() == 4 * 19 - 1
    )


def test_loading_metric_table_from_csv_defaults_missing_measures(
    spark, make_input, mart_dir, tmp_path
):
    mart = Mart(spark, make_input(**make_small_gallery()), mart_dir)
    with mart.release() as release:
        release.write("images", mart.read("images"))
    (tmp_path / "export.csv").write_text("image_id,total_votes\n10,3\n")
    loaded_df = load_table(
        spark, str(tmp_path / "export.csv"), mart_dir, table="image_metrics"
    )
    assert collect_sorted_rows(loaded_df) == [(10, 3, 0, 0, 0, RUN_TIME)]


def test_image_corrections_roll_up_once_per_ancestor_and_reapply_after_rebuild(
    spark, make_input, mart_dir, tmp_path
):
    input_dir = make_input(**make_small_gallery())
    corrections_dir = str(tmp_path / "corrections")
    corrections = [*[(1, 10, -2, 30, None)] * 2, (2, 30, 5, 5, 0), (3, None, 1, 1, 1)]
    create_df(spark, IMAGE_CORRECTIONS.ddl, corrections).write.parquet(corrections_dir)
    ancestor_metrics = (3, 32, 3, Decimal("966.67"), RUN_TIME)
    expected = [
        (1, *ancestor_metrics),
        (2, *ancestor_metrics),
        (3, 1, 32, 1, None, RUN_TIME),
        (4, 2, 0, 2, -100, SNAPSHOT_TIME),
    ]
    for should_rebuild in (True, False, True):
        if should_rebuild:
            rebuild_all_metrics(spark, input_dir, mart_dir, run_time=SNAPSHOT_TIME)
        assert (
            collect_sorted_rows(
                takeover.correct_category_metrics(
                    spark, input_dir, mart_dir, corrections=corrections_dir
                )
            )
            == expected
        )
    assert stored(spark, mart_dir, "image_metrics", "image_id", "total_votes") == [
        (10, 3),
        (20, 2),
    ]
