"""Exported tables round-trip without data loss."""

from datetime import datetime
from itertools import product

import pytest

from tests.building import BASE_TIME, create_df, collect_sorted_rows
from tests.checking import stored
from votemart.defaults import RUN_TIME
from votemart.plans.transfer import export_table, load_table

SPECIAL_STRINGS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "\t",
    "\n",
    "\r",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "N",
    "😀",
]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_special_characters(
    spark, make_input, tmp_path, file_format
):
    texts = [
        None,
        "NULL",
        "null",
        "long " * 30_000,
        *map("".join, product(SPECIAL_STRINGS, repeat=3)),
    ]
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    images = [
        (-index, 2**62, None, text or "", text, text, timestamps[index % 4])
        for index, text in enumerate(texts)
    ]
    export_dir = str(tmp_path / "export")
    export_table(
        spark,
        make_input(images=images),
        table="images",
        to=export_dir,
        file_format=file_format,
    )
    assert (
        collect_sorted_rows(
            load_table(spark, export_dir, table="images", file_format=file_format)
        )
        == images[::-1]
    )


def test_json_defaults_only_omitted_timestamps_and_quarantines_malformed_records(
    spark, tmp_path, mart_dir
):
    # Synthetic records; the last four are intentionally malformed.
    valid = [
        '{"id": 1}',
        '{"id": 2, "created_at": null}',
        '{"id": 3, "created_at": "2025-03-10T12:00:00"}',
        "",
    ]
    malformed = ['{"id": "four"}', '{"id": 5, "created_at": "soon"}', '{"id": 6', "[7]"]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "users.json").write_text("\n".join(valid + malformed))
    loaded_df = load_table(
        spark, str(tmp_path / "export"), mart_dir, table="users", file_format="json"
    )
    assert collect_sorted_rows(loaded_df, "id", "created_at") == [
        (1, RUN_TIME),
        (2, None),
        (3, BASE_TIME),
    ]
    assert stored(spark, mart_dir, "unreadable_users", "record") == sorted(
        zip(malformed)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_maps_columns_by_header_and_quarantines_malformed_records(
    spark, tmp_path, mart_dir, line_end
):
    # Synthetic records; the last two are intentionally malformed.
    lines = [
        "username,id,email",
        'ann,1,""',
        "bo,2,",
        "cy,three,cy@example.com",
        "di,4",
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "users.csv").write_bytes(line_end.join(lines).encode())
    loaded_df = load_table(spark, str(tmp_path / "export"), mart_dir, table="users")
    assert collect_sorted_rows(loaded_df) == [
        (1, "ann", "", RUN_TIME),
        (2, "bo", None, RUN_TIME),
    ]
    assert [
        record.strip()
        for (record,) in stored(spark, mart_dir, "unreadable_users", "record")
    ] == lines[3:]
    with pytest.raises(ValueError, match="doesn't fit"):
        load_table(spark, str(tmp_path / "export"), table="tags")


def test_parquet_type_mismatches_are_cast_or_quarantined(spark, tmp_path, mart_dir):
    export_dir = str(tmp_path / "export")
    create_df(
        spark, "value bigint, id int, image_id string", [(1, 1, "10"), (2**20, 2, "10")]
    ).write.parquet(export_dir)
    loaded_df = load_table(
        spark, export_dir, mart_dir, table="votes", file_format="parquet"
    )
    assert collect_sorted_rows(loaded_df) == [(1, 10, None, 1, RUN_TIME)]
    assert stored(spark, mart_dir, "unreadable_votes", "record") == [
        ('{"value":1048576,"id":2,"image_id":"10"}',)
    ]
