"""Builders for small test tables. All names, addresses and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from votemart.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

BASE_TIME = datetime(2025, 3, 10, 12)
LATER_TIME = datetime(2025, 10, 5, 9)

Rows = Iterable[tuple | dict]


def create_arrow_table(ddl: str, rows: Rows) -> pa.Table:
    """Create an Arrow table from dicts or tuples, filling missing columns with null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, ddl.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, ddl: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_tables(directory: Path, **tables: Rows) -> str:
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(table.ddl, tables.pop(name, ())),
            directory / f"{name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(directory)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def users(*user_ids: int) -> list[tuple]:
    return [
        (user_id, f"user{user_id}", f"user{user_id}@example.com", BASE_TIME)
        for user_id in user_ids
    ]


def image(image_id: int, owner_id: int, category: int | None = None) -> tuple:
    return image_id, owner_id, category, f"{image_id}.jpg"


def votes(*vote_specs: Sequence) -> list[tuple]:
    """Build vote rows with sequential IDs from 1, given (image_id, user_id, value) and an optional timestamp."""
    return [
        (vote_id, *vote, BASE_TIME)[:5]
        for vote_id, vote in enumerate(vote_specs, start=1)
    ]


def make_edit(
    seq: int,
    kind: str,
    entity_id: int | None,
    new_category_id: int | None = None,
    edited_at: datetime = LATER_TIME,
) -> dict:
    return {
        "seq": seq,
        "kind": kind,
        f"{kind.split('_')[1]}_id": entity_id,
        "new_category_id": new_category_id,
        "edited_at": edited_at,
    }


def make_small_gallery() -> dict[str, list]:
    """Build a gallery with category tree 1 -> 2 -> {3, 4} and one voted image per leaf. Image 30 has no votes."""
    return {
        "users": users(7, 8, 9),
        "categories": [
            (1, "nature", None),
            (2, "animals", 1),
            (3, "birds", 2),
            (4, "fish", 2),
        ],
        "images": [image(10, 7, 3), image(20, 8, 4), image(30, 9)],
        "votes": votes((10, 7, 1), (10, 8, 1), (10, 9, -1), (20, 7, -1), (20, 8, -1)),
        "tags": [(1, "wild"), (2, "unseen"), (3, "unused")],
        "image_tags": [(10, 1), (20, 1), (30, 1), (30, 2)],
    }
