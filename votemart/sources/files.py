"""Lossless export and import of the stored tables as CSV, JSON Lines and Parquet.

In CSV, null is an unquoted empty field and an empty string is ``""``, as in most database exports. No sentinel value
or escape sequence represents null, so every string round-trips.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from votemart.functions.calendar import timestamp_ntz_literal
from votemart.schemas import Table
from votemart.session import materialize_with_count

FORMATS = ("csv", "json", "parquet")

_CORRUPT_RECORD_COLUMN = "_unreadable"
_TIMESTAMP_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_PARSE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class LoadResult:
    """The typed ``rows`` of an export, plus the ``file`` and raw ``record`` of each corrupt record in ``unreadable``.

    ``count`` is the total number of parsed and corrupt records.
    """

    rows: DataFrame
    unreadable: DataFrame
    count: int


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )


def export_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new directory at ``path``."""
    _check_format(file_format)
    if file_format == "csv":
        df.write.options(**_CSV_DIALECT, **_TIMESTAMP_WRITE_OPTIONS).csv(path)
    elif file_format == "json":
        df.write.options(ignoreNullFields="false", **_TIMESTAMP_WRITE_OPTIONS).json(
            path
        )
    else:
        df.write.parquet(path)


def _default_value(table: Table, column: str, now: datetime) -> Column:
    if column in table.defaults_to_now:
        return timestamp_ntz_literal(now)
    return lit(0 if column in table.defaults_to_zero else None).cast(
        table.types[column]
    )


def _build_read_schema(table: Table, columns: Sequence[str]) -> str:
    return ", ".join(
        [
            *(f"{column} {table.types[column]}" for column in columns),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )


def _parse_csv(
    spark: SparkSession, path: str, table: Table, now: datetime
) -> DataFrame:
    """Parse CSV files, detecting the columns present, their order and the line ending from the header."""
    (header,) = spark.read.text(path, lineSep="\n").first() or [",".join(table.columns)]
    columns = [name.strip('"\r') for name in header.split(",")]
    if not set(columns) <= set(table.columns):
        raise ValueError(
            f"the header {columns} of {path} doesn't fit the table {table.name}"
        )
    options = {
        **_CSV_DIALECT,
        **_PARSE_OPTIONS,
        "lineSep": "\r\n" if header.endswith("\r") else "\n",
        "multiLine": "true",
        "enforceSchema": "false",
        # Spark also reads a quoted "" as null unless nullValue is set to some other string.
        "nullValue": uuid.uuid4().hex,
    }
    records = (
        spark.read.schema(_build_read_schema(table, columns))
        .options(**options)
        .csv(path)
    )
    defaults = {
        column: _default_value(table, column, now)
        for column in table.columns
        if column not in columns
    }
    return records.withColumns({**defaults, "file": col("_metadata.file_path")})


def _parse_json(
    spark: SparkSession, path: str, table: Table, now: datetime
) -> DataFrame:
    """Parse JSON Lines from raw text, because Spark's JSON reader can't distinguish a missing field from a null."""
    line = col("value")
    records = spark.read.text(path).filter(trim(line) != "")
    records = records.select(
        from_json(line, _build_read_schema(table, table.columns), _PARSE_OPTIONS).alias(
            "record"
        ),
        json_object_keys(line).alias("fields"),
        line.alias("line"),
        col("_metadata.file_path").alias("file"),
    )
    values = {column: col("record")[column] for column in table.columns}
    for column in (*table.defaults_to_now, *table.defaults_to_zero):
        is_present = array_contains("fields", column)
        values[column] = when(is_present, values[column]).otherwise(
            _default_value(table, column, now)
        )
    is_corrupt = (
        col("fields").isNull() | col("record")[_CORRUPT_RECORD_COLUMN].isNotNull()
    )
    return records.withColumns(
        {**values, _CORRUPT_RECORD_COLUMN: when(is_corrupt, col("line"))}
    )


def _parse_parquet(
    spark: SparkSession, path: str, table: Table, now: datetime
) -> DataFrame:
    """Read Parquet files and cast their columns to the declared types, marking rows with a failed cast as corrupt."""
    records = spark.read.parquet(path)
    casts = {
        column: col(column).try_cast(dtype)
        for column, dtype in table.types.items()
        if column in records.columns
    }
    defaults = {
        column: _default_value(table, column, now)
        for column in table.columns
        if column not in casts
    }
    cast_failed = reduce(
        or_,
        (isnotnull(column) & value.isNull() for column, value in casts.items()),
        lit(False),
    )
    corrupt_record = when(cast_failed, to_json(struct(*records.columns)))
    return records.withColumns(
        {
            **casts,
            **defaults,
            "file": col("_metadata.file_path"),
            _CORRUPT_RECORD_COLUMN: corrupt_record,
        }
    )


def load_files(
    spark: SparkSession, path: str, file_format: str, table: Table, now: datetime
) -> LoadResult:
    """Parse an export once, using the declared schema of ``table``.

    Missing timestamps default to ``now``, missing measures to 0 and all other missing values to null. Explicit nulls
    are preserved.
    """
    _check_format(file_format)
    parse = {"csv": _parse_csv, "json": _parse_json, "parquet": _parse_parquet}[
        file_format
    ]
    source_file = when(isnotnull(_CORRUPT_RECORD_COLUMN), col("file")).alias("file")
    records, count = materialize_with_count(
        parse(spark, path, table, now).select(
            *table.columns, source_file, _CORRUPT_RECORD_COLUMN
        )
    )
    return LoadResult(
        rows=records.filter(isnull(_CORRUPT_RECORD_COLUMN)).select(*table.columns),
        unreadable=records.filter(isnotnull(_CORRUPT_RECORD_COLUMN)).select(
            "file", col(_CORRUPT_RECORD_COLUMN).alias("record")
        ),
        count=count,
    )
