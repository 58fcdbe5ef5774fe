"""Readers for the input tables, each stored as one Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votemart.schemas import INPUT_TABLES, Table


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a table in the input directory."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    if name not in INPUT_TABLES:
        raise LookupError(
            f"{name!r} is neither an input table nor published in the mart"
        )
    return spark.read.schema(INPUT_TABLES[name].ddl).parquet(
        table_path(input_dir, name)
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``."""
    return spark.read.schema(table.ddl).parquet()
