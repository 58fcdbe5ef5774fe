"""Helpers for reading and validating the tables that jobs write to a mart."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.building import collect_sorted_rows
from tests.comparing import assert_equal_rows
from votemart import Mart
from votemart.operators.tallies import VERSION_COLUMNS, is_nonzero
from votemart.plans import layers, metrics_sql, periodic_sql

_RECOMPUTE_SQL = {
    layers.IMAGE_METRICS: metrics_sql.IMAGE_METRICS,
    layers.CATEGORY_METRICS: metrics_sql.CATEGORY_METRICS,
    layers.PERIODIC: f"SELECT * EXCLUDE (updated_at) FROM ({periodic_sql.CATEGORY_METRICS_PERIODIC})",
}


def _collect_as_arrow(dataframes: dict[str, DataFrame]) -> dict[str, pa.Table]:
    with ThreadPoolExecutor() as pool:
        return dict(
            zip(dataframes, pool.map(lambda df: df.toArrow(), dataframes.values()))
        )


def stored(
    spark: SparkSession, mart_dir: str, table_name: str, *columns: str
) -> list[tuple]:
    """Return a table's published rows, sorted, using a fresh reader."""
    return collect_sorted_rows(Mart(spark, "", mart_dir).read(table_name), *columns)


def read_mart_contents(spark: SparkSession, mart_dir: str) -> dict[str, list[str]]:
    """Return the sorted reprs of all published rows, keyed by table name."""
    mart = Mart(spark, "", mart_dir)
    tables = _collect_as_arrow({name: mart.read(name) for name in mart.names()})
    return {
        name: sorted(map(repr, table.to_pylist())) for name, table in tables.items()
    }


def assert_layers_match_recomputation(
    spark: SparkSession, input_dir: str, mart_dir: str
) -> None:
    """Assert each stored layer matches a SQL recomputation from live votes, ignoring update times and zeroed rows."""
    mart = Mart(spark, input_dir, mart_dir)
    layer_dfs = {
        layer: mart.read(layer).filter(is_nonzero()).drop(*VERSION_COLUMNS, "bucket_id")
        for layer in layers.list_stored_layers(mart)
    }
    source_dfs = {
        "votes": layers.get_live_votes(mart),
        "images": mart.read("images"),
        "categories": mart.read("categories"),
    }
    tables = _collect_as_arrow(layer_dfs | source_dfs)
    assert layer_dfs
    with duckdb.connect() as connection:
        for name in source_dfs:
            connection.register(name, tables[name])
        for layer in layer_dfs:
            assert_equal_rows(tables[layer], _RECOMPUTE_SQL[layer], connection)
