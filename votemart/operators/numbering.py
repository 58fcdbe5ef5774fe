"""Assign row numbers and surrogate ids without moving a table, or one large group, into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from votemart.operators.frames import union_all
from votemart.session import materialize

SortOrder = Sequence[str | Column]


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort, adding the partition id (``_range``) and a ``_serial`` that is consecutive within it.

    Range bounds are sampled, so the result is materialized to give every consumer the same partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_cols))


def _get_range_sizes(partitioned: DataFrame, *group_cols: str) -> DataFrame:
    return partitioned.groupBy(*group_cols, "_range").agg(
        F.min("_serial").alias("_first"), count("*").alias("_size")
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Number all rows consecutively from ``after + 1``. ``order_by`` must have no ties."""
    partitioned = _range_partition_and_sort(df, order_by)
    sizes = sorted(_get_range_sizes(partitioned).collect())
    starts = accumulate((size for _, _, size in sizes), initial=after + 1)
    offset_by_partition = {
        index: start - first for (index, first, _), start in zip(sizes, starts)
    }
    offsets = lit(
        [
            offset_by_partition.get(index, 0)
            for index in range(max(offset_by_partition, default=0) + 1)
        ]
    )
    return partitioned.withColumn(
        output_col, col("_serial") + offsets[col("_range")]
    ).drop("_range", "_serial")


def add_row_numbers_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number rows from 1 for each non-null value of ``group_col``. Large groups can span multiple partitions."""
    partitioned = _range_partition_and_sort(df, [group_col, *order_by])
    rows_before = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - col("_size")
    offsets = _get_range_sizes(partitioned, group_col).select(
        group_col, "_range", (rows_before + 1 - col("_first")).alias("_shift")
    )
    with_offsets = partitioned.join(offsets, [group_col, "_range"])
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def get_max_id(*tables: DataFrame) -> int:
    """Return the largest id in ``tables``, or 0 if none is positive. New ids start after this value."""
    max_id = (
        union_all(table.select("id") for table in tables).agg(F.max("id")).first()[0]
    )
    return max(max_id or 0, 0)


def assign_ids(df: DataFrame, order_by: SortOrder, after: int) -> DataFrame:
    """Fill null ``id`` values with consecutive ids from ``after + 1``. Existing ids are preserved."""
    numbered = add_row_numbers(df.filter(col("id").isNull()), order_by, "id", after)
    return df.filter(col("id").isNotNull()).unionByName(numbered)


def take_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def take_top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``. Spark applies the group limit before the shuffle."""
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
