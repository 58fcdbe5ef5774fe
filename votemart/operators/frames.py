"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def select_with_id_as(
    df: DataFrame, id_alias: str, *columns: str, **aliases: str
) -> DataFrame:
    """Select ``id`` as ``id_alias``, along with ``columns`` and any ``aliases`` given as ``new_name="old_name"``."""
    return df.select(
        col("id").alias(id_alias),
        *columns,
        *(col(old).alias(new) for new, old in aliases.items()),
    )


def labelled(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
