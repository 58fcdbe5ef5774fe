"""Skew-aware joins for data in which one image, user or tag accounts for a large share of the rows."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# A key with fewer rows than this is never worth salting.
MIN_HOT_ROWS = 2_000

# A task can aggregate and sort this many rows in a few hundred MB.
ROWS_PER_TASK = 500_000

_MIN_SLOTS = 1_024
_SLOTS_PER_PARTITION = 4
_HOT_FACTOR = 8
_BYTES_PER_VALUE = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    rows: DataFrame, count: int, *key: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``key`` into enough partitions for a downstream step that holds about ``count`` rows in memory.

    Spark sizes partitions by compressed input bytes, which is a poor estimate when narrow rows are later exploded or
    widened. Spark's own partition count is used as long as it gives each task at most ``ROWS_PER_TASK`` rows.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(count / ROWS_PER_TASK)
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    is_large = num_partitions > min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return repartition(num_partitions, *key) if is_large else repartition(*key)


def _parse_bytes(size: str) -> float:
    """Parse a size from a Spark config or query plan, such as "32m" or "1.5 KiB", into bytes."""
    number, unit = re.match(
        r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)", size.strip().lower()
    ).groups()
    return float(number) * 1_024 ** " kmgtpe".index(unit)


def get_broadcast_threshold(spark: SparkSession) -> float:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. Nothing larger is ever broadcast."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _estimate_type_bytes(data_type: DataType) -> float:
    """Estimate the size in bytes of one value or array element. Return infinity for unbounded types."""
    if isinstance(data_type, StructType):
        return sum(_estimate_type_bytes(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _estimate_type_bytes(data_type.elementType)
    return (
        math.inf
        if isinstance(data_type, StringType | BinaryType | MapType)
        else _BYTES_PER_VALUE
    )


def _estimate_size_bytes(rows: DataFrame) -> float:
    (plan,) = rows.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=rows
    ).first()
    size_match = re.search(r"sizeInBytes=([^,)]+)", plan)
    return _parse_bytes(size_match[1]) if size_match else math.inf


def fits_broadcast(rows: DataFrame, count: int | None = None) -> bool:
    """Return whether ``rows`` fits within the session's broadcast threshold.

    ``count`` is an upper bound on the number of rows and on the number of elements in each array column. If it is
    omitted, or a column has an unbounded type such as string, Spark's own size estimate is used, as in a plain join.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    row_bytes = _estimate_type_bytes(rows.schema)
    return (
        threshold >= 0
        and (
            _estimate_size_bytes(rows)
            if count is None or row_bytes == math.inf
            else count * row_bytes
        )
        <= threshold
    )


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` rows fit within the session's broadcast threshold."""
    return broadcast(rows) if fits_broadcast(rows, count) else rows


def _get_slot_count(spark: SparkSession) -> int:
    return max(_MIN_SLOTS, _SLOTS_PER_PARTITION * get_shuffle_partitions(spark))


def hash_slot(spark: SparkSession, key: Sequence[str]) -> Column:
    """Hash ``key`` to its slot in the histogram built by ``find_hot_slots``."""
    return pmod(xxhash64(*key), lit(_get_slot_count(spark))).cast("int")


def find_hot_slots(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map each skewed slot in a fixed-size hash histogram of ``key`` to the number of tasks it needs.

    Building the histogram takes one scan of the key and a minimal shuffle, regardless of key cardinality.
    """
    spark = rows.sparkSession
    histogram = dict(rows.groupBy(hash_slot(spark, key)).count().collect())
    skew_threshold = max(
        MIN_HOT_ROWS, _HOT_FACTOR * sum(histogram.values()) / _get_slot_count(spark)
    )
    return {
        slot: math.ceil(count / skew_threshold)
        for slot, count in histogram.items()
        if count > skew_threshold
    }


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    dimension_rows: int | None = None,
    distributed_like: DataFrame | None = None,
    joined_rows: int = 0,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` that has few rows per key.

    The dimension is broadcast if it fits within the session's threshold. Otherwise, fact rows with hot keys are salted
    by their ``spread_by`` column and only the dimension rows for those keys are replicated. The salt is a
    deterministic hash, so a retried task sends each row to the same partition.

    ``how`` is inner, left, left_semi or left_anti. Pass ``dimension_rows`` if the row count is known, and
    ``distributed_like`` if a DataFrame that is cheaper to scan than ``facts`` has the same hot keys. If the join
    fans out, pass an upper bound as ``joined_rows`` to size partitions by output instead of input.
    """
    join_keys = [key] if isinstance(key, str) else list(key)

    def repartition_if_large(rows: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            repartition_by_row_count(rows, joined_rows, *join_keys, *extra_keys)
            if joined_rows > ROWS_PER_TASK
            else rows
        )

    if fits_broadcast(dimension, dimension_rows):
        return repartition_if_large(facts, spread_by).join(
            broadcast(dimension), join_keys, how
        )
    histogram_source = facts if distributed_like is None else distributed_like
    hot_slots = (
        {}
        if fits_broadcast(histogram_source)
        else find_hot_slots(histogram_source, join_keys)
    )
    if not hot_slots:
        return repartition_if_large(facts).join(
            repartition_if_large(dimension), join_keys, how
        )
    slot = hash_slot(facts.sparkSession, join_keys)
    salts_per_slot = map_from_arrays(
        lit(list(hot_slots)), lit(list(hot_slots.values()))
    )
    num_salts = when(slot.isin(*hot_slots), salts_per_slot[slot]).otherwise(1)
    salted = facts.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        repartition_if_large(salted, "_salt")
        .join(repartition_if_large(replicated, "_salt"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
