"""Mix sources to target weights with a cap on epochs per source, using only DataFrame operations.

A *plan* has one row per source: ``source``, ``source_size`` and, after allocation, ``target``. Sizes can be in any
unit, such as words or tokens. There may be millions of sources, so only scalar aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from votemart.operators.numbering import add_row_numbers
from votemart.operators.skew import join_dimension
from votemart.session import materialize, materialize_with_count

# Each source's documents are split into 2 ** _RANGE_BITS hash ranges, so no task sorts a whole source.
_RANGE_BITS = 12


def _source_key() -> Column:
    """Hash the source name into a fixed-width, null-safe join key."""
    name = col("source").cast("string")
    return struct(
        xxhash64(name).alias("high"), xxhash64(name.isNull(), name).alias("low")
    )


def _size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), col("doc_id").cast("long"))


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum document ``size`` per ``source``, including the null source. Null and negative sizes count as 0."""
    return docs.groupBy("source").agg(F.sum(_size()).alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    numbered = add_row_numbers(
        materialize(sources), [col("source").asc_nulls_last()], "weight", after=-1
    )
    weight_index = (col("weight") % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def allocate_targets(
    sources: DataFrame, max_epochs: float, share: float = 1.0
) -> DataFrame:
    """Add each source's ``target`` by allocating ``share`` times the total size in proportion to ``weight``.

    Uses capped water-filling: each allocation is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed by weight until no source exceeds its cap. If all sources are capped, the mix is smaller than
    requested. Sources with a null or non-positive weight get a target of 0.
    """
    if max_epochs < 0 or share < 0:
        raise ValueError("max_epochs and share must not be negative")
    sources = materialize(sources)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = remaining_budget / uncapped_weight


def _compute_sampling_cutoffs(
    docs: DataFrame, plan: DataFrame, source_count: int, sampling_hash: Column
) -> DataFrame:
    """Compute each source's inclusive sampling hash cutoff for the partial epoch needed to reach its target."""
    hashed = docs.select(
        _source_key().alias("key"), sampling_hash.alias("draw"), _size().alias("size")
    )
    bucketed = hashed.withColumn("range", shiftright("draw", 64 - _RANGE_BITS))
    range_window = Window.partitionBy("key").orderBy("range")
    hash_window = Window.partitionBy("key").orderBy("draw")

    ranges = (
        bucketed.groupBy("key", "range")
        .agg(F.sum("size").alias("size"))
        .join(plan.select("key", "rest"), "key")
    )
    ranges = ranges.withColumn(
        "room", col("rest") - (F.sum("size").over(range_window) - col("size"))
    )
    boundary_ranges = ranges.filter(
        (col("room") > 0) & (col("room") <= col("size"))
    ).select("key", "range", "room")

    boundary_docs = join_dimension(
        bucketed,
        boundary_ranges,
        ["key", "range"],
        spread_by="draw",
        dimension_rows=source_count,
    )
    size_by_hash = boundary_docs.groupBy("key", "range", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    flagged = size_by_hash.withColumn(
        "fits", F.sum("size").over(hash_window) - col("size") / 2 < col("room")
    )
    previous_range_end = try_subtract(shiftleft("range", 64 - _RANGE_BITS), lit(1))
    return flagged.groupBy("key").agg(
        F.max(when(col("fits"), col("draw")).otherwise(previous_range_end)).alias(
            "last"
        )
    )


@dataclass(frozen=True)
class Quotas:
    """Full epoch counts and partial-epoch hash cutoffs for ``count`` sources, computed with ``seed``."""

    rows: DataFrame
    count: int
    seed: int


def compute_quotas(docs: DataFrame, targets: DataFrame, seed: int = 0) -> Quotas:
    """Compute the sampling quota that brings each source in ``docs`` (doc_id, source, size) to its target.

    Every document is included once per full epoch of its source. For the remaining partial epoch, documents are
    sampled in seeded hash order until the target is met to within half a document. The result is deterministic
    regardless of partitioning or task retries.
    """
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - epochs * col("source_size")
    plan, count = materialize_with_count(
        targets.select(
            _source_key().alias("key"),
            "source_size",
            "target",
            epochs.alias("epochs"),
            remainder.alias("rest"),
        )
    )
    return Quotas(
        materialize(
            plan.join(
                _compute_sampling_cutoffs(docs, plan, count, _sampling_hash(seed)),
                "key",
                "left",
            )
        ),
        count,
        seed,
    )


def with_repetitions(docs: DataFrame, quotas: Quotas) -> DataFrame:
    """Add each document's number of ``repetitions`` in the mix, along with its source's ``source_size`` and ``target``.

    Existing columns with these names are overwritten. Within a source, rows with the same ``doc_id`` (including null)
    are sampled together. Sources with size 0 or no quota get zero repetitions.
    """
    rows = docs.select(
        struct("*").alias("row"),
        _source_key().alias("key"),
        _sampling_hash(quotas.seed).alias("draw"),
    )
    with_quotas = join_dimension(
        rows,
        quotas.rows,
        "key",
        spread_by="draw",
        how="left",
        dimension_rows=quotas.count,
    )
    repetitions = zeroifnull("epochs") + when(col("draw") <= col("last"), 1).otherwise(
        0
    )
    row = (
        col("row")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
    )
    return with_quotas.select(
        row.withField("repetitions", repetitions).alias("row")
    ).select("row.*")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """Build the mix by exploding each document into ``repetitions`` rows, with a 1-based ``epoch`` column."""
    epochs = when(col("repetitions") > 0, sequence(lit(1), "repetitions"))
    return docs.withColumn("epoch", explode(epochs))
