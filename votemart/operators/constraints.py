"""Set-based validation of the constraints declared in ``votemart.schemas``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from votemart.operators.frames import select_with_id_as, labelled, union_all
from votemart.operators.keysets import KeySet
from votemart.operators.skew import fits_broadcast, join_dimension
from votemart.schemas import ForeignKey, Table
from votemart.session import materialize_with_count

ReadTable = Callable[[str], DataFrame]


class BatchRejectedError(ValueError):
    """A batch failed validation and was rejected in full; none of its rows were published."""


def raise_on_violations(invalid_rows: DataFrame, message: str) -> None:
    """Raise ``BatchRejectedError`` with a few examples if ``invalid_rows`` is not empty."""
    examples = invalid_rows.take(3)
    if examples:
        raise BatchRejectedError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def flag_parent_exists(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    flag_column: str,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``column`` references an existing id in ``parent``.

    ``like`` has the same values in that column as ``df`` and is cheaper to scan. A large parent is joined only to the
    distinct values. The unmatched values are usually few enough to broadcast, which avoids shuffling ``df``.
    """
    parent_ids = select_with_id_as(parent, column)
    if fits_broadcast(parent_ids):
        return df.join(
            broadcast(parent_ids.withColumn(flag_column, lit(True))), column, "left"
        ).fillna(False, [flag_column])
    referenced_ids = (df if like is None else like).select(column).distinct()
    unmatched, count = materialize_with_count(
        referenced_ids.join(parent_ids, column, "left_anti").withColumn(
            flag_column, lit(False)
        )
    )
    flagged = join_dimension(
        df,
        unmatched,
        column,
        spread_by=spread_by,
        how="left",
        dimension_rows=count,
        distributed_like=like,
    )
    return flagged.withColumn(flag_column, coalesce(flag_column, isnotnull(column)))


def _value_violation(
    table: Table, column: str, value: Column, element_no: Column
) -> Column:
    """Return a struct describing the constraint that ``value`` violates, or null if it is valid."""
    too_long = (
        length(value) > table.max_length[column]
        if column in table.max_length
        else lit(False)
    )
    not_allowed = (
        ~value.isin(*table.allowed_values[column])
        if column in table.allowed_values
        else lit(False)
    )
    missing = value.isNull() if column in table.required else lit(False)
    violation = struct(
        lit(column).alias("column_name"),
        element_no.alias("element_no"),
        when(missing, "required")
        .when(too_long, "too_long")
        .otherwise("not_allowed")
        .alias("rule"),
        when(too_long, length(value)).alias("actual_length"),
    )
    return when(missing | too_long | not_allowed, violation)


def _column_violations(table: Table, column: str) -> Column:
    if not table.types[column].startswith("array"):
        return array(_value_violation(table, column, col(column), lit(0)))
    elements = coalesce(col(column), array())
    return transform(
        elements,
        lambda element, index: _value_violation(table, column, element, index + 1),
    )


def find_value_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per missing, overlong or disallowed value, with its row's key. Uses one scan and no shuffle.

    ``element_no`` is the value's 1-based position in an array column, or 0 for other columns.
    """
    checked_columns = [
        name
        for name in table.columns
        if name in {*table.required, *table.max_length, *table.allowed_values}
    ]
    row_violations = concat(
        *(_column_violations(table, column) for column in checked_columns)
    )
    return df.select(*table.key, inline(array_compact(row_violations)))


def _flag_duplicates(df: DataFrame, key: Sequence[str], spread_by: str) -> DataFrame:
    """Add ``is_repeated`` to flag rows with a duplicate ``key``. Only rows with matching key hashes are compared."""
    # xxhash64 ignores nulls, so include a null indicator for each key column.
    hashed = df.withColumns(
        {"row_key": struct(*key), "digest": xxhash64(*key, *map(isnull, key))}
    )
    duplicate_hashes = (
        hashed.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidate_hashes = KeySet(*materialize_with_count(duplicate_hashes))
    if not candidate_hashes.count:
        return df.withColumn("is_repeated", lit(False))
    candidates = candidate_hashes.keep(hashed, spread_by)
    duplicate_keys, count = materialize_with_count(
        candidates.groupBy("row_key").count().filter(col("count") > 1)
    )
    joined = join_dimension(
        candidates,
        duplicate_keys,
        "row_key",
        spread_by=spread_by,
        how="left",
        dimension_rows=count,
    )
    combined = joined.unionByName(
        candidate_hashes.drop(hashed, spread_by), allowMissingColumns=True
    )
    return combined.select(*df.columns, isnotnull("count").alias("is_repeated"))


def add_rejection_reason(
    df: DataFrame,
    table: Table,
    read_table: ReadTable,
    extra_violations: Mapping[str, Column],
) -> DataFrame:
    """Add each row's first rejection ``reason``, in order: missing value, ``extra_violations``, orphan, duplicate.

    All rows that share a key are rejected, and key comparison is null-safe.
    """
    flagged = _flag_duplicates(
        df.withColumn("row_hash", xxhash64(*df.columns)), table.key, "row_hash"
    )
    conditions = {
        "missing_value": reduce(or_, map(isnull, table.required)),
        **extra_violations,
    }
    for key in table.foreign_keys:
        flagged = flag_parent_exists(
            flagged,
            key.column,
            read_table(key.parent),
            f"has_{key.column}",
            "row_hash",
            like=df,
        )
        conditions[f"unknown_{key.column}"] = col(key.column).isNotNull() & ~col(
            f"has_{key.column}"
        )
    conditions["duplicate"] = col("is_repeated")
    reason = coalesce(
        *(when(is_violated, name) for name, is_violated in conditions.items())
    )
    return flagged.select(*df.columns, reason.alias("reason"))


def format_key(columns: Sequence[str]) -> Column:
    """Format the key columns as a colon-separated string."""
    return concat_ws(":", *(col(column).cast("string") for column in columns))


def extract_key_values(df: DataFrame, keys: dict[str, Sequence[str]]) -> DataFrame:
    """Return ``key_name``, ``key_value`` and their hash (``digest``) per row and key, skipping keys with a null."""

    def build_key_struct(name: str, columns: Sequence[str]) -> Column:
        fields = (
            format_key(columns).alias("key_value"),
            xxhash64(lit(name), *columns).alias("digest"),
        )
        return when(
            reduce(and_, map(isnotnull, columns)),
            struct(lit(name).alias("key_name"), *fields),
        )

    key_values = df.select(
        inline(
            array(*(build_key_struct(name, columns) for name, columns in keys.items()))
        )
    )
    return key_values.filter(col("key_name").isNotNull())


def find_duplicate_keys(key_values: DataFrame) -> DataFrame:
    """Return duplicate key values with their count (``rows``). Only hashes are shuffled to find the candidates."""
    duplicate_hashes = (
        key_values.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidate_hashes = KeySet(*materialize_with_count(duplicate_hashes))
    candidates = (
        candidate_hashes.keep(key_values)
        if candidate_hashes.count
        else key_values.limit(0)
    )
    return (
        candidates.groupBy("key_name", "key_value")
        .agg(F.count("*").alias("rows"))
        .filter(col("rows") > 1)
    )


def find_key_conflicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming key values that occur more than once across stored and incoming rows.

    Stored keys are filtered to the incoming keys before aggregation, so they are scanned but not shuffled.
    """
    join_keys = ["key_name", "key_value"]
    incoming_counts, key_count = materialize_with_count(
        incoming.groupBy(*join_keys).agg(F.count("*").alias("incoming_rows"))
    )
    stored_counts = (
        KeySet(incoming_counts.select(*join_keys), key_count)
        .keep(stored)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("stored_rows"))
    )
    counts = (
        incoming_counts.join(stored_counts, join_keys, "left")
        .fillna(0, ["stored_rows"])
        .select(*join_keys, "stored_rows", "incoming_rows")
    )
    return counts.filter(col("stored_rows") + col("incoming_rows") > 1)


def foreign_keys(tables: Sequence[Table]) -> dict[str, tuple[Table, ForeignKey]]:
    """Return the foreign keys of ``tables``, keyed by ``table.column``."""
    return {
        f"{table.name}.{key.column}": (table, key)
        for table in tables
        for key in table.foreign_keys
    }


def count_foreign_key_usage(
    read_table: ReadTable, tables: Sequence[Table]
) -> DataFrame:
    """Count ``rows`` per foreign key (``reference``) and ``id``, flagging ids without a parent as ``is_orphan``.

    Each table is scanned once, and ids are aggregated before the join, so a hot key is looked up only once.
    """

    def extract_references(table: Table) -> DataFrame:
        reference_structs = [
            struct(
                lit(name).alias("reference"),
                lit(key.parent).alias("parent"),
                col(key.column).alias("id"),
            )
            for name, (_, key) in foreign_keys([table]).items()
        ]
        return read_table(table.name).select(inline(array(*reference_structs)))

    references = union_all(
        extract_references(table) for table in tables if table.foreign_keys
    )
    parent_names = sorted({key.parent for _, key in foreign_keys(tables).values()})
    parents = {
        name: read_table(name).select("id", lit(True).alias("found"))
        for name in parent_names
    }
    counts = references.groupBy("reference", "parent", "id").agg(
        F.count("*").alias("rows")
    )
    is_orphan = col("id").isNotNull() & col("found").isNull()
    joined = counts.join(labelled("parent", parents), ["parent", "id"], "left")
    return joined.select("reference", "id", "rows", is_orphan.alias("is_orphan"))


def summarize_foreign_keys(usage: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Count checked, null and orphan rows and orphan ids per foreign key, including those of empty tables."""
    reference_names = explode(lit(list(foreign_keys(tables))))
    zero_counts = usage.sparkSession.range(1).select(
        reference_names.alias("reference"), lit(0).alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        usage.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("reference")
        .agg(
            F.sum("rows").alias("checked_rows"),
            count_rows_where(col("id").isNull()).alias("null_rows"),
            count_rows_where(col("is_orphan")).alias("orphan_rows"),
            count_if("is_orphan").alias("orphan_keys"),
        )
    )


def orphan_rows(
    read_table: ReadTable, tables: Sequence[Table], usage: DataFrame
) -> DataFrame:
    """Return each orphan row as a JSON ``record``, with the foreign key it violates and the ``missing_id``.

    ``usage`` must be materialized. Only the tables that have orphans are read again.
    """
    orphans = usage.filter("is_orphan")
    orphan_counts = dict(orphans.groupBy("reference").count().collect())
    results = [
        usage.limit(0).select(
            "reference", col("id").alias("missing_id"), lit("").alias("record")
        )
    ]
    for name, (table, key) in foreign_keys(tables).items():
        if name in orphan_counts:
            missing_ids = KeySet(
                select_with_id_as(orphans.filter(col("reference") == name), key.column),
                orphan_counts[name],
            )
            record = to_json(struct(*table.columns), {"ignoreNullFields": "false"})
            table_orphans = missing_ids.keep(
                read_table(table.name), spread_by=table.column_besides(key.column)
            )
            results.append(
                table_orphans.select(lit(name), key.column, record).toDF(
                    *results[0].columns
                )
            )
    return union_all(results)


def violations(read_table: ReadTable, tables: Sequence[Table]) -> DataFrame:
    """Return all constraint violations as ``rule``, ``subject`` (table.column), ``key_value`` and a ``rows`` count.

    ``key_value`` is the invalid row's key for a value constraint, the duplicated key for 'duplicate' and the missing
    id for 'orphan'.
    """
    value_violations = union_all(
        find_value_violations(read_table(table.name), table).select(
            "rule",
            concat(lit(f"{table.name}."), "column_name").alias("subject"),
            format_key(table.key).alias("key_value"),
            lit(1).cast("bigint").alias("rows"),
        )
        for table in tables
    )
    key_values = union_all(
        extract_key_values(
            read_table(table.name),
            {f"{table.name}.{'+'.join(key)}": key for key in table.unique_keys},
        )
        for table in tables
    )
    orphans = count_foreign_key_usage(read_table, tables).filter("is_orphan")
    key_violations = {
        "duplicate": find_duplicate_keys(key_values).withColumnRenamed(
            "key_name", "subject"
        ),
        "orphan": orphans.select(
            col("reference").alias("subject"),
            format_key(["id"]).alias("key_value"),
            "rows",
        ),
    }
    return value_violations.unionByName(labelled("rule", key_violations))
