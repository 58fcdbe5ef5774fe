"""Jobs that load tables into a mart from files or the operational database, and export them to files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from votemart.defaults import RUN_TIME
from votemart.operators.constraints import BatchRejectedError
from votemart.plans import layers
from votemart.plans.takeover import load_layer
from votemart.schemas import (
    IMAGE_TAGS,
    INPUT_TABLES,
    METRIC_TABLES,
    STORED_TABLES,
    TAGS,
    VOTE_CHANGES,
)
from votemart.sources import files
from votemart.sources.database import Database
from votemart.sources.mart import Mart
from votemart.sources.tables import empty_table

log = logging.getLogger(__name__)

EXTRACT_REPORT = "extract_report"

# Spark configs with this prefix are passed as JDBC connection properties, which keeps passwords off the command line.
JDBC_SETTINGS = "spark.votemart.jdbc."

_DECLARED_TABLES = INPUT_TABLES | METRIC_TABLES
_OPTIONAL_IN_DATABASE = (TAGS, IMAGE_TAGS, VOTE_CHANGES)


def load_table(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    table: str,
    file_format: str = "csv",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the CSV, JSON Lines or Parquet files in ``input_dir`` into one mart table, using its declared schema.

    ``table`` may be an input table or a metric layer. Missing timestamps default to ``run_time`` and missing measures
    to 0; all other values are unchanged. Malformed records are written to ``unreadable_<table>``. Returns the typed rows.
    """
    mart = Mart(spark, input_dir, mart_dir)
    table_spec = _DECLARED_TABLES[table]
    with mart.release() as release:
        if table in METRIC_TABLES:
            load_layer(release, table, input_dir, file_format, run_time)
        else:
            loaded = files.load_files(
                spark, input_dir, file_format, table_spec, run_time
            )
            layers.replace_table(release, table, loaded.rows)
            release.write(f"unreadable_{table}", loaded.unreadable)
    if malformed_count := mart.rows_written(f"unreadable_{table}"):
        log.warning(
            "%d records could not be read and are listed in the table unreadable_%s",
            malformed_count,
            table,
        )
    return mart.read(table).select(*table_spec.columns)


def export_table(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    table: str,
    to: str,
    file_format: str = "csv",
) -> DataFrame:
    """Export a table to a new directory of CSV, JSON Lines or Parquet files that round-trip through ``load_table``."""
    df = layers.make_table_reader(Mart(spark, input_dir, mart_dir))(table)
    if table in _DECLARED_TABLES:
        df = df.select(*_DECLARED_TABLES[table].columns)
    files.export_files(df, to, file_format)
    return df


def _connection_properties(spark: SparkSession) -> Mapping[str, str]:
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(JDBC_SETTINGS): value
        for name, value in settings
        if name.startswith(JDBC_SETTINGS)
    }


def extract_database(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    url: str,
    rows_per_task: int = 5_000_000,
) -> DataFrame:
    """Extract the six stored tables from the database at the JDBC ``url`` into the mart, as one consistent snapshot.

    Parallel read tasks can't share a transaction, so a separate connection holds share locks during the extract. This
    blocks writers, so run the job off-peak. The snapshot is published only if its row counts match the source.
    Returns the row counts with ``last_change_seq``, the last change log entry included in the snapshot; the incremental
    jobs resume after that offset. Missing tag tables are loaded as empty tables, and the offset is null if the database
    has no change log. Run ``mart_initial_load`` next.
    """
    mart = Mart(spark, input_dir, mart_dir)
    database = Database(spark, url, _connection_properties(spark))
    with database.transaction() as source, mart.release() as release:
        missing_tables = [
            table for table in _OPTIONAL_IN_DATABASE if not source.has(table)
        ]
        source.freeze(
            [
                table
                for table in (*STORED_TABLES, VOTE_CHANGES)
                if table not in missing_tables
            ]
        )
        last_change_seq = (
            None
            if VOTE_CHANGES in missing_tables
            else source.aggregate(VOTE_CHANGES, "MAX(seq)")
        )
        row_counts = dict.fromkeys((table.name for table in STORED_TABLES), 0)
        for table in STORED_TABLES:
            df = empty_table(spark, table)
            if table not in missing_tables:
                row_counts[table.name] = source.aggregate(table, "COUNT(*)")
                df = database.read(
                    table,
                    source.key_ranges(table, row_counts[table.name], rows_per_task),
                )
            layers.replace_table(release, table.name, df)
        if mismatched_tables := [
            name
            for name, count in row_counts.items()
            if release.rows_written(name) != count
        ]:
            raise BatchRejectedError(
                f"the copies of {mismatched_tables} don't have the database's row counts"
            )
        if last_change_seq is not None:
            release.counters[layers.SNAPSHOT_SEQ] = last_change_seq
        row_count_map = map_from_arrays(
            lit(list(row_counts)), lit(list(row_counts.values())).cast("array<bigint>")
        )
        report = spark.range(1).select(
            explode(row_count_map).alias("table_name", "row_count")
        )
        release.write(
            EXTRACT_REPORT,
            report.withColumn("last_change_seq", lit(last_change_seq).cast("bigint")),
        )
    return mart.read(EXTRACT_REPORT)
