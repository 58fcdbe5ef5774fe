"""Spark SQL interface to a mart: temporary views and SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votemart.defaults import SNAPSHOT_TIME
from votemart.plans import layers
from votemart.schemas import INPUT_TABLES
from votemart.sources.folders import Folder
from votemart.sources.mart import Mart, Tables

_NET_SCORE = """
CREATE OR REPLACE TEMPORARY FUNCTION net_score(positive BIGINT, negative BIGINT, total BIGINT)
RETURNS DECIMAL(5, 2)
RETURN try_cast(
    round(try_divide(CAST(positive - negative AS DECIMAL(19, 0)) * 100, CAST(total AS DECIMAL(19, 0))), 2)
    AS DECIMAL(5, 2))
"""

_VOTE_DELTA = """
CREATE OR REPLACE TEMPORARY FUNCTION vote_delta(op STRING, value INT)
RETURNS TABLE (d_pos INT, d_neg INT, d_tot INT)
RETURN SELECT sign * (1 + value) DIV 2, sign * (1 - value) DIV 2, sign
FROM (
    SELECT CASE
        WHEN value IS NULL OR abs(value) != 1 THEN raise_error('invalid_value: a vote is 1 or -1')
        ELSE coalesce(map('INSERT', 1, 'DELETE', -1)[op], raise_error('unsupported_op: use INSERT or DELETE'))
    END AS sign)
"""

_TRY_VOTE_DELTA = """
CREATE OR REPLACE TEMPORARY FUNCTION try_vote_delta(op STRING, value INT)
RETURNS TABLE (d_pos INT, d_neg INT, d_tot INT)
RETURN SELECT sign * (1 + value) DIV 2, sign * (1 - value) DIV 2, sign
FROM explode(if(value IN (1, -1), map('INSERT', array(1), 'DELETE', array(-1))[op], NULL)) AS valid(sign)
"""

_ANCESTORS_OF = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ancestors_of(category BIGINT)
RETURNS TABLE (id BIGINT, depth INT)
RETURN SELECT ancestor_id, depth FROM {layers.CLOSURE} WHERE category_id = category
"""

_CHANGE_IMPACT = """
WITH net AS (
    SELECT image_id, sum(d_tot) AS d_tot, sum(d_pos) AS d_pos, sum(d_neg) AS d_neg
    FROM (SELECT DISTINCT seq, op, image_id, value FROM vote_changes) AS change,
        LATERAL try_vote_delta(change.op, change.value)
    GROUP BY image_id
),
own AS (
    SELECT net.*, images.category_id, stored.total_votes, stored.score
    FROM net
    LEFT JOIN images ON images.id = net.image_id
    LEFT JOIN image_metrics AS stored ON stored.image_id = net.image_id AND stored.total_votes > 0
)
SELECT own.image_id, ancestor.id AS category_id, d_tot, d_pos, d_neg,
    own.total_votes AS image_votes, own.score AS image_score,
    stored.total_votes AS category_votes, stored.score AS category_score
FROM own
LEFT JOIN LATERAL ancestors_of(own.category_id) AS ancestor
LEFT JOIN category_metrics AS stored ON stored.category_id = ancestor.id AND stored.total_votes > 0
"""


def register_views(tables: Tables) -> None:
    """Register the input tables and one release's mart tables as temporary views, and define four SQL functions.

    These are the scalar function ``net_score(positive, negative, total)`` and the table functions
    ``ancestors_of(category)``, ``vote_delta(op, value)`` and ``try_vote_delta(op, value)``. For an invalid op or
    value, ``vote_delta`` raises an error and ``try_vote_delta`` returns no rows.
    """
    input_files = Folder(tables.spark, tables.input_dir).names()
    for name in {
        *tables.names(),
        *(name for name in INPUT_TABLES if f"{name}.parquet" in input_files),
    }:
        layers.make_table_reader(tables)(name).createOrReplaceTempView(name)
    layers.get_hierarchy(tables).closure.createOrReplaceTempView(layers.CLOSURE)
    for function_ddl in (_NET_SCORE, _VOTE_DELTA, _TRY_VOTE_DELTA, _ANCESTORS_OF):
        tables.spark.sql(function_ddl)


def run_sql(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None, *, query: str
) -> DataFrame:
    """Run a Spark SQL query against the input and mart tables."""
    register_views(Mart(spark, input_dir, mart_dir))
    return spark.sql(query)


def sql_change_impact(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Use Spark SQL to list the categories affected by each image's logged changes, with the stored measures of both.

    The changes are not applied. An image that rolls up to no category gets one row with a null ``category_id``.
    """
    mart = Mart(spark, input_dir, mart_dir)
    layers.ensure_layers(
        mart, (layers.IMAGE_METRICS, layers.CATEGORY_METRICS), SNAPSHOT_TIME
    )
    return run_sql(spark, input_dir, mart.folder, query=_CHANGE_IMPACT)
