"""Exact top-k search by inner product, over shards of vectors and blocks of queries.

Each task searches one shard's ball tree for one block of queries. Shards are searched in rounds of increasing size.
Each round uses the kth best scores so far as lower bounds, so later trees are pruned heavily and return few matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from votemart.llm.ball_tree import LEAF_SIZE, NO_SCORE, BallTree
from votemart.operators.numbering import take_top_n_per_group
from votemart.session import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Vector components per shard and per block of queries: 32 MB each.
COMPONENTS_PER_TASK = 1 << 22

_ROUND_GROWTH_FACTOR = 8
_QUERIES_PER_BATCH = 2_048
_MAX_COMPONENT = math.nextafter(2.0**63, 0)
_MATCH_COLUMNS = ("query_id", "vec_id", "score")


def quantise(embeddings: DataFrame, scale: int = 1_024) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) of each ``embedding``. Other columns are ignored.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Components are clamped to the
    64-bit range. Rows with the same id are deduplicated by keeping the lexicographically greatest vector.
    """

    def quantise_component(component: Column) -> Column:
        return floor(
            greatest(
                least(component * scale, lit(_MAX_COMPONENT)), lit(-_MAX_COMPONENT)
            )
        )

    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda component: F.abs(component) < math.inf)
    valid = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    quantised = transform(components, quantise_component)
    vectors = valid.select(
        col("vec_id").cast("long").alias("vec_id"), quantised.alias("vector")
    )
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lists = vectors.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    matches = [np.zeros((0, len(_MATCH_COLUMNS)), np.int64)]
    if len(shard) and len(queries):
        width = pc.max(pc.list_value_length(shard["vector"])).as_py()
        tree = BallTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width))
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries.slice(start, _QUERIES_PER_BATCH)
            min_scores = batch["floor"].fill_null(NO_SCORE).to_numpy()
            matches.append(
                tree.search(
                    batch["query_id"].to_numpy(),
                    _to_matrix(batch["query"], width),
                    min_scores,
                    k,
                )
            )
    return pa.table(dict(zip(_MATCH_COLUMNS, np.concatenate(matches).T)))


def _shard_ranges_by_round(shards: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last shard (inclusive) of each search round."""
    first, end = 0, 1
    while first < shards:
        yield first, min(end, shards) - 1
        first, end = end, end * _ROUND_GROWTH_FACTOR


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first).cast("long"), lit(last).cast("long")))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    components_per_task: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding its own id: query_id, rank, vec_id and score.

    Both inputs must be in the format returned by ``quantise``. Ties are broken by the smaller ``vec_id``. A query with
    fewer than ``k`` candidates returns all of them. Shorter vectors are zero-padded, and scores are clamped to the
    64-bit range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, (n_vectors, width) = materialize_with_metric(
        vectors, struct(count("*"), F.max(size("vector")))
    )
    queries, n_queries = materialize_with_count(
        queries.selectExpr("vec_id AS query_id", "vector AS query")
    )
    rows_per_task = max(components_per_task // (width or 1), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_vectors / rows_per_task),
        min(parallelism, n_vectors // LEAF_SIZE),
        1,
    )
    n_blocks = max(math.ceil(n_queries / rows_per_task), 1)
    vector_shards = vectors.select(
        "vec_id", "vector", pmod(xxhash64("vec_id"), lit(n_shards)).alias("shard")
    )
    query_blocks = queries.withColumn(
        "block", pmod(xxhash64("query_id"), lit(n_blocks))
    )

    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    top_matches = query_blocks.selectExpr(
        "query_id", "0L AS vec_id", "0L AS score", "0 AS position"
    ).limit(0)
    for first, last in _shard_ranges_by_round(n_shards):
        min_scores = top_matches.filter(col("position") == k).select(
            "query_id", col("score").alias("floor")
        )
        round_queries = query_blocks.join(min_scores, "query_id", "left").withColumn(
            "shard", _explode_range(first, last)
        )
        round_vectors = vector_shards.filter(
            col("shard").between(first, last)
        ).withColumn("block", _explode_range(0, n_blocks - 1))
        cogrouped = round_vectors.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        matches = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, k), schema
        )
        ranked = take_top_n_per_group(
            matches.union(top_matches.select(*_MATCH_COLUMNS)),
            "query_id",
            [desc("score"), "vec_id"],
            k,
        )
        top_matches = materialize(ranked)
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )
