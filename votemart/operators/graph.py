"""Algorithms on the user upvote graph: voting ring detection and PageRank reputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from votemart.operators.audience import add_owner_id
from votemart.operators.frames import select_with_id_as
from votemart.operators.keysets import KeySet
from votemart.operators.skew import broadcast_if_small, join_dimension
from votemart.session import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)


def build_upvote_edges(votes: DataFrame, images: DataFrame) -> DataFrame:
    """Count ``upvotes`` from each voter (``user_id``) to each image owner (``owner_id``), excluding self-votes."""
    upvotes = add_owner_id(votes.filter(col("value") == 1), images).filter(
        col("user_id") != col("owner_id")
    )
    return upvotes.groupBy("user_id", "owner_id").agg(count("*").alias("upvotes"))


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_dimension(
        edges,
        min_neighbours,
        "low",
        spread_by="high",
        how="left",
        dimension_rows=edge_count,
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, edge_count: int, like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_dimension(
        edges,
        min_neighbours,
        "high",
        spread_by="low",
        dimension_rows=edge_count,
        distributed_like=like,
    )
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``high``, ``low``) edges with the smallest node id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). They converge in few iterations even on long paths, never increase the edge count and never collect a
    node's adjacency list.
    """
    # Changing an edge always decreases an endpoint, so an unchanged count and sum imply convergence.
    fingerprint = struct(
        count("*"), F.sum(col("high").cast("decimal(20,0)") + col("low")).cast("string")
    )
    edges, current = materialize_with_metric(edges, fingerprint)
    previous = None
    while current != previous:
        previous, edge_count = current, current[0]
        edges, current = materialize_with_metric(
            _small_star(_large_star(edges, edge_count), edge_count, like=edges),
            fingerprint,
        )
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def find_voting_rings(
    edges: DataFrame, min_upvotes: int, min_members: int
) -> DataFrame:
    """Return the members of each voting ring: a connected component of pairs with at least ``min_upvotes`` each way."""
    endpoints = (
        greatest("user_id", "owner_id").alias("high"),
        least("user_id", "owner_id").alias("low"),
    )
    direction_counts = (
        edges.filter(col("upvotes") >= min_upvotes).groupBy(*endpoints).count()
    )
    mutual_edges, edge_count = materialize_with_count(
        direction_counts.filter(col("count") == 2).drop("count")
    )
    members = connected_components(mutual_edges).toDF("user_id", "ring_id")
    ring_sizes = (
        members.groupBy("ring_id")
        .agg(count("*").alias("ring_size"))
        .filter(col("ring_size") >= min_members)
    )
    endpoint_users = mutual_edges.select(explode(array("high", "low")).alias("user_id"))
    degrees = endpoint_users.groupBy("user_id").agg(count("*").alias("partners"))
    ring_members = join_dimension(
        members, ring_sizes, "ring_id", spread_by="user_id", dimension_rows=edge_count
    )
    return ring_members.join(degrees, "user_id")


def _normalize_edge_weights(
    users: DataFrame, edges: DataFrame, user_count: int
) -> DataFrame:
    """Return the edges between known users, each weighted by its ``share`` of the voter's upvotes."""
    valid_edges = edges = materialize(edges)
    for endpoint, other_endpoint in (("user_id", "owner_id"), ("owner_id", "user_id")):
        user_ids = select_with_id_as(users, endpoint)
        valid_edges = join_dimension(
            valid_edges,
            user_ids,
            endpoint,
            spread_by=other_endpoint,
            how="left_semi",
            distributed_like=edges,
        )
    voter_totals = valid_edges.groupBy("user_id").agg(F.sum("upvotes").alias("given"))
    weighted = join_dimension(
        valid_edges,
        voter_totals,
        "user_id",
        spread_by="owner_id",
        dimension_rows=user_count,
        distributed_like=edges,
    )
    return weighted.selectExpr("user_id", "owner_id", "upvotes / given AS share")


def page_rank(
    users: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each user's ``reputation`` with ``iterations`` of weighted PageRank over upvotes between known users.

    Reputation is a uniform base rank plus the rank from inbound edges. Most voters have no inbound edges and
    propagate only the base rank, so edge weights are pre-aggregated per owner, and each iteration joins only the edges
    whose source has inbound edges. The base rank is chosen so that all reputations sum to 1.
    """
    user_count = max(users.count(), 1)
    weighted_edges = materialize(_normalize_edge_weights(users, edges, user_count))
    inbound_weights, recipient_count = materialize_with_count(
        weighted_edges.groupBy("owner_id").agg(F.sum("share").alias("share"))
    )
    recipients = KeySet(inbound_weights.select("owner_id"), recipient_count).named(
        "user_id"
    )
    recipient_out_edges = materialize(
        recipients.keep(weighted_edges, spread_by="owner_id")
    )

    base_rank = 1 / user_count
    inbound_ranks = recipients.keys.withColumn("earned", lit(0.0))
    damped_sum = (damping * F.sum(col("share") * col("earned"))).alias("earned")
    for _ in range(iterations):
        propagated = join_dimension(
            recipient_out_edges,
            inbound_ranks,
            "user_id",
            spread_by="owner_id",
            dimension_rows=recipient_count,
        )
        contributions = propagated.drop("user_id").unionByName(
            inbound_weights.withColumn("earned", lit(base_rank))
        )
        updated_ranks = contributions.groupBy(col("owner_id").alias("user_id")).agg(
            damped_sum
        )
        inbound_ranks, total_inbound_rank = materialize_with_metric(
            updated_ranks, F.sum("earned")
        )
        base_rank = (1 - (total_inbound_rank or 0)) / user_count
    all_users = select_with_id_as(users, "user_id").join(
        broadcast_if_small(inbound_ranks, recipient_count), "user_id", "left"
    )
    return all_users.select(
        "user_id", (zeroifnull("earned") + base_rank).alias("reputation")
    )
