"""Top-N image recommendations for each user.

The model assumes that a user's next upvote goes to an image trending either globally or in a category the user has
upvoted before. The ranking within each candidate pool is the same for all users, so a user's best images are among the
top eligible ones in their pools. This gives the model's exact top N without scoring every user-image pair.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    date_diff,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from votemart.functions.calendar import timestamp_ntz_literal
from votemart.operators.frames import select_with_id_as, labelled
from votemart.operators.keysets import KeySet
from votemart.operators.numbering import take_top_n_per_group, add_row_numbers_per_group
from votemart.operators.skew import join_dimension, get_shuffle_partitions
from votemart.schemas import VOTE_KEY
from votemart.session import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# An upvote's trend score decays exponentially with this half-life. Scores are integers so that sums are deterministic.
HALF_LIFE_DAYS = 60
INITIAL_TREND_SCORE = 1_000_000

# The global trend has the same weight as this many of the user's own upvotes. This value and the half-life were tuned
# to maximize hits in the six months before the default cutoff, training on earlier votes.
TREND_WEIGHT = 100

# Maximum number of ranks that one task generates for a single user and candidate pool.
RANKS_PER_TASK = 100_000


@dataclass(frozen=True)
class History:
    """A snapshot of image popularity and user interactions as of the cutoff.

    ``catalog`` holds each image's ``category_id``, ``upvotes`` and trend score (``heat``). ``barred`` holds the images
    excluded for each user because they own or have voted on them, and whether the user ``upvoted`` them.
    """

    catalog: DataFrame
    image_count: int
    barred: DataFrame

    @classmethod
    def before(cls, cutoff: datetime, votes: DataFrame, images: DataFrame) -> History:
        past_votes = votes.filter(
            col("voted_at") < timestamp_ntz_literal(cutoff)
        ).withColumn("upvoted", col("value") == 1)
        age_days = date_diff(lit(cutoff.date()), to_date("voted_at"))
        trend_score = ceil(
            INITIAL_TREND_SCORE * F.pow(lit(0.5), age_days / HALF_LIFE_DAYS)
        )
        stats = (
            past_votes.filter("upvoted")
            .groupBy("image_id")
            .agg(F.count("*").alias("upvotes"), F.sum(trend_score).alias("heat"))
        )
        catalog = select_with_id_as(images, "image_id", "category_id").join(
            stats, "image_id", "left"
        )
        owned = select_with_id_as(images, "image_id", "user_id").withColumn(
            "upvoted", lit(False)
        )
        exclusions = (
            past_votes.select(*owned.columns)
            .union(owned)
            .groupBy(*VOTE_KEY)
            .agg(bool_or("upvoted").alias("upvoted"))
        )
        return cls(
            *materialize_with_count(catalog.fillna(0, ["upvotes", "heat"])),
            materialize(exclusions),
        )


def _candidate_pool_key(category_id: Column | None = None) -> Column:
    """Return the key of a category's candidate pool, or of the global pool if no category is given."""
    return struct(
        (lit(None) if category_id is None else category_id)
        .cast("bigint")
        .alias("category_id")
    )


def _select_top_candidates(
    history: History, pools: DataFrame, score_col: str, top_n: int
) -> DataFrame:
    """Return at least the ``top_n`` highest-ranked eligible images per relevant pool for each user with an upvote.

    The relevant pools are the global pool and every pool in which the user has ``own_upvotes``.
    """
    ranked = add_row_numbers_per_group(
        pools, "shelf", [desc(score_col), "image_id"], "rank"
    )
    ranks = ranked.select("image_id", "shelf", "rank")
    max_rows = 2 * history.image_count
    exclusions = join_dimension(
        history.barred,
        ranks,
        "image_id",
        spread_by="user_id",
        how="left",
        dimension_rows=max_rows,
    )

    # If the first n ranks contain b excluded images and n - b >= top_n, then scanning top_n + b ranks is enough.
    bounds = [
        top_n * 4**power
        for power in range(1, history.image_count.bit_length() // 2 + 2)
    ]
    excluded_counts = {bound: count_if(col("rank") <= bound) for bound in bounds}
    depth = top_n + coalesce(
        *(
            when(bound - count >= top_n, count)
            for bound, count in excluded_counts.items()
        )
    )
    user_pools = (
        exclusions.groupBy(
            "user_id", coalesce("shelf", _candidate_pool_key()).alias("shelf")
        )
        .agg(count_if("upvoted").alias("own_upvotes"), depth.alias("depth"))
        .filter(col("own_upvotes") > 0)
    )
    user_pools, max_depth = materialize_with_metric(
        user_pools, coalesce(F.max("depth"), lit(0))
    )

    rank_chunks = user_pools.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(RANKS_PER_TASK)))
    )
    if max_depth > RANKS_PER_TASK:
        rank_chunks = rank_chunks.repartition(
            get_shuffle_partitions(pools.sparkSession), "user_id", "start"
        )
    rank_range = sequence("start", least("depth", col("start") + RANKS_PER_TASK - 1))
    user_ranks = rank_chunks.withColumn("rank", explode(rank_range)).drop(
        "depth", "start"
    )
    top_ranked, row_count = materialize_with_count(
        ranked.filter(col("rank") <= max_depth)
    )
    candidates = join_dimension(
        user_ranks,
        top_ranked,
        ["shelf", "rank"],
        spread_by="user_id",
        dimension_rows=row_count,
    )
    return candidates.join(history.barred, list(VOTE_KEY), "left_anti")


def recommend(history: History, top_n: int) -> DataFrame:
    """Return the ``top_n`` eligible images by ``affinity``, with their ``position``, for each user with an upvote."""
    catalog = history.catalog
    with_share = catalog.withColumn(
        "share", try_divide("heat", catalog.agg(F.sum("heat")).scalar())
    )
    trending = with_share.filter(col("category_id").isNotNull() & (col("heat") > 0))
    category_totals = catalog.groupBy("category_id").agg(
        F.sum("heat").alias("category_heat")
    )
    by_category = join_dimension(
        trending,
        category_totals,
        "category_id",
        spread_by="image_id",
        distributed_like=catalog,
    )
    columns = ("image_id", "heat", "share")
    pools = with_share.select(
        _candidate_pool_key().alias("shelf"),
        *columns,
        lit(0.0).alias("share_of_category"),
    ).union(
        by_category.select(
            _candidate_pool_key(col("category_id")),
            *columns,
            expr("heat / category_heat"),
        )
    )
    affinity = TREND_WEIGHT * coalesce("share", lit(0.0)) + col("own_upvotes") * col(
        "share_of_category"
    )
    order_by = [desc("affinity"), "image_id"]
    # An image is in at most two pools, so keeping 2 * top_n candidates per user before deduplication is enough.
    candidates = _select_top_candidates(history, pools, "heat", top_n).withColumn(
        "affinity", affinity
    )
    deduplicated = (
        take_top_n_per_group(candidates, "user_id", order_by, 2 * top_n)
        .groupBy(*VOTE_KEY)
        .max("affinity")
    )
    recommendations = take_top_n_per_group(
        deduplicated.toDF(*VOTE_KEY, "affinity"), "user_id", order_by, top_n
    )
    return recommendations.select("user_id", "position", "image_id", "affinity")


def recommend_most_upvoted(history: History, users: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most upvoted eligible images as a baseline, for each user in ``users`` with an upvote."""
    exclusions = KeySet.of(users.select("user_id")).keep(
        history.barred, spread_by="image_id"
    )
    global_pool = history.catalog.select(
        _candidate_pool_key().alias("shelf"), "image_id", "upvotes"
    )
    candidates = _select_top_candidates(
        replace(history, barred=materialize(exclusions)), global_pool, "upvotes", top_n
    )
    return take_top_n_per_group(
        candidates, "user_id", [desc("upvotes"), "image_id"], top_n
    ).select(*VOTE_KEY)


def hits(
    history: History,
    holdout_upvotes: DataFrame,
    recommendations: dict[str, DataFrame],
    top_n: int,
) -> DataFrame:
    """Count recommendations upvoted later per ``method``. 'chance' is the expected count for random eligible images."""
    upvotes = holdout_upvotes.select(*VOTE_KEY)
    combined = labelled(
        "method",
        {method: df.select(*VOTE_KEY) for method, df in recommendations.items()},
    )
    observed = combined.join(
        upvotes.withColumn("hit", lit(1.0)), list(VOTE_KEY), "left"
    ).select("method", "hit")

    def flag_known_images(df: DataFrame) -> DataFrame:
        known_images = history.catalog.select("image_id", lit(True).alias("known"))
        image_count = history.image_count
        return join_dimension(
            df,
            known_images,
            "image_id",
            spread_by="user_id",
            how="left",
            dimension_rows=image_count,
        )

    eligible_count = (history.image_count - F.count("known")).alias("eligible")
    users = (
        flag_known_images(history.barred)
        .groupBy("user_id")
        .agg(eligible_count, bool_or("upvoted").alias("is_served"))
    )
    eligible_upvotes = (
        flag_known_images(upvotes)
        .filter("known")
        .join(history.barred, list(VOTE_KEY), "left_anti")
    )
    per_user = (
        eligible_upvotes.groupBy("user_id")
        .count()
        .join(users.filter("is_served"), "user_id")
    )
    expected = per_user.select(
        lit("chance"), col("count") * least(lit(top_n), "eligible") / col("eligible")
    )
    return (
        observed.union(expected)
        .groupBy("method")
        .agg(coalesce(F.sum("hit"), lit(0.0)).alias("hits"))
    )
