"""Non-additive metrics computed from sketches and histograms that can be merged across categories and days."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    sequence,
    to_date,
    when,
    year,
)

from votemart.operators.hierarchy import Hierarchy
from votemart.operators.metrics import add_category_id, get_image_categories
from votemart.session import materialize

# HyperLogLog sketches of 2^13 registers have a standard error of about 1.15%.
_SKETCH_BITS = 13

# A frequent-items sketch that tracks n items overcounts by at most about 2.7/n of all rows.
_TRACKED_PER_HEAVY_HITTER = 20


def _voter_sketch_aggs() -> list[Column]:
    return [
        count("*").alias("total_votes"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
    ]


def _estimate_distinct_voters(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_subtree_voters(
    votes: DataFrame, images: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Count votes and estimate distinct voters per category subtree and year. All-time totals have a null year."""
    per_category = (
        add_category_id(votes, images)
        .groupBy("category_id", year("voted_at").alias("year"))
        .agg(*_voter_sketch_aggs())
    )
    return (
        hierarchy.fan_out(per_category)
        .groupingSets([["category_id", "year"], ["category_id"]], "category_id", "year")
        .agg(
            F.sum("total_votes").alias("total_votes"),
            _estimate_distinct_voters(col("sketch")).alias("voters"),
        )
    )


def estimate_rolling_voters(votes: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return daily vote counts and estimated distinct voters over trailing windows of ``spans`` days.

    Every date from the first vote to the last is included.
    """
    daily_sketches = materialize(
        votes.groupBy(to_date("voted_at").alias("day")).agg(*_voter_sketch_aggs())
    )
    date_spine = daily_sketches.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("vote_date")
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(spans) - 1)))
    )
    windows = exploded.groupBy(date_add("day", "age").alias("vote_date")).agg(
        F.sum(when(col("age") == 0, col("total_votes"))).alias("total_votes"),
        *(
            _estimate_distinct_voters(when(col("age") < span, col("sketch"))).alias(
                f"voters_{span}d"
            )
            for span in spans
        ),
    )
    return date_spine.join(windows, "vote_date", "left").fillna(0)


def compute_score_quantiles(
    metrics: DataFrame, images: DataFrame, hierarchy: Hierarchy, percents: Sequence[int]
) -> DataFrame:
    """Compute image score percentiles for each category subtree.

    There are only 20,001 possible scores, so per-category histograms can be merged like sketches and remain exact.
    """
    per_category = (
        metrics.join(get_image_categories(images), "image_id")
        .groupBy("category_id", "score")
        .count()
    )
    histogram = (
        hierarchy.fan_out(per_category)
        .groupBy("category_id", "score")
        .agg(F.sum("count").alias("images"))
    )
    window = Window.partitionBy("category_id")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("images").over(window.orderBy("score")),
            "voted_images": F.sum("images").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("voted_images") * percent, col("score"))
        )

    return cumulative.groupBy("category_id", "voted_images").agg(
        *(percentile(p).alias(f"p{p}") for p in percents)
    )


def find_heavy_hitter_images(votes: DataFrame, min_share: float) -> DataFrame:
    """Return all images with at least ``min_share`` of a month's votes, and none with less than half that share.

    Each task emits one frequent-items sketch per month, so the shuffle doesn't grow with the number of images.
    """
    max_heavy_hitters = math.ceil(1 / min_share)
    top_k = expr(
        f"approx_top_k(image_id, {2 * max_heavy_hitters}, {_TRACKED_PER_HEAVY_HITTER * max_heavy_hitters})"
    )
    monthly = votes.groupBy(
        year("voted_at").alias("year"), month("voted_at").alias("month")
    ).agg(count("*").alias("month_votes"), top_k.alias("leaders"))
    candidates = monthly.withColumn("leader", explode("leaders")).selectExpr(
        "year",
        "month",
        "leader.item AS image_id",
        "month_votes",
        "leader.count AS estimated_votes",
    )
    return candidates.filter(
        col("estimated_votes") >= col("month_votes") * min_share * 0.75
    )
