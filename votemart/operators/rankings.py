"""Image and tag rankings, ordered by score, then vote count, then id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, desc_nulls_last

from votemart.functions.scoring import MEASURES
from votemart.operators.frames import select_with_id_as
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.metrics import get_image_categories
from votemart.operators.numbering import (
    take_top_n,
    take_top_n_per_group,
    add_row_numbers,
    add_row_numbers_per_group,
)
from votemart.operators.skew import join_dimension

# Scores range from -100.00 to 100.00, which bounds the row count of a table with one row per score.
DISTINCT_SCORES = 20_001


def ranking_order(id_column: str) -> list[Column]:
    """Return the ranking sort order: score descending (nulls last), total votes descending, id ascending."""
    return [desc_nulls_last("score"), desc("total_votes"), asc(id_column)]


def top(df: DataFrame, id_column: str, n: int) -> DataFrame:
    """Return ``id``, ``position``, ``total_votes`` and ``score`` for the top ``n`` rows."""
    candidates = df.select(col(id_column).alias("id"), "total_votes", "score")
    return take_top_n(candidates, ranking_order("id"), n).select(
        "id", "position", "total_votes", "score"
    )


def get_top_images_per_subtree(
    metrics: DataFrame, images: DataFrame, hierarchy: Hierarchy, n: int
) -> DataFrame:
    """Return the top ``n`` images in each category subtree.

    An image outside its own category's top N cannot be in an ancestor's top N, so only each category's top N are
    fanned out to its ancestors.
    """
    order = ranking_order("image_id")
    category_top = take_top_n_per_group(
        metrics.join(get_image_categories(images), "image_id"), "category_id", order, n
    )
    subtree_top = take_top_n_per_group(
        hierarchy.fan_out(category_top), "category_id", order, n
    )
    return subtree_top.select("category_id", "image_id", "position", *MEASURES)


def rank_by_score(metrics: DataFrame) -> DataFrame:
    """Return each image with its unique ``position``, its ``score_rank`` (shared by ties) and its ``percentile``."""
    numbered = add_row_numbers(
        metrics.select("image_id", *MEASURES), ranking_order("image_id"), "position"
    )
    score_ranks = numbered.groupBy("score").agg(F.min("position").alias("score_rank"))
    ranked = join_dimension(
        numbered,
        score_ranks,
        "score",
        spread_by="image_id",
        dimension_rows=DISTINCT_SCORES,
    )
    image_count = numbered.agg(count("*")).scalar()
    percentile = (image_count - col("score_rank") + 1) / image_count
    return ranked.select(
        "image_id", *MEASURES, "score_rank", percentile.alias("percentile"), "position"
    )


def rank_images_by_tag(
    tags: DataFrame, image_tags: DataFrame, images: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each link between a known tag and image, with the image's measures and ``position`` within the tag."""
    image_metrics = select_with_id_as(images, "image_id", "title").join(
        metrics.select("image_id", *MEASURES), "image_id", "left"
    )
    link_metrics = join_dimension(
        image_tags, image_metrics, "image_id", spread_by="tag_id"
    )
    ranked = add_row_numbers_per_group(
        link_metrics, "tag_id", ranking_order("image_id"), "position"
    )
    tag_names = select_with_id_as(tags, "tag_id", tag_name="name")
    enriched = join_dimension(
        ranked, tag_names, "tag_id", spread_by="image_id", distributed_like=image_tags
    )
    return enriched.select(
        "tag_id", "image_id", "tag_name", "title", *MEASURES, "position"
    )
