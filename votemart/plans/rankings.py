"""Ranking jobs. Rankings are ordered by score descending, then vote count descending, then id ascending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votemart.operators import rankings
from votemart.operators.frames import labelled
from votemart.operators.numbering import take_top_n
from votemart.operators.tags import compute_tag_totals
from votemart.plans.layers import (
    get_hierarchy,
    get_image_metrics,
    make_table_reader,
    voted_images,
)
from votemart.schemas import INPUT_TABLES
from votemart.session import materialize
from votemart.sources.mart import Mart


def ordered_preview(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    table: str = "images",
    count: int = 5,
) -> DataFrame:
    """Return the first ``count`` rows of an input table in key order, with their ``position``."""
    key_columns = INPUT_TABLES[table].key
    df = make_table_reader(Mart(spark, input_dir, mart_dir))(table).select(
        *INPUT_TABLES[table].columns
    )
    return take_top_n(df, key_columns, count).select(
        *key_columns, "position", *df.drop(*key_columns).columns
    )


def top_by_score(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    count: int = 100,
) -> DataFrame:
    """Return the top images and top tags, labelled by ``level``. A tag's score is the mean of its images' scores."""
    mart = Mart(spark, input_dir, mart_dir)
    image_metrics = materialize(get_image_metrics(mart))
    tag_totals = compute_tag_totals(
        mart.read("tags"), mart.read("image_tags"), mart.read("images"), image_metrics
    )
    top_images = rankings.top(
        image_metrics.filter("total_votes > 0"), "image_id", count
    )
    top_tags = rankings.top(
        tag_totals.withColumnRenamed("avg_score", "score"), "tag_id", count
    )
    return labelled("level", {"image": top_images, "tag": top_tags})


def top_images_per_category(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` voted images in each category's subtree, for use on category pages."""
    mart = Mart(spark, input_dir, mart_dir)
    return rankings.get_top_images_per_subtree(
        voted_images(mart), mart.read("images"), get_hierarchy(mart), count
    )


def image_score_ranks(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compute each voted image's overall position, score rank and percentile (cumulative distribution)."""
    return rankings.rank_by_score(voted_images(Mart(spark, input_dir, mart_dir)))
