"""Jobs that describe the category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from votemart.operators.hierarchy import (
    build_breadcrumbs,
    find_cycles,
    summarize_subtrees,
)
from votemart.plans import layers
from votemart.sources.mart import Mart


def category_closure(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Publish the closure table, which pairs each category with itself and its ancestors, for downstream jobs.

    ``depth`` is the distance to the ancestor and is unbounded. Each pair appears once, even on a cycle.
    """
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        layers.refresh_hierarchy(release)
    return mart.read(layers.CLOSURE).drop("is_root")


def category_ancestors(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return the ancestor ids, breadcrumb and root of each existing category referenced by the uploads."""
    mart = Mart(spark, input_dir, mart_dir)
    return build_breadcrumbs(
        layers.get_hierarchy(mart), mart.read("categories"), mart.read("image_uploads")
    )


def category_cycle_check(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find the categories whose parent chain contains a cycle, and count their images, which roll up to no root."""
    mart = Mart(spark, input_dir, mart_dir)
    image_counts = (
        mart.read("images").groupBy("category_id").agg(count("*").alias("image_count"))
    )
    cyclic_categories = find_cycles(layers.get_hierarchy(mart), mart.read("categories"))
    return cyclic_categories.join(image_counts, "category_id", "left").fillna(
        0, ["image_count"]
    )


def category_subtree_summary(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Profile each category: subtree size and height, direct and subtree images and votes, share of parent's votes."""
    mart = Mart(spark, input_dir, mart_dir)
    categories = mart.read("categories")
    images = mart.read("images")
    return summarize_subtrees(
        layers.get_hierarchy(mart), categories, images, layers.voted_images(mart)
    )
