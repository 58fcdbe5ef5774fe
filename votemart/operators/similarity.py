"""Exact similarity joins: images by shared upvoters, and tags by co-occurrence on images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from votemart.operators import tags
from votemart.operators.frames import union_all
from votemart.operators.numbering import add_row_numbers_per_group
from votemart.operators.skew import join_dimension, get_shuffle_partitions
from votemart.session import materialize, materialize_with_count

# Floating-point tolerance, so that a bound such as 2/3 * 6 does not evaluate to just above an integer.
_SLACK = 1e-9

# Approximate number of members per side of the square tiles used for pairwise comparison within a group.
TILE_SIDE = 128


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, member_columns: tuple[str, str]
) -> DataFrame:
    """Join on ``join_key``, splitting each group into tiles across tasks. Both sides need the group size in ``width``."""
    num_bands = ceil(col("width") / TILE_SIDE)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    tile_key = [join_key, "row", "column"]
    all_bands = explode(sequence(lit(0).cast("bigint"), num_bands - 1))
    left_tiles = left.select(
        "*",
        pmod(xxhash64(member_columns[0]), num_bands).alias("row"),
        all_bands.alias("column"),
    )
    right_tiles = right.select(
        "*",
        all_bands.alias("row"),
        pmod(xxhash64(member_columns[1]), num_bands).alias("column"),
    )
    return (
        left_tiles.drop("width")
        .repartition(num_partitions, *tile_key)
        .join(
            right_tiles.drop("width").repartition(num_partitions, *tile_key), tile_key
        )
    )


def find_similar_images(
    votes: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Find all image pairs with at least ``min_shared`` common upvoters and a Jaccard index of at least ``min_jaccard``.

    Uses prefix filtering, following Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    Each image's upvoters are ranked by activity, most active first. If two images share k upvoters, the least active
    of them has rank k or greater in both. Candidate pairs are therefore generated only from upvoters with a large
    rank, which excludes users who upvote everything. The few candidates are then verified against all their upvoters.
    """
    upvotes = votes.filter(col("value") == 1).select("image_id", "user_id")
    image_counts = (
        upvotes.groupBy("image_id")
        .agg(count("*").alias("fans"))
        .filter(col("fans") >= min_shared)
    )
    user_counts = (
        upvotes.groupBy("user_id")
        .agg(count("*").alias("upvotes"))
        .filter(col("upvotes") > 1)
    )
    eligible = join_dimension(upvotes, image_counts, "image_id", spread_by="user_id")
    eligible = join_dimension(
        eligible, user_counts, "user_id", spread_by="image_id", distributed_like=upvotes
    )
    ranked = add_row_numbers_per_group(
        eligible, "image_id", [desc("upvotes"), "user_id"], "rank"
    )
    ranked = materialize(ranked.select("user_id", "image_id", "fans", "rank"))

    def meets_min_overlap(overlap: Column, combined_size: Column) -> Column:
        return (overlap >= min_shared) & (
            overlap >= combined_size * (min_jaccard / (1 + min_jaccard) - _SLACK)
        )

    # Size bounds: the smaller image's match has at least as many upvoters; the larger's has at least min_jaccard times as many.
    large_prefix = ranked.filter(
        meets_min_overlap(col("rank"), col("fans") * (1 + min_jaccard))
    )
    group_sizes = (
        large_prefix.groupBy("user_id")
        .agg(count("*").alias("width"))
        .filter(col("width") > 1)
    )
    large_prefix = materialize(
        join_dimension(large_prefix, group_sizes, "user_id", spread_by="image_id")
    )
    small_prefix = large_prefix.filter(meets_min_overlap(col("rank"), col("fans") * 2))
    join_sides = (
        df.toDF("user_id", side, f"{side}_fans", f"{side}_rank", "width")
        for side, df in (("small", small_prefix), ("large", large_prefix))
    )
    size_sum = col("small_fans") + col("large_fans")
    candidates = materialize(
        tiled_join(*join_sides, "user_id", ("small", "large"))
        .filter(
            expr("(small_fans, small) < (large_fans, large)")
            & meets_min_overlap(least("small_rank", "large_rank"), size_sum)
        )
        .select(
            "small", "large", col("small_fans").alias("fans"), size_sum.alias("both")
        )
        .distinct()
    )

    # Verifying a pair takes one row per upvoter of its smaller image, so skew can come from pairs, upvoters or both.
    upvoters = ranked.select("user_id", "image_id")
    num_chunks = ceil(col("fans") / TILE_SIDE)
    chunked_upvoters = ranked.select(
        "user_id",
        col("image_id").alias("small"),
        (col("rank") % num_chunks).alias("piece"),
    )
    chunked_candidates = candidates.withColumn(
        "piece", explode(sequence(lit(0).cast("bigint"), num_chunks - 1))
    )
    overlaps = (
        join_dimension(
            chunked_candidates, chunked_upvoters, ["small", "piece"], spread_by="large"
        )
        .join(upvoters.toDF("user_id", "large"), ["user_id", "large"])
        .groupBy("small", "large", "both")
        .agg(count("*").alias("shared_fans"))
    )
    pairs = overlaps.select(
        least("small", "large").alias("image_a"),
        greatest("small", "large").alias("image_b"),
        "shared_fans",
        (col("shared_fans") / (col("both") - col("shared_fans"))).alias("jaccard"),
    )
    return pairs.filter(
        (col("shared_fans") >= min_shared) & (col("jaccard") >= min_jaccard)
    )


def _count_narrow_pairs(links: DataFrame) -> DataFrame:
    """Count tag pairs on images with a bounded number of tags. Identical tag sets are expanded only once."""
    tag_sets = links.groupBy("image_id").agg(
        sort_array(collect_list("tag_id")).alias("tags")
    )
    exploded = (
        tag_sets.groupBy("tags")
        .count()
        .select("tags", "count", posexplode("tags").alias("index", "tag_a"))
    )
    remaining_tags = F.slice("tags", col("index") + 2, size("tags"))
    pairs = exploded.select(
        "tag_a", explode(remaining_tags).alias("tag_b"), "count"
    ).filter("tag_a < tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("count").alias("shared_images"))


def _generate_tiled_pairs(links: DataFrame) -> DataFrame:
    join_sides = (
        links.select("image_id", "width", col("tag_id").alias(side))
        for side in ("tag_a", "tag_b")
    )
    return (
        tiled_join(*join_sides, "image_id", ("tag_a", "tag_b"))
        .filter("tag_a < tag_b")
        .select("tag_a", "tag_b")
    )


def _generate_wide_pairs(links: DataFrame, narrow_pairs: DataFrame) -> DataFrame:
    """Return one row per wide (heavily tagged) image and tag pair that could also occur on another image.

    A tag on only one wide image can reach two shared images only in pairs that are also in ``narrow_pairs``, so those
    pairs are looked up instead of generated. Only tags that occur on multiple wide images need a self-join.
    """
    tag_recurrence = links.groupBy("tag_id").agg((count("*") > 1).alias("recurs"))
    links = materialize(links.join(tag_recurrence, "tag_id"))
    singletons = links.filter(~col("recurs"))
    recurring = links.filter("recurs")

    def lookup_pairs(
        singleton_column: str, other_column: str, other_links: DataFrame
    ) -> DataFrame:
        candidates = narrow_pairs.join(
            singletons.select("image_id", col("tag_id").alias(singleton_column)),
            singleton_column,
        )
        other_tags = other_links.select("image_id", col("tag_id").alias(other_column))
        return candidates.join(other_tags, ["image_id", other_column]).select(
            "tag_a", "tag_b"
        )

    singleton_pairs = [
        lookup_pairs("tag_a", "tag_b", links),
        lookup_pairs("tag_b", "tag_a", recurring),
    ]
    return union_all([_generate_tiled_pairs(recurring), *singleton_pairs])


def find_related_tags(image_tags: DataFrame) -> DataFrame:
    """Find tag pairs that co-occur on at least two images, with their Jaccard index and lift."""
    tag_usage = image_tags.groupBy("tag_id").agg(count("*").alias("images"))
    tag_usage, tag_count = materialize_with_count(tag_usage.filter(col("images") > 1))
    tags_per_image, image_count = materialize_with_count(
        tags.count_tags_per_image(image_tags)
    )
    links = join_dimension(
        image_tags,
        tag_usage,
        "tag_id",
        spread_by="image_id",
        how="left_semi",
        dimension_rows=tag_count,
    )
    links = join_dimension(
        links,
        tags_per_image,
        "image_id",
        spread_by="tag_id",
        dimension_rows=image_count,
    )

    is_wide = col("width") > TILE_SIDE
    narrow_pairs = materialize(_count_narrow_pairs(links.filter(~is_wide)))
    wide_pairs = _generate_wide_pairs(links.filter(is_wide), narrow_pairs).withColumn(
        "shared_images", lit(1)
    )
    pairs = (
        narrow_pairs.unionByName(wide_pairs)
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("shared_images").alias("shared_images"))
    )
    pairs = pairs.filter(col("shared_images") > 1)
    for side, other in (("a", "b"), ("b", "a")):
        side_counts = tag_usage.toDF(f"tag_{side}", f"images_{side}")
        side_links = image_tags.toDF("image_id", f"tag_{side}")
        pairs = join_dimension(
            pairs,
            side_counts,
            f"tag_{side}",
            spread_by=f"tag_{other}",
            dimension_rows=tag_count,
            distributed_like=side_links,
        )
    shared, images_a, images_b = (
        col(name).cast("double") for name in ("shared_images", "images_a", "images_b")
    )
    return pairs.select(
        "tag_a",
        "tag_b",
        "shared_images",
        "images_a",
        "images_b",
        (shared / (images_a + images_b - shared)).alias("jaccard"),
        (shared * image_count / (images_a * images_b)).alias("lift"),
    )
