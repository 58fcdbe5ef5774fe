"""Per-tag metrics. A tag's score is the unweighted mean of its images' scores, so no single image dominates it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from votemart.functions.scoring import (
    COUNTERS,
    MEASURES,
    bucket_score,
    to_hundredths,
    mean_score,
    compute_score,
)
from votemart.operators.frames import select_with_id_as
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.keysets import KeySet
from votemart.operators.metrics import get_image_categories
from votemart.operators.skew import repartition_by_row_count, join_dimension
from votemart.operators.tallies import counter_aggs, votes_to_tallies
from votemart.session import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

STAT_COLUMNS = ("image_count", *COUNTERS, "avg_score")

# Base measures from which the statistics are derived. All are additive across images.
TAG_SUM_COLUMNS = ("image_count", *COUNTERS, "scored_images", "score_hundredths")

_USER_DAY_KEY = ("user_id", "vote_date")


def _compute_image_contributions(df: DataFrame) -> DataFrame:
    """Compute each image's contribution to its tags. Images without metrics are counted but excluded from the mean."""
    has_metrics = col("score").isNotNull().cast("int")
    contributions = {
        "image_count": lit(1),
        "scored_images": has_metrics,
        "score_hundredths": to_hundredths(col("score")),
    }
    return df.withColumns(contributions).fillna(0, list(TAG_SUM_COLUMNS))


def aggregate_tag_stats(df: DataFrame, *key: str) -> DataFrame:
    """Sum ``TAG_SUM_COLUMNS`` per key and derive ``avg_score``, which is 0 if no image has a score."""
    totals = df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in TAG_SUM_COLUMNS)
    )
    return totals.withColumn(
        "avg_score", mean_score(col("score_hundredths"), col("scored_images"))
    )


def _join_image_contributions(
    image_tags: DataFrame, images: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Join each image-tag link to its image's contribution, dropping links with no match in ``images``."""
    image_metrics = images.join(
        metrics.select("image_id", *MEASURES), "image_id", "left"
    )
    return join_dimension(
        image_tags,
        _compute_image_contributions(image_metrics),
        "image_id",
        spread_by="tag_id",
    )


def compute_tag_totals(
    tags: DataFrame, image_tags: DataFrame, images: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return ``tag_name``, ``TAG_SUM_COLUMNS`` and ``avg_score`` for each tag linked to a known image.

    Tags are joined after the aggregation so that popular tags cannot skew the join.
    """
    totals = aggregate_tag_stats(
        _join_image_contributions(
            image_tags, select_with_id_as(images, "image_id"), metrics
        ),
        "tag_id",
    )
    return totals.join(select_with_id_as(tags, "tag_id", tag_name="name"), "tag_id")


def compute_tag_deltas(
    image_tags: DataFrame,
    images: DataFrame,
    metrics: DataFrame,
    image_deltas: DataFrame,
) -> DataFrame:
    """Compute the per-tag change in ``TAG_SUM_COLUMNS`` from applying one delta per image to the image ``metrics``."""
    image_deltas, delta_count = materialize_with_count(image_deltas)
    filter_affected = KeySet(image_deltas.select("image_id"), delta_count).keep
    old_metrics = filter_affected(metrics).select(
        "image_id", struct(*MEASURES).alias("old")
    )

    def get_old_value(measure: str) -> Column:
        return coalesce(col("old")[measure], lit(0))

    total, positive, negative = (
        get_old_value(counter) + col(counter) for counter in COUNTERS
    )
    new_score = when(total > 0, compute_score(positive - negative, total)).otherwise(0)
    changes = image_deltas.join(old_metrics, "image_id", "left").withColumns(
        {
            "image_count": lit(0),
            "scored_images": new_score.isNotNull().cast("int")
            - col("old.score").isNotNull().cast("int"),
            "score_hundredths": to_hundredths(
                coalesce(new_score, lit(0)) - get_old_value("score")
            ),
        }
    )
    valid_changes = changes.join(
        filter_affected(select_with_id_as(images, "image_id")), "image_id"
    )
    links = filter_affected(image_tags, spread_by="tag_id")
    link_deltas = join_dimension(
        links, valid_changes, "image_id", spread_by="tag_id", dimension_rows=delta_count
    )
    return aggregate_tag_stats(link_deltas, "tag_id").drop("avg_score")


def find_stale_tags(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Find tags whose vote total or mean score differs between ``stored`` and ``current``, and return both values."""
    join_sides = [
        df.selectExpr(
            "tag_id", f"total_votes AS {side}_total", f"avg_score AS {side}_avg_score"
        )
        for side, df in (("stored", stored), ("current", current))
    ]
    is_unchanged = expr(
        "stored_total <=> current_total AND stored_avg_score <=> current_avg_score"
    )
    mismatches = (
        join_sides[0].join(join_sides[1], "tag_id", "full").filter(~is_unchanged)
    )
    return mismatches.select(
        "tag_id",
        "stored_total",
        "current_total",
        "stored_avg_score",
        "current_avg_score",
    )


def aggregate_tags_by_category(
    tags: DataFrame,
    image_tags: DataFrame,
    images: DataFrame,
    metrics: DataFrame,
    hierarchy: Hierarchy,
) -> DataFrame:
    """Aggregate statistics for each tag within each category subtree."""
    direct_stats = aggregate_tag_stats(
        _join_image_contributions(image_tags, get_image_categories(images), metrics),
        "category_id",
        "tag_id",
    )
    valid_stats = direct_stats.join(
        select_with_id_as(tags, "tag_id"), "tag_id", "left_semi"
    )
    return aggregate_tag_stats(
        hierarchy.fan_out(valid_stats), "category_id", "tag_id"
    ).select("category_id", "tag_id", *STAT_COLUMNS)


def count_tags_per_image(image_tags: DataFrame) -> DataFrame:
    """Return the number of tags on each tagged image as ``width``."""
    return image_tags.groupBy("image_id").agg(count("*").alias("width"))


def _select_anchor_images(
    votes: DataFrame, vote_count: int, image_tags: DataFrame
) -> tuple[DataFrame, int]:
    """Return the ``votes`` count and ``anchor`` (most-tagged image) per user-day, plus the number of vote-tag pairs."""
    tagged_votes = join_dimension(
        votes,
        count_tags_per_image(image_tags),
        "image_id",
        spread_by="user_id",
        joined_rows=vote_count,
    )
    user_days = (
        repartition_by_row_count(tagged_votes, vote_count, *_USER_DAY_KEY)
        .groupBy(*_USER_DAY_KEY)
        .agg(
            max_by("image_id", "width").alias("anchor"),
            count("*").alias("votes"),
            F.sum("width").alias("width"),
        )
    )
    anchors, vote_tag_count = materialize_with_metric(user_days, F.sum("width"))
    return anchors.drop("width"), vote_tag_count or 0


def _get_non_anchor_tag_voters(
    votes: DataFrame, vote_count: int, anchors: DataFrame, image_tags: DataFrame
) -> DataFrame:
    """Return one row per user, ``vote_date`` and tag voted on, excluding the tags of that user-day's anchor image."""
    anchored_votes = join_dimension(
        votes,
        anchors.filter("votes > 1"),
        _USER_DAY_KEY,
        spread_by="image_id",
        joined_rows=vote_count,
    )
    non_anchor_votes = materialize(
        anchored_votes.filter("image_id != anchor").drop("votes")
    )
    vote_tags = join_dimension(
        non_anchor_votes,
        image_tags,
        "image_id",
        spread_by="user_id",
        joined_rows=vote_count,
    )
    vote_tags, vote_tag_count = materialize_with_count(vote_tags.drop("image_id"))
    anchor_tags = image_tags.withColumnRenamed("image_id", "anchor")
    non_anchor_tags = join_dimension(
        vote_tags,
        anchor_tags,
        ["anchor", "tag_id"],
        spread_by="user_id",
        how="left_anti",
        joined_rows=vote_tag_count,
    )
    voters = repartition_by_row_count(
        non_anchor_tags.select("tag_id", *_USER_DAY_KEY),
        vote_tag_count,
        "tag_id",
        *_USER_DAY_KEY,
    ).distinct()
    return voters.select("tag_id", "vote_date", lit(1).alias("voters"))


def aggregate_tags_by_day(
    tags: DataFrame, image_tags: DataFrame, votes: DataFrame
) -> DataFrame:
    """Compute pooled counters and score per tag and date, with exact distinct counts of images and voters.

    A naive distinct voter count needs one row per vote and tag, which is too expensive for a popular image with many
    tags. Instead, the most-tagged image of each user-day is chosen as its anchor. Voters are pre-aggregated per anchor
    before the join to tags, and the user's other votes that day count only for tags that are not on the anchor.
    This makes all measures additive.
    """
    key = ["tag_id", "vote_date"]
    valid_links = join_dimension(
        image_tags,
        select_with_id_as(tags, "tag_id"),
        "tag_id",
        spread_by="image_id",
        how="left_semi",
    )
    links = materialize(
        valid_links.groupBy("image_id", "tag_id").agg(count("*").alias("links"))
    )
    dated_votes = votes.withColumn("vote_date", to_date("voted_at"))
    vote_keys = dated_votes.select("image_id", *_USER_DAY_KEY)
    vote_count = votes.count()
    anchors, vote_tag_count = _select_anchor_images(vote_keys, vote_count, links)

    anchor_voters = anchors.select(
        col("anchor").alias("image_id"), "vote_date", lit(1).alias("voters")
    )
    tallies = votes_to_tallies(dated_votes).unionByName(
        anchor_voters, allowMissingColumns=True
    )
    tallies = repartition_by_row_count(
        tallies.select("image_id", "vote_date", *COUNTERS, "voters"),
        vote_count,
        "image_id",
        "vote_date",
    )
    image_days = tallies.groupBy("image_id", "vote_date").agg(
        *counter_aggs(), F.sum("voters").alias("voters")
    )
    tagged_image_days = join_dimension(
        links,
        image_days,
        "image_id",
        spread_by="tag_id",
        distributed_like=image_tags,
        joined_rows=vote_tag_count,
    )
    weighted_counters = (
        (col(counter) * col("links")).alias(counter) for counter in COUNTERS
    )
    contributions = tagged_image_days.select(
        *key, *weighted_counters, lit(1).alias("voted_images"), "voters"
    )
    contributions = contributions.unionByName(
        _get_non_anchor_tag_voters(vote_keys, vote_count, anchors, links.drop("links")),
        allowMissingColumns=True,
    )
    sum_aggs = (
        F.sum(name).alias(name) for name in (*COUNTERS, "voted_images", "voters")
    )
    daily_totals = (
        contributions.groupBy(*key)
        .agg(*sum_aggs)
        .dropna(subset=["vote_date", "voters"])
    )
    return daily_totals.select(
        *key, *COUNTERS, bucket_score().alias("score"), "voted_images", "voters"
    )
