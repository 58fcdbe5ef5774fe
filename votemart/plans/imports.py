"""Jobs that import new users, images, tags and categories, enforcing each table's constraints."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from votemart.defaults import RUN_TIME
from votemart.operators import imports
from votemart.operators.hierarchy import find_cycles
from votemart.operators.imports import ACCEPTED
from votemart.operators.numbering import assign_ids, get_max_id
from votemart.plans import layers
from votemart.plans.moves import CYCLES
from votemart.schemas import (
    CATEGORY_REQUESTS,
    IMAGE_UPLOADS,
    IMAGES,
    USER_SIGNUPS,
    USERS,
    Table,
)
from votemart.session import materialize
from votemart.sources.mart import Mart, Release, Tables

REJECTED_TAG_NAMES = "rejected_tag_names"


def _outcomes_table_name(feed: Table) -> str:
    return f"{feed.name}_outcomes"


def _outcomes(tables: Tables, feed: Table, delivery: str) -> DataFrame:
    return (
        tables.read(_outcomes_table_name(feed))
        .filter(col("delivery") == delivery)
        .drop("delivery")
    )


def _get_pending_lines(tables: Tables, feed: Table, delivery: str) -> DataFrame:
    """Return the lines of a delivery that have no recorded outcome yet."""
    lines = tables.read(feed.name)
    if tables.holds(_outcomes_table_name(feed)):
        return lines.join(_outcomes(tables, feed, delivery), "line_no", "left_anti")
    return lines


def _write_import_outcomes(
    release: Release,
    feed: Table,
    delivery: str,
    validated: DataFrame,
    outcomes: DataFrame,
) -> None:
    """Record each line's outcome, and quarantine the rejected lines with their original values."""
    release.append(
        _outcomes_table_name(feed), outcomes.withColumn("delivery", lit(delivery))
    )
    rejected = validated.filter(col("outcome") != ACCEPTED).select(
        *feed.columns, col("outcome").alias("reason")
    )
    release.append(
        f"rejected_{feed.name}", rejected.withColumn("delivery", lit(delivery))
    )


def _upsert_tags(release: Release, uploads: DataFrame, delivery: str) -> DataFrame:
    """Insert any missing tags referenced by ``uploads``, and return all resolved tag names with their ids."""
    tags = release.read("tags")
    tag_names = imports.explode_tag_names(uploads)
    rejected = tag_names.filter(col("reason").isNotNull()).withColumn(
        "delivery", lit(delivery)
    )
    if release.holds(REJECTED_TAG_NAMES):
        rejected = rejected.subtract(release.read(REJECTED_TAG_NAMES))
    release.append(REJECTED_TAG_NAMES, rejected)
    resolved_tags = imports.resolve_tag_names(tag_names, tags)
    release.append("tags", imports.get_new_tags(resolved_tags), initial=tags)
    return resolved_tags


def user_import(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    delivery: str | None = None,
) -> DataFrame:
    """Import raw sign-ups into ``users`` in line order, keeping id, username and email unique.

    Returns each line's ``outcome``: 'missing_value', 'too_long', 'bad_time', 'duplicate' or 'accepted'. Missing ids
    are assigned after the maximum known id, and rejected lines go to ``rejected_user_signups``. Each line is
    processed once per ``delivery``, which defaults to the input directory, so reruns are idempotent.
    """
    mart = Mart(spark, input_dir, mart_dir)
    users = mart.read("users")
    delivery = delivery or mart.input_dir
    validated = materialize(
        imports.validate_signups(
            _get_pending_lines(mart, USER_SIGNUPS, delivery), users, run_time
        )
    )
    outcomes = validated.select(
        "line_no",
        "outcome",
        col("new_id").alias("user_id"),
        col("new_time").alias("created_at"),
    )
    with mart.release() as release:
        release.append(
            "users", imports.get_accepted_rows(validated, USERS), initial=users
        )
        _write_import_outcomes(release, USER_SIGNUPS, delivery, validated, outcomes)
    return _outcomes(mart, USER_SIGNUPS, delivery)


def image_import(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    delivery: str | None = None,
) -> DataFrame:
    """Import raw uploads into ``images`` in line order, and publish their tags and tag links in the same release.

    Returns each line's ``outcome``: 'missing_value', 'too_long', 'bad_time', 'unknown_user', 'unknown_category',
    'duplicate' or 'accepted'. Rejected lines go to ``rejected_image_uploads``; an invalid tag name drops only that
    tag link. Each line is processed once per ``delivery``, which defaults to the input directory.
    """
    mart = Mart(spark, input_dir, mart_dir)
    images = mart.read("images")
    delivery = delivery or mart.input_dir
    uploads = _get_pending_lines(mart, IMAGE_UPLOADS, delivery)
    validated = materialize(
        imports.validate_uploads(
            uploads, images, mart.read("users"), mart.read("categories"), run_time
        )
    )
    is_accepted = col("outcome") == ACCEPTED
    outcomes = validated.select(
        "line_no",
        "outcome",
        col("new_id").alias("image_id"),
        col("new_time").alias("uploaded_at"),
        when(is_accepted, size(imports.valid_tag_names())).alias("tag_count"),
    )
    with mart.release() as release:
        release.append(
            "images", imports.get_accepted_rows(validated, IMAGES), initial=images
        )
        _write_import_outcomes(release, IMAGE_UPLOADS, delivery, validated, outcomes)
        accepted = validated.filter(is_accepted)
        links = imports.new_links(accepted, _upsert_tags(release, accepted, delivery))
        release.append("image_tags", links, initial=mart.read("image_tags"))
    return _outcomes(mart, IMAGE_UPLOADS, delivery)


def category_import(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Import requested categories in line order, and publish them together with the updated closure table.

    Returns each line's ``outcome``: 'missing_value', 'too_long', 'duplicate', 'unknown_parent' or 'accepted', plus the
    id, ancestor count and root for accepted lines. A parent must already exist, or be the line itself or an earlier
    accepted line. Rejected lines go to ``rejected_category_requests``, and all cycles to ``category_cycles``. Each
    line is processed once per ``delivery``, which defaults to the input directory.
    """
    mart = Mart(spark, input_dir, mart_dir)
    categories = mart.read("categories")
    delivery = delivery or mart.input_dir
    validated = materialize(
        imports.validate_category_requests(
            _get_pending_lines(mart, CATEGORY_REQUESTS, delivery), categories
        )
    )
    accepted = validated.filter(col("outcome") == ACCEPTED).selectExpr(
        "new_id AS id", "name", "parent_id"
    )
    with mart.release() as release:
        release.append("categories", accepted, initial=categories)
        outcomes = validated.selectExpr("line_no", "outcome", "new_id AS category_id")
        _write_import_outcomes(
            release, CATEGORY_REQUESTS, delivery, validated, outcomes
        )
        hierarchy = layers.refresh_hierarchy(release)
        release.write(CYCLES, find_cycles(hierarchy, release.read("categories")))
    outcomes = _outcomes(mart, CATEGORY_REQUESTS, delivery)
    ancestors_by_line = outcomes.join(mart.read(layers.CLOSURE), "category_id").groupBy(
        "line_no"
    )
    root_id = F.max(when(col("is_root"), col("ancestor_id")))
    summary = ancestors_by_line.agg(
        count("*").cast("int").alias("ancestor_count"), root_id.alias("root_id")
    )
    return outcomes.join(summary, "line_no", "left")


def tag_names_upsert(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Resolve every tag name in the uploads to a tag id, creating missing tags in order of first appearance.

    Names are matched exactly. Names that are null or too long go to ``rejected_tag_names``.
    """
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        resolved_tags = _upsert_tags(
            release, mart.read("image_uploads"), delivery or mart.input_dir
        )
    return resolved_tags.withColumnsRenamed({"name": "tag_name", "id": "tag_id"})


def assign_surrogate_ids(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Fill in missing image ids, starting after the maximum stored or incoming id. Uploads are not validated."""
    mart = Mart(spark, input_dir, mart_dir)
    lines = mart.read("image_uploads").select(
        "line_no", "id", col("id").isNull().alias("is_assigned")
    )
    return assign_ids(lines, ["line_no"], after=get_max_id(mart.read("images"), lines))
