"""Data quality jobs that validate incoming rows against the constraints of their target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from votemart.functions.deltas import INSERT
from votemart.operators import constraints, periodic
from votemart.operators.changelog import validate_changes
from votemart.operators.frames import labelled, union_all
from votemart.plans.layers import get_live_votes, make_table_reader
from votemart.plans.votes import check_commands
from votemart.schemas import (
    IMAGE_UPLOADS,
    VOTE_KEY,
    PERIODIC_DELTAS,
    STORED_TABLES,
    USER_SIGNUPS,
    VOTE_COMMANDS,
)
from votemart.session import materialize
from votemart.sources.mart import Mart

VALID_COMMANDS = "valid_commands"
INVALID_COMMANDS = "invalid_commands"
ORPHAN_ROWS = "orphan_rows"


def validate_vote_commands(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    fail_on_reject: bool = False,
    strict_weeks: bool = False,
) -> DataFrame:
    """Deduplicate raw vote commands and split them into ``valid_commands`` and ``invalid_commands``.

    Returns the rejected rows with their first ``reason``: 'update_not_allowed', 'invalid_value', 'unsupported_op',
    'missing_key', 'unknown_image' or 'unknown_user'. If ``fail_on_reject`` is set, any rejection fails the whole batch.
    """
    mart = Mart(spark, input_dir, mart_dir)
    validated = materialize(
        check_commands(mart, mart.read("vote_commands"), strict_weeks)
    )
    rejected = validated.filter(col("reason").isNotNull())
    if fail_on_reject:
        constraints.raise_on_violations(
            rejected.select("seq", "reason"), "some vote commands are invalid"
        )
    with mart.release() as release:
        release.write(
            VALID_COMMANDS,
            validated.filter(col("reason").isNull()).select(*VOTE_COMMANDS.columns),
        )
        release.write(INVALID_COMMANDS, rejected)
    return mart.read(INVALID_COMMANDS).select("seq", "op", "reason", "deliveries")


def validate_vote_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows of both vote feeds by op and value, with a ``reason`` for those that cannot produce a delta.

    The change log should never contain such rows. Raw commands often do, since a DELETE may omit its value.
    """
    snapshot = Mart(spark, input_dir)
    feeds = {
        name: snapshot.read(name).select("op", "value")
        for name in ("vote_changes", "vote_commands")
    }
    return validate_changes(
        labelled("feed", feeds)
        .groupBy("feed", "op", "value")
        .agg(count("*").alias("row_count"))
    )


def validate_required_and_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all not-null and maximum length violations in the sign-ups and uploads, including tag names."""
    snapshot = Mart(spark, input_dir)
    feeds = (USER_SIGNUPS, IMAGE_UPLOADS)
    violations = {
        feed.name: constraints.find_value_violations(snapshot.read(feed.name), feed)
        for feed in feeds
    }
    return labelled("source", violations)


def validate_unique_keys(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Find incoming user ids, usernames, emails, image ids and vote pairs that already exist or are duplicated."""
    mart = Mart(spark, input_dir, mart_dir)

    def extract_keys(
        users: DataFrame, images: DataFrame, votes: DataFrame
    ) -> DataFrame:
        return union_all(
            [
                constraints.extract_key_values(
                    users,
                    {"user_id": ["id"], "username": ["username"], "email": ["email"]},
                ),
                constraints.extract_key_values(images, {"image_id": ["id"]}),
                constraints.extract_key_values(votes, {"vote_pair": VOTE_KEY}),
            ]
        )

    inserts = (
        mart.read("vote_commands")
        .filter(col("op") == INSERT)
        .select("seq", *VOTE_KEY)
        .distinct()
    )
    stored_keys = extract_keys(
        mart.read("users"), mart.read("images"), get_live_votes(mart)
    )
    return constraints.find_key_conflicts(
        stored_keys,
        extract_keys(mart.read("user_signups"), mart.read("image_uploads"), inserts),
    )


def validate_foreign_keys(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Count orphan rows for every foreign key in the stored tables and in incoming votes, uploads and corrections.

    Null foreign keys are valid. The orphan rows are written to ``orphan_rows``.
    """
    mart = Mart(spark, input_dir, mart_dir)
    tables = (*STORED_TABLES, VOTE_COMMANDS, IMAGE_UPLOADS, PERIODIC_DELTAS)
    key_usage = materialize(
        constraints.count_foreign_key_usage(make_table_reader(mart), tables)
    )
    with mart.release() as release:
        release.write(
            ORPHAN_ROWS,
            constraints.orphan_rows(make_table_reader(mart), tables, key_usage),
        )
    return constraints.summarize_foreign_keys(key_usage, tables)


def validate_periodic_domains(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the out-of-range dimension values in incoming corrections.

    ``strict_only`` flags a ``week_of_month`` of 6, which only the operational database rejects.
    """
    return periodic.find_domain_violations(
        Mart(spark, input_dir).read("periodic_deltas")
    )


def validate_grain_uniqueness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate bucket keys in incoming corrections, which would conflict if inserted as separate rows."""
    return periodic.find_duplicate_buckets(
        Mart(spark, input_dir).read("periodic_deltas")
    )
