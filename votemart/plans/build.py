"""Jobs that build, rebuild and compact an entire mart."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from votemart.defaults import RUN_TIME, SNAPSHOT_TIME
from votemart.functions.scoring import MEASURES, WIDE_SCORE_TYPE
from votemart.operators import constraints, metrics
from votemart.operators.frames import labelled
from votemart.operators.tallies import aggregate_tallies, get_tallies_after_changes
from votemart.plans import layers
from votemart.plans.layers import CATEGORY_METRICS, IMAGE_METRICS, PERIODIC
from votemart.plans.tags import TAG_STATS, write_tag_stats
from votemart.plans.votes import APPLIED_COMMANDS, REJECTED_COMMANDS
from votemart.schemas import IMAGE_TAGS, STORED_TABLES, TAGS
from votemart.sources.mart import Mart

log = logging.getLogger(__name__)

VIOLATIONS = "violations"


def mart_initial_load(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    with_tags: bool = True,
    fail_on_violation: bool = False,
) -> DataFrame:
    """Build the image, category, periodic and tag layers from the six source tables and publish them atomically.

    Key, limit and foreign key constraint violations are written to the ``violations`` table; with
    ``fail_on_violation`` they abort the release. The job is idempotent. Returns the row count and counter totals of
    each stored layer.
    """
    mart = Mart(spark, input_dir, mart_dir)
    tables_to_validate = [
        table for table in STORED_TABLES if with_tags or table not in (TAGS, IMAGE_TAGS)
    ]
    layer_tables = {
        "image": IMAGE_METRICS,
        "category": CATEGORY_METRICS,
        "periodic": PERIODIC,
    }
    with mart.release() as release:
        layers.build_layers(release, layers.LAYERS, run_time)
        if with_tags:
            write_tag_stats(release, run_time)
            layer_tables["tag"] = TAG_STATS
        release.write(
            VIOLATIONS,
            constraints.violations(layers.make_table_reader(mart), tables_to_validate),
        )
        if fail_on_violation:
            constraints.raise_on_violations(
                release.read(VIOLATIONS), "the stored tables break their rules"
            )
    if mart.rows_written(VIOLATIONS):
        log.warning(
            "%d broken rules are listed in the table %s",
            mart.rows_written(VIOLATIONS),
            VIOLATIONS,
        )
    return labelled(
        "layer",
        {
            layer: metrics.summarize_table(mart.read(table))
            for layer, table in layer_tables.items()
        },
    )


def rebuild_all_metrics(
    spark: SparkSession,
    input_dir: str,
    mart_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Recompute the image and category metrics from the live votes and overwrite both tables atomically.

    The votes are scanned once. Periodic metrics and tag statistics are unchanged. Returns both tables by ``level``.
    """
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        layers.build_layers(release, (IMAGE_METRICS, CATEGORY_METRICS), run_time)
    metrics_df = metrics.union_metric_levels(
        mart.read(IMAGE_METRICS), mart.read(CATEGORY_METRICS)
    )
    return metrics_df.select("level", "id", *MEASURES, "updated_at")


def rebuild_after_failure(
    spark: SparkSession, input_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test failure recovery on the cluster's storage: abort a rebuild between its two writes, then restart it.

    Runs in an isolated mart. The rebuild includes the change log so that its result differs from the first release.
    Returns a summary of what a newly opened reader sees in each ``phase``; 'after_failure' must equal 'before'.
    """
    mart = Mart(spark, input_dir)
    layers.ensure_layers(mart, (IMAGE_METRICS, CATEGORY_METRICS), SNAPSHOT_TIME)
    image_totals = aggregate_tallies(
        get_tallies_after_changes(mart.read("votes"), layers.get_pending_changes(mart)),
        "image_id",
    )

    def summarize_published_metrics() -> DataFrame:
        reader = Mart(spark, input_dir, mart.folder)
        score_sum = (
            coalesce(F.sum("score"), lit(0)).cast(WIDE_SCORE_TYPE).alias("score_sum")
        )
        levels = {
            "image": reader.read(IMAGE_METRICS),
            "category": reader.read(CATEGORY_METRICS),
        }
        return labelled(
            "level",
            {
                level: metrics.summarize_table(df, score_sum)
                for level, df in levels.items()
            },
        )

    phases = {"before": summarize_published_metrics()}

    aborted_release = mart.release()
    layers.build_layers(aborted_release, [IMAGE_METRICS], run_time, image_totals)
    rows_written = aborted_release.rows_written(IMAGE_METRICS)
    log.info("stopping a rebuild that has written %d image rows", rows_written)
    phases["after_failure"] = summarize_published_metrics()

    with Mart(spark, input_dir, mart.folder).release() as restarted_release:
        layers.build_layers(
            restarted_release, (IMAGE_METRICS, CATEGORY_METRICS), run_time, image_totals
        )
    phases["after_restart"] = summarize_published_metrics()
    return labelled("phase", phases)


def merge_votes(
    spark: SparkSession, input_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Merge the outcomes appended by batches into the votes table, and compact each feed log into one directory.

    The live votes are unchanged. Schedule this job between batches, e.g. nightly. Returns the live votes.
    """
    mart = Mart(spark, input_dir, mart_dir)
    with mart.release() as release:
        layers.merge_outcomes(release)
        for name in filter(
            mart.holds, (layers.APPLIED_CHANGES, APPLIED_COMMANDS, REJECTED_COMMANDS)
        ):
            release.write(name, mart.read(name).sort("seq"))
    return mart.read("votes")
