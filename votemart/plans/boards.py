"""Live boards: small tables updated incrementally by each batch of vote changes, in the same release as the layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, weekofyear, year

from votemart.functions.deltas import INSERT
from votemart.functions.scoring import COUNTERS
from votemart.operators import metrics, tags, trends
from votemart.operators.frames import select_with_id_as
from votemart.operators.tallies import (
    aggregate_tallies,
    changes_to_tallies,
    votes_to_tallies,
)
from votemart.plans import layers
from votemart.schemas import VOTE_CHANGES
from votemart.session import materialize
from votemart.sources.mart import Mart, Release, Tables
from votemart.sources.parquet import Layout
from votemart.sources.tables import empty_table

LIVE_TAG_STATS = "live_tag_stats"
WEEKLY_LEADERS = "weekly_leaders"
VOTE_BURSTS = "vote_bursts"

# Keys of the mart counters that configure burst detection.
BURST_WINDOW = "burst_window_minutes"
BURST_SLIDE = "burst_slide_minutes"
BURST_VOTES = "burst_min_votes"

# State tables that store the running totals for each board.
_TAGGED_IMAGES = "live_tag_stats_images"
_ROOT_WEEK_TOTALS = "weekly_leaders_totals"
_BURST_WINDOWS = "vote_bursts_windows"

_ROOT_WEEK_KEY = ("year", "week_of_year", "root_id")
_WINDOW_KEY = ("image_id", "window_start", "window_end")
_DAILY_LAYOUT = Layout({"epoch_day": "unix_date(to_date(window_start))"})


def _merge_counter_deltas(
    release: Release, table: str, deltas: DataFrame, *key_cols: str
) -> None:
    release.update(
        table, deltas, lambda df: aggregate_tallies(df.unionByName(deltas), *key_cols)
    )


def _init_tag_stats(release: Release) -> None:
    image_totals = layers.get_image_metrics(release).select("image_id", *COUNTERS)
    release.write(_TAGGED_IMAGES, image_totals, layers.image_partition_layout(release))
    source_dfs = (release.read(name) for name in ("tags", "image_tags", "images"))
    totals = tags.compute_tag_totals(
        *source_dfs, metrics.scored(release.read(_TAGGED_IMAGES), "image_id")
    )
    release.write(LIVE_TAG_STATS, totals.drop("tag_name"))


def _update_tag_stats(release: Release, tallies: DataFrame) -> None:
    """Update tag statistics incrementally.

    Each tag stores the sum and count of its images' scores, so only the tag links of changed images are processed.
    """
    image_deltas = aggregate_tallies(tallies, "image_id")
    previous_scores = metrics.scored(release.read(_TAGGED_IMAGES, tallies), "image_id")
    tag_deltas = tags.compute_tag_deltas(
        release.read("image_tags"),
        release.read("images"),
        previous_scores,
        image_deltas,
    )
    tag_deltas = tag_deltas.join(
        select_with_id_as(release.read("tags"), "tag_id"), "tag_id"
    )
    _merge_counter_deltas(release, _TAGGED_IMAGES, image_deltas, "image_id")
    existing_stats = release.read(LIVE_TAG_STATS).drop("avg_score")
    release.write(
        LIVE_TAG_STATS,
        tags.aggregate_tag_stats(existing_stats.unionByName(tag_deltas), "tag_id"),
    )


def _aggregate_root_weeks(
    tables: Tables, tallies: DataFrame, images: DataFrame
) -> DataFrame:
    week_cols = (
        year("voted_at").alias("year"),
        weekofyear("voted_at").alias("week_of_year"),
    )
    category_totals = aggregate_tallies(
        metrics.add_category_id(tallies, images), "category_id", *week_cols
    )
    return aggregate_tallies(
        layers.get_hierarchy(tables).attach_root(category_totals), *_ROOT_WEEK_KEY
    )


def _init_leaders(release: Release) -> None:
    if not release.holds(layers.CLOSURE):
        layers.refresh_hierarchy(release)
    release.write(
        _ROOT_WEEK_TOTALS,
        _aggregate_root_weeks(
            release,
            votes_to_tallies(layers.get_live_votes(release)),
            release.read("images"),
        ),
    )
    release.write(
        WEEKLY_LEADERS, trends.weekly_leaders(release.read(_ROOT_WEEK_TOTALS))
    )


def _update_leaders(release: Release, tallies: DataFrame) -> None:
    weekly_deltas = _aggregate_root_weeks(
        release, tallies, layers.get_batch_images(release, tallies)
    )
    _merge_counter_deltas(release, _ROOT_WEEK_TOTALS, weekly_deltas, *_ROOT_WEEK_KEY)
    release.write(
        WEEKLY_LEADERS, trends.weekly_leaders(release.read(_ROOT_WEEK_TOTALS))
    )


def _aggregate_windows(tables: Tables, tallies: DataFrame) -> DataFrame:
    window = F.window(
        "changed_at",
        *(f"{tables.counters[name]} minutes" for name in (BURST_WINDOW, BURST_SLIDE)),
    )
    counts = aggregate_tallies(tallies.filter(col("op") == INSERT), "image_id", window)
    return counts.select("image_id", "window.start", "window.end", *COUNTERS).toDF(
        *_WINDOW_KEY, *COUNTERS
    )


def _filter_burst_windows(tables: Tables, windows: DataFrame) -> DataFrame:
    return windows.filter(col("total_votes") >= tables.counters[BURST_VOTES])


def _init_bursts(release: Release) -> None:
    has_log = release.holds(layers.APPLIED_CHANGES)
    applied_changes = (
        release.read(layers.APPLIED_CHANGES)
        if has_log
        else empty_table(release.spark, VOTE_CHANGES)
    )
    release.write(
        _BURST_WINDOWS,
        _aggregate_windows(release, changes_to_tallies(applied_changes)),
        _DAILY_LAYOUT,
    )
    release.write(
        VOTE_BURSTS,
        _filter_burst_windows(release, release.read(_BURST_WINDOWS)),
        _DAILY_LAYOUT,
    )


def _update_bursts(release: Release, tallies: DataFrame) -> None:
    window_deltas = materialize(_aggregate_windows(release, tallies))
    _merge_counter_deltas(release, _BURST_WINDOWS, window_deltas, *_WINDOW_KEY)
    bursts = _filter_burst_windows(release, release.read(_BURST_WINDOWS, window_deltas))
    release.update(VOTE_BURSTS, window_deltas, lambda _: bursts)


_BOARD_INITIALIZERS = {
    LIVE_TAG_STATS: _init_tag_stats,
    WEEKLY_LEADERS: _init_leaders,
    VOTE_BURSTS: _init_bursts,
}

# Bursts need commit times, which only the change log has. The other boards derive from the live votes and the catalog.
_LIVE_VOTE_UPDATERS = {
    LIVE_TAG_STATS: _update_tag_stats,
    WEEKLY_LEADERS: _update_leaders,
}


def ensure_board(
    mart: Mart, board: str, settings: Mapping[str, int] | None = None
) -> None:
    """Initialize a board from the mart's current state, unless it already exists with the same ``settings``."""
    with mart.release() as release:
        release.counters.update(settings or {})
        if not mart.holds(board) or release.counters != mart.counters:
            _BOARD_INITIALIZERS[board](release)


def update_boards(
    release: Release, changes: DataFrame, logged: DataFrame | None = None
) -> None:
    """Apply vote inserts and deletes to the existing boards.

    Bursts are updated only if ``logged`` provides the corresponding change log rows.
    """
    for board in filter(release.holds, _LIVE_VOTE_UPDATERS):
        _LIVE_VOTE_UPDATERS[board](release, changes_to_tallies(changes))
    if logged is not None and release.holds(VOTE_BURSTS):
        _update_bursts(release, changes_to_tallies(logged))


def rebuild_stale_boards(release: Release) -> None:
    """Rebuild the existing boards that are invalidated by catalog edits."""
    for board in filter(release.holds, _LIVE_VOTE_UPDATERS):
        _BOARD_INITIALIZERS[board](release)
