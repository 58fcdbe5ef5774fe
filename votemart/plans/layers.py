"""A mart's metric layers, and the helpers that jobs use to read, build and maintain them.

Layers are built on demand, so a mart stores only those that its jobs have needed. Every job that changes votes
propagates the changes to all stored layers in the same release.

The ``votes`` table is partitioned by image and sorted by vote key (the image and user pair). Instead of rewriting it,
a batch appends the final state of each changed key to ``vote_outcomes``. ``get_live_votes`` merges the two on read,
and ``merge_outcomes`` compacts them into one table.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, month, struct

from votemart.functions.scoring import COUNTERS
from votemart.operators import metrics, periodic
from votemart.operators.changelog import get_latest_changes
from votemart.operators.constraints import ReadTable
from votemart.operators.feeds import unseen
from votemart.operators.frames import select_with_id_as, union_all
from votemart.operators.hierarchy import Hierarchy
from votemart.operators.keysets import KeySet, prefilter_by_keys
from votemart.operators.ledger import get_latest_outcomes, replace_votes, votes_after
from votemart.operators.numbering import get_max_id, add_row_numbers
from votemart.operators.skew import get_shuffle_partitions
from votemart.operators.tallies import (
    VERSION_COLUMNS,
    aggregate_tallies,
    changes_to_tallies,
    negate_tallies,
    add_version_columns,
    votes_to_tallies,
)
from votemart.schemas import VOTE_KEY, VOTES
from votemart.session import materialize_with_metric
from votemart.sources.mart import Mart, Release, Tables
from votemart.sources.parquet import Layout

IMAGE_METRICS = "image_metrics"
CATEGORY_METRICS = "category_metrics"
PERIODIC = "category_metrics_periodic"
LAYERS = (IMAGE_METRICS, CATEGORY_METRICS, PERIODIC)

CLOSURE = "category_closure"
APPLIED_CHANGES = "applied_changes"
RETRACTIONS = "retractions"
VOTE_OUTCOMES = "vote_outcomes"

# Monthly vote counts, including uncategorised votes. Maintained alongside the periodic table.
MONTHLY_VOTES = "monthly_votes"

# Inputs to the periodic table besides the live votes: corrections, and change log rows applied only by a backfill.
CORRECTED_BUCKETS = "corrected_buckets"
BACKFILLED_CHANGES = "backfilled_changes"

# Corrections applied to the category metrics since their last rebuild.
APPLIED_IMAGE_CORRECTIONS = "applied_image_corrections"

# Counter holding the last change log ``seq`` that is already included in the mart's snapshot of the votes.
SNAPSHOT_SEQ = "snapshot_seq"

_LAST_VOTE_ID = "last_vote_id"
_OUTCOME_ROWS = "vote_outcome_rows"
_VOTE = (*VOTES.columns, "seq")
_KEY_OF = {IMAGE_METRICS: "image_id", CATEGORY_METRICS: "category_id"}


def deleted_ids_table_name(table: str) -> str:
    """Return the name of the table that records the ids deleted from ``table``."""
    return f"deleted_{table}"


def get_hierarchy(tables: Tables) -> Hierarchy:
    """Load the hierarchy from the stored closure table, or compute it if none is stored."""
    if tables.holds(CLOSURE):
        return Hierarchy(tables.read(CLOSURE), tables.rows_written(CLOSURE))
    return Hierarchy.of(tables.read("categories"))


def refresh_hierarchy(release: Release) -> Hierarchy:
    """Compute and write the closure table for the release's categories."""
    hierarchy = Hierarchy.of(release.read("categories"))
    release.write(CLOSURE, hierarchy.closure)
    return hierarchy


def to_stored_votes(votes: DataFrame) -> DataFrame:
    """Convert votes to the mart's schema by adding the originating ``seq``, which is null for snapshot votes."""
    return votes.withColumn("seq", lit(None).cast("bigint"))


def _image_bucket(tables: Tables) -> str:
    return f"pmod(xxhash64(image_id), {get_shuffle_partitions(tables.spark)})"


def image_partition_layout(tables: Tables, *extra_sort_columns: str) -> Layout:
    """Return a layout with sorted files, hash-partitioned by image into one bucket per shuffle partition."""
    return Layout(
        {"image_bucket": _image_bucket(tables)}, ["image_id", *extra_sort_columns]
    )


def get_live_votes(tables: Tables, key_set: KeySet | None = None) -> DataFrame:
    """Return the votes that the layers count: the mart's copy if stored, or the input votes plus applied changes.

    If given, ``key_set`` filters the votes by vote key or image, and only the matching partitions are read.
    """

    def filter_by_keys(df: DataFrame) -> DataFrame:
        if key_set is None:
            return df
        return key_set.sifting().keep(
            df, None if "user_id" in key_set.keys.columns else "user_id"
        )

    if not tables.holds("votes"):
        votes = to_stored_votes(tables.read("votes"))
        if tables.holds(APPLIED_CHANGES):
            outcomes = get_latest_changes(tables.read(APPLIED_CHANGES))
            new_votes = add_row_numbers(
                outcomes.filter("is_live"), ["seq"], "id", after=get_max_id(votes)
            )
            votes = replace_votes(
                votes, KeySet.of(outcomes.select(*VOTE_KEY)), new_votes
            )
        return filter_by_keys(votes)
    votes = filter_by_keys(tables.read("votes", key_set and key_set.keys))
    if not tables.holds(VOTE_OUTCOMES):
        return votes
    outcomes = filter_by_keys(tables.read(VOTE_OUTCOMES))
    changed_keys = KeySet(outcomes.select(*VOTE_KEY), tables.counters[_OUTCOME_ROWS])
    return replace_votes(
        votes, changed_keys, get_latest_outcomes(outcomes).filter("is_live")
    )


def make_table_reader(tables: Tables) -> ReadTable:
    """Return a function that reads a table by name, resolving "votes" to the live votes."""
    return lambda name: get_live_votes(tables) if name == "votes" else tables.read(name)


def filter_after_snapshot(tables: Tables, changes: DataFrame) -> DataFrame:
    """Drop changes that are already included in the snapshot from which the mart was loaded."""
    snapshot_seq = tables.counters.get(SNAPSHOT_SEQ)
    return (
        changes if snapshot_seq is None else changes.filter(col("seq") > snapshot_seq)
    )


def get_pending_changes(tables: Tables) -> DataFrame:
    """Return the deduplicated change log rows that the mart has not applied."""
    changes = filter_after_snapshot(tables, tables.read("vote_changes")).distinct()
    return (
        changes.join(tables.read(APPLIED_CHANGES), "seq", "left_anti")
        if tables.holds(APPLIED_CHANGES)
        else changes
    )


def get_unprocessed_rows(
    tables: Tables, batch: DataFrame, *log_tables: str
) -> DataFrame | None:
    """Return the rows of a deduplicated batch that are not in any of ``log_tables``, or None if no rows remain."""
    return unseen(
        batch, [tables.read(name) for name in log_tables if tables.holds(name)]
    )


def get_image_metrics(tables: Tables) -> DataFrame:
    """Read the image metrics if stored, or compute them from the live votes."""
    if tables.holds(IMAGE_METRICS):
        return tables.read(IMAGE_METRICS)
    return metrics.scored(
        aggregate_tallies(votes_to_tallies(get_live_votes(tables)), "image_id"),
        "image_id",
    )


def voted_images(tables: Tables) -> DataFrame:
    """Return the measures of images with at least one live vote."""
    return (
        get_image_metrics(tables)
        .filter(col("total_votes") > 0)
        .drop("updated_at", "last_seq")
    )


def get_category_metrics(tables: Tables) -> DataFrame:
    """Read the category metrics if stored, or compute them from the live votes."""
    if tables.holds(CATEGORY_METRICS):
        return tables.read(CATEGORY_METRICS)
    totals = metrics.compute_category_totals(
        voted_images(tables), tables.read("images"), get_hierarchy(tables)
    )
    return metrics.scored(totals, "category_id")


def get_grain_metrics(
    tables: Tables, grain: str, hierarchy: Hierarchy | None = None
) -> DataFrame:
    """Read one grain's non-empty buckets from the periodic table if stored, or compute only that grain."""
    if tables.holds(PERIODIC):
        return periodic.select_grain(tables.read(PERIODIC), grain).filter(
            col("total_votes") > 0
        )
    tallies = metrics.add_category_id(
        votes_to_tallies(get_live_votes(tables)), tables.read("images")
    )
    return periodic.aggregate_grain(tallies, hierarchy or get_hierarchy(tables), grain)


def list_stored_layers(tables: Tables) -> list[str]:
    """Return the names of the layers stored in the mart."""
    return [layer for layer in LAYERS if tables.holds(layer)]


def _aggregate_by_month(tallies: DataFrame) -> DataFrame:
    return aggregate_tallies(
        tallies, F.year("voted_at").alias("year"), month("voted_at").alias("month")
    )


def get_monthly_votes(tables: Tables) -> DataFrame:
    """Return the vote counts of each month with at least one live vote."""
    monthly_totals = (
        tables.read(MONTHLY_VOTES)
        if tables.holds(MONTHLY_VOTES)
        else _aggregate_by_month(votes_to_tallies(get_live_votes(tables)))
    )
    return monthly_totals.filter(col("total_votes") > 0)


def get_periodic_tallies(tables: Tables, image_keys: KeySet | None = None) -> DataFrame:
    """Return versioned tallies of the periodic table's votes and backfilled changes, optionally filtered by image."""
    columns = (*VOTE_KEY, "voted_at", *COUNTERS, *VERSION_COLUMNS)
    tallies = add_version_columns(
        votes_to_tallies(get_live_votes(tables, image_keys)), "voted_at", order="id"
    ).select(*columns)
    if not tables.holds(BACKFILLED_CHANGES):
        return tallies
    backfilled = add_version_columns(
        changes_to_tallies(tables.read(BACKFILLED_CHANGES)), "voted_at"
    ).select(*columns)
    return tallies.unionByName(
        backfilled
        if image_keys is None
        else image_keys.keep(backfilled, spread_by="last_seq")
    )


def compute_periodic_metrics(
    tables: Tables, hierarchy: Hierarchy, year: int | None = None
) -> DataFrame:
    """Recompute the periodic table, or one year of it, preserving corrections for categories that still exist."""
    tallies = get_periodic_tallies(tables).filter(
        lit(year is None) | (F.year("voted_at") == year)
    )
    sources = ("votes", VOTE_OUTCOMES if tables.holds("votes") else APPLIED_CHANGES)
    image_ids = union_all(
        tables.read(name).select("image_id")
        for name in sources
        if name == "votes" or tables.holds(name)
    )
    categorised = metrics.add_category_id(
        tallies.drop("updated_at"), tables.read("images"), like=image_ids
    )
    categorised = add_version_columns(categorised, "voted_at", order="last_seq")
    row_count = image_ids.count()
    buckets = periodic.build_periodic_table(
        periodic.aggregate_all_grains(categorised, hierarchy, row_count)
    )
    if not tables.holds(CORRECTED_BUCKETS):
        return buckets
    corrections = tables.read(CORRECTED_BUCKETS).filter(
        lit(year is None) | (col("year") == year)
    )
    corrections = corrections.join(
        select_with_id_as(tables.read("categories"), "category_id"), "category_id"
    )
    return periodic.apply_aggregated_deltas(buckets, corrections, row_count)


def write_layer(release: Release, layer: str, df: DataFrame) -> None:
    """Overwrite a layer. Rebuilt category metrics exclude image corrections, so those can be reapplied.

    Periodic rows are already clustered, because their operators shuffle them before unpacking the dimensions.
    """
    layouts = {
        IMAGE_METRICS: image_partition_layout(release),
        CATEGORY_METRICS: Layout(sort_by=["category_id"]),
        PERIODIC: Layout(
            {"year": "year", "grain": "grain"}, ["category_id", "updated_at"]
        ),
    }
    release.write(layer, df, layouts[layer], clustered=layer == PERIODIC)
    if layer == CATEGORY_METRICS:
        release.forget(APPLIED_IMAGE_CORRECTIONS)


def build_layers(
    release: Release,
    layers: Collection[str],
    as_of: datetime,
    image_totals: DataFrame | None = None,
) -> None:
    """Rebuild ``layers`` from the live votes. The all-time layers use ``image_totals`` instead, if given."""
    if IMAGE_METRICS in layers:
        totals = (
            aggregate_tallies(votes_to_tallies(get_live_votes(release)), "image_id")
            if image_totals is None
            else image_totals
        )
        write_layer(
            release,
            IMAGE_METRICS,
            metrics.build_metrics_table(
                totals.filter(col("total_votes") > 0), "image_id", as_of
            ),
        )
    if CATEGORY_METRICS in layers or PERIODIC in layers:
        rebuild_hierarchy_layers(release, layers, as_of, image_totals)


def rebuild_hierarchy_layers(
    release: Release,
    layers: Collection[str],
    as_of: datetime,
    image_totals: DataFrame | None = None,
) -> None:
    """Rebuild the closure table and any of ``layers`` that depend on it.

    Category metrics are rolled up from ``image_totals`` if given, otherwise from the image metrics.
    """
    if PERIODIC in layers:
        release.write(
            MONTHLY_VOTES,
            _aggregate_by_month(votes_to_tallies(get_live_votes(release))),
        )
    hierarchy = refresh_hierarchy(release)
    if PERIODIC in layers:
        write_layer(release, PERIODIC, compute_periodic_metrics(release, hierarchy))
    if CATEGORY_METRICS in layers:
        image_totals = voted_images(release) if image_totals is None else image_totals
        totals = metrics.compute_category_totals(
            image_totals, release.read("images"), hierarchy
        ).filter(col("total_votes") > 0)
        write_layer(
            release,
            CATEGORY_METRICS,
            metrics.build_metrics_table(totals, "category_id", as_of),
        )


def ensure_layers(mart: Mart, layers: Collection[str], as_of: datetime) -> None:
    """Build and publish any of ``layers`` that are missing from the mart."""
    with mart.release() as release:
        build_layers(
            release, [layer for layer in layers if not mart.holds(layer)], as_of
        )


def upsert_layer_deltas(
    release: Release, layer: str, deltas: DataFrame, near: DataFrame | None = None
) -> None:
    """Upsert one versioned delta per key into a layer.

    ``near`` is an optional DataFrame that covers the same partitions as ``deltas`` but is cheaper to scan.
    """

    def merge_deltas(existing: DataFrame) -> DataFrame:
        if layer == PERIODIC:
            return periodic.apply_aggregated_deltas(existing, deltas, existing.count())
        return metrics.apply_deltas(existing, deltas, _KEY_OF[layer])

    release.update(
        layer,
        deltas if near is None else near,
        merge_deltas,
        clustered=layer == PERIODIC,
    )


def get_batch_images(tables: Tables, changes: DataFrame) -> DataFrame:
    """Return ``id`` and ``category_id`` of the images referenced by ``changes``. May include other images."""
    return prefilter_by_keys(
        tables.read("images").select("id", "category_id"),
        changes.selectExpr("image_id AS id"),
    )


def _upsert_periodic_deltas(
    release: Release, tallies: DataFrame, images: DataFrame
) -> None:
    """Upsert change tallies for every ancestor and grain. Only the partitions for the votes' years are rewritten."""
    categorised = metrics.add_category_id(
        add_version_columns(tallies, "voted_at"), images
    )
    deltas = periodic.aggregate_all_grains(categorised, get_hierarchy(release.before))
    upsert_layer_deltas(
        release, PERIODIC, deltas, near=tallies.select(F.year("voted_at").alias("year"))
    )


def _reverse_backfilled_changes(
    release: Release, logged: DataFrame | None
) -> list[DataFrame]:
    """Remove ``logged`` changes from the backfill log, and return negated tallies to avoid double-counting them."""
    if logged is None or not release.holds(BACKFILLED_CHANGES):
        return []
    backfilled = release.read(BACKFILLED_CHANGES)
    release.write(BACKFILLED_CHANGES, backfilled.join(logged, "seq", "left_anti"))
    return [
        negate_tallies(changes_to_tallies(backfilled.join(logged, "seq", "left_semi")))
    ]


def apply_to_layers(
    release: Release,
    changes: DataFrame,
    layers: Collection[str] = LAYERS,
    logged: DataFrame | None = None,
) -> None:
    """Apply vote inserts and deletes to the stored layers, using the catalog as it was before the release.

    If the changes come from the change log, ``logged`` contains the corresponding log rows.
    """
    reversals = _reverse_backfilled_changes(release, logged)
    layers = [layer for layer in layers if release.holds(layer)]
    tallies = changes_to_tallies(changes)
    image_deltas = aggregate_tallies(
        add_version_columns(tallies, "changed_at"), "image_id"
    )
    if IMAGE_METRICS in layers:
        upsert_layer_deltas(release, IMAGE_METRICS, image_deltas, near=changes)
    if not (CATEGORY_METRICS in layers or PERIODIC in layers):
        return
    images = get_batch_images(release.before, changes)
    if PERIODIC in layers:
        tally_dfs = (
            df.select("seq", "image_id", "voted_at", *COUNTERS)
            for df in (tallies, *reversals)
        )
        _upsert_periodic_deltas(release, union_all(tally_dfs), images)
    if PERIODIC in layers and release.holds(MONTHLY_VOTES):
        release.write(
            MONTHLY_VOTES,
            aggregate_tallies(
                release.read(MONTHLY_VOTES).unionByName(_aggregate_by_month(tallies)),
                "year",
                "month",
            ),
        )
    if CATEGORY_METRICS in layers:
        category_deltas = metrics.compute_category_totals(
            image_deltas, images, get_hierarchy(release.before)
        )
        upsert_layer_deltas(release, CATEGORY_METRICS, category_deltas)


def write_votes(release: Release, votes: DataFrame, clustered: bool = False) -> None:
    """Overwrite the mart's votes and drop any appended outcomes."""
    release.write("votes", votes, image_partition_layout(release, "user_id"), clustered)
    release.forget(VOTE_OUTCOMES)
    release.counters.pop(_OUTCOME_ROWS, None)


def merge_outcomes(release: Release) -> None:
    """Compact appended outcomes into the ``votes`` table, so that it contains exactly the live votes."""
    if release.holds(VOTE_OUTCOMES) or not release.holds("votes"):
        write_votes(release, get_live_votes(release))


def store_votes(release: Release, outcomes: DataFrame) -> DataFrame:
    """Delete the existing vote for each key in ``outcomes``, then insert and return the rows marked ``is_live``.

    New votes get increasing ids in ``seq`` order, starting after the mart's last assigned id. A mart's first batch
    also copies the input votes; later batches only append.
    """
    outcomes, (outcome_count, live_count) = materialize_with_metric(
        outcomes, struct(count("*"), count_if("is_live"))
    )
    if _LAST_VOTE_ID not in release.counters:
        release.counters[_LAST_VOTE_ID] = get_max_id(get_live_votes(release.before))
    new_votes = add_row_numbers(
        outcomes.filter("is_live"), ["seq"], "id", after=release.counters[_LAST_VOTE_ID]
    )
    release.counters[_LAST_VOTE_ID] += live_count
    batch = new_votes.unionByName(
        outcomes.filter("NOT is_live"), allowMissingColumns=True
    )
    if not release.holds("votes"):
        bucket = expr(_image_bucket(release))
        estimated_rows = release.read("votes").count() + outcome_count
        write_votes(
            release,
            votes_after(get_live_votes(release.before), batch, bucket, estimated_rows),
            clustered=True,
        )
    elif outcome_count:
        offset = release.counters.get(_OUTCOME_ROWS, 0)
        batch = batch.select(
            *_VOTE, "is_live", lit(offset).cast("bigint").alias("batch_start")
        )
        release.append(VOTE_OUTCOMES, batch.sortWithinPartitions(*VOTE_KEY))
        release.counters[_OUTCOME_ROWS] = offset + outcome_count
    return new_votes.select(*_VOTE)


def replace_table(release: Release, name: str, df: DataFrame) -> None:
    """Replace an input table with a new copy. The layers must be rebuilt separately."""
    if name == "votes":
        write_votes(release, to_stored_votes(df))
        release.counters.pop(_LAST_VOTE_ID, None)
    else:
        release.write(name, df)
    if name == "categories" and release.holds(CLOSURE):
        refresh_hierarchy(release)
