"""Validate raw import lines in parallel, with the same result as inserting them sequentially."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    pmod,
    posexplode,
    row_number,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from votemart.functions.calendar import parse_timestamp
from votemart.operators.constraints import flag_parent_exists
from votemart.operators.frames import select_with_id_as, union_all
from votemart.operators.graph import connected_components
from votemart.operators.numbering import assign_ids, get_max_id
from votemart.operators.skew import join_dimension
from votemart.schemas import CATEGORIES, IMAGES, TAGS, USERS, Table
from votemart.session import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

ACCEPTED = "accepted"

# Approximate number of lines replayed per group at a time. Later lines return to the parallel passes.
LINES_PER_REPLAY = 200_000

_MOST_LEFT_BY_A_PASS = 0.7
_SAMPLES_PER_REPLAY = 100


def _value_rejection_reason(table: Table) -> Column:
    missing = reduce(
        or_, (isnull(column) for column in table.required if column != "id")
    )
    too_long = reduce(
        or_, (length(column) > limit for column, limit in table.max_length.items())
    )
    return when(missing, "missing_value").when(too_long, "too_long")


def _line_rejection_reason(table: Table, now: datetime) -> Column:
    """Return the first row-level constraint of ``table`` that a raw line violates, or null if there is none."""
    (time_col,) = table.defaults_to_now
    return _value_rejection_reason(table).when(
        col(time_col).isNotNull() & parse_timestamp(col(time_col), now).isNull(),
        "bad_time",
    )


def _encode_unique_key(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), value.cast("string"))


def _encode_unique_keys(columns: Sequence[str]) -> Column:
    """Encode a row's non-null unique keys as an array of ``column=value`` strings."""
    return array_compact(
        array(*(_encode_unique_key(name, col(name)) for name in columns))
    )


def _explode_unique_keys(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", explode("claims").alias("claim"))


def _explode_referenced_keys(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per unique key (``claims``) and parent key (``need``)."""
    return lines.select(
        "line_no",
        explode(array_compact(array_append("claims", col("need")))).alias("claim"),
    )


def _get_existing_keys(
    stored: DataFrame, unique_cols: Sequence[str], referenced_keys: DataFrame
) -> DataFrame:
    """Return the referenced keys that exist in ``stored``, with a ``line_no`` that sorts before all input lines."""
    stored_keys = stored.select(
        lit(-(2**63)).alias("line_no"),
        explode(_encode_unique_keys(unique_cols)).alias("claim"),
    )
    return materialize(
        stored_keys.join(
            referenced_keys.select("claim").distinct(), "claim", "left_semi"
        ).distinct()
    )


def _filter_pending_lines(
    lines: DataFrame, used_keys: DataFrame, has_parent: bool
) -> DataFrame:
    """Drop lines that conflict with ``used_keys`` or whose parent is a later line. Clear ``need`` once it is satisfied."""
    conflicts = join_dimension(
        _explode_unique_keys(lines),
        used_keys.select("claim"),
        "claim",
        spread_by="line_no",
        how="left_semi",
    )
    candidates = lines.join(conflicts, "line_no", "left_anti")
    if not has_parent:
        return candidates
    parents = used_keys.selectExpr("claim AS need", "line_no AS supplier")
    with_parents = join_dimension(
        candidates,
        parents,
        "need",
        spread_by="line_no",
        how="left",
        distributed_like=lines,
    )
    eligible = with_parents.where("supplier IS NULL OR supplier <= line_no")
    return eligible.select(
        "line_no", "claims", when(isnull("supplier"), col("need")).alias("need")
    )


def _resolve_dependencies(pending: DataFrame) -> DataFrame:
    """Return the confirmed decisions. A decision with an ``awaited`` line requires the same decision for that line.

    Pointer jumping doubles the distance covered on each iteration, so iterations are logarithmic in tree depth.
    """
    pending, unresolved_count = materialize_with_metric(pending, count("awaited"))
    while unresolved_count:
        ancestors = pending.selectExpr(
            "line_no AS awaited", "admitted", "awaited AS next", "true AS agrees"
        )
        joined = join_dimension(
            pending, ancestors, ["awaited", "admitted"], spread_by="line_no", how="left"
        )
        consistent = joined.where("awaited IS NULL OR agrees")
        advanced = consistent.selectExpr(
            "line_no", "claims", "admitted", "next AS awaited"
        )
        pending, unresolved_count = materialize_with_metric(advanced, count("awaited"))
    return pending.drop("awaited")


def _resolve_uncontested_lines(lines: DataFrame, has_parent: bool) -> DataFrame:
    """Return the ``claims`` and ``admitted`` flag of lines whose outcome doesn't depend on a key conflict.

    A line with the first occurrence of each of its unique keys is accepted if the first line with its parent key is.
    A line is rejected if no earlier line has its parent key, or if the only line that has it is rejected.
    """
    key_stats = (
        _explode_unique_keys(lines)
        .groupBy("claim")
        .agg(F.min("line_no").alias("first"), count("*").alias("claimants"))
    )
    first_counts = key_stats.groupBy(col("first").alias("line_no")).agg(
        count("*").alias("wins")
    )
    with_counts = lines.join(first_counts, "line_no", "left")
    is_uncontested = zeroifnull("wins") == size("claims")
    if not has_parent:
        return with_counts.where(is_uncontested).selectExpr(
            "line_no", "claims", "true AS admitted"
        )
    parents = key_stats.withColumnRenamed("claim", "need")
    with_parents = join_dimension(
        with_counts,
        parents,
        "need",
        spread_by="line_no",
        how="left",
        distributed_like=lines,
    )
    parent_line = when(col("first") < col("line_no"), col("first"))
    is_orphan = col("need").isNotNull() & parent_line.isNull()
    possible_decisions = when(is_uncontested & ~is_orphan, True), when(
        is_orphan | (col("claimants") == 1), False
    )
    is_accepted = explode(array_compact(array(*possible_decisions))).alias("admitted")
    return _resolve_dependencies(
        with_parents.select(
            "line_no", "claims", is_accepted, parent_line.alias("awaited")
        )
    )


def _take_earliest_lines(grouped: DataFrame) -> DataFrame:
    """Take roughly the first ``LINES_PER_REPLAY`` lines per group. Sampling the cutoff avoids moving a group to one task."""
    sample_interval = max(LINES_PER_REPLAY // _SAMPLES_PER_REPLAY, 1)
    sampled = grouped.where(pmod(xxhash64("line_no"), lit(sample_interval)) == 0)
    ranked = sampled.withColumn(
        "place", row_number().over(Window.partitionBy("group").orderBy("line_no"))
    )
    cutoff_rows = ranked.where(col("place") == LINES_PER_REPLAY // sample_interval)
    cutoffs, cutoff_count = materialize_with_count(
        cutoff_rows.selectExpr("group", "line_no AS last")
    )
    with_cutoffs = join_dimension(
        grouped,
        cutoffs,
        "group",
        spread_by="line_no",
        how="left",
        dimension_rows=cutoff_count,
    )
    return with_cutoffs.where("last IS NULL OR line_no <= last")


def _replay_groups(lines: DataFrame) -> DataFrame:
    """Sequentially resolve the earliest lines of each group connected by shared keys. Groups run in parallel."""

    def replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_group, used_keys = None, set()
        for batch in batches:
            accepted = []
            for group, _, unique_keys, parent_key in batch.itertuples(index=False):
                if group != current_group:
                    current_group, used_keys = group, set()
                accepted.append(
                    used_keys.isdisjoint(unique_keys)
                    and (parent_key is None or parent_key in used_keys)
                )
                if accepted[-1]:
                    used_keys.update(unique_keys)
            yield batch[["line_no", "claims"]].assign(admitted=accepted)

    referenced_keys = _explode_referenced_keys(lines)
    first_lines = referenced_keys.groupBy("claim").agg(F.min("line_no").alias("low"))
    edges = join_dimension(
        referenced_keys, first_lines, "claim", spread_by="line_no"
    ).selectExpr("line_no AS high", "low")
    groups = connected_components(edges.where("high > low")).toDF("line_no", "group")
    grouped = lines.join(groups, "line_no", "left").withColumn(
        "group", coalesce("group", "line_no")
    )
    ordered = (
        _take_earliest_lines(materialize(grouped))
        .repartition("group")
        .sortWithinPartitions("group", "line_no")
    )
    output_schema = "line_no bigint, claims array<string>, admitted boolean"
    return ordered.select("group", "line_no", "claims", "need").mapInPandas(
        replay_partition, output_schema
    )


def resolve_unique_conflicts(
    lines: DataFrame,
    stored: DataFrame,
    unique_cols: Sequence[str],
    parent: str | None = None,
) -> DataFrame:
    """Return the ``line_no`` of each line with no conflict on ``unique_cols`` with a stored row or earlier accepted line.

    A non-null ``parent`` column must also reference a stored row, the line itself or an earlier accepted line.

    Rejected lines don't reserve their keys, so one decision can depend on another. Each pass accepts the lines with no
    earlier conflict and drops their duplicates, which resolves any number of lines sharing one key, as well as entire
    parent-child trees. Conflict chains shrink by only a line or two per pass, so after a pass with little progress, the
    earliest lines of each independent group are replayed sequentially. This repeats until every line is resolved.
    """
    parent_key = _encode_unique_key("id", nullif(parent, "id") if parent else lit(None))
    pending = lines.select(
        "line_no",
        _encode_unique_keys(unique_cols).alias("claims"),
        parent_key.alias("need"),
    )
    is_unconstrained = (size("claims") == 0) & isnull("need")
    accepted_dfs = [pending.where(is_unconstrained)]
    pending = pending.where(~is_unconstrained)
    existing_keys = _get_existing_keys(
        stored, unique_cols, _explode_referenced_keys(pending)
    )
    pending, pending_count = materialize_with_count(
        _filter_pending_lines(pending, existing_keys, bool(parent))
    )
    is_stalled = False
    while pending_count:
        resolved = (
            _replay_groups(pending)
            if is_stalled
            else _resolve_uncontested_lines(pending, bool(parent))
        )
        (decisions, resolved_count), previous_count = (
            materialize_with_count(resolved),
            pending_count,
        )
        accepted_dfs.append(decisions.where("admitted"))
        if resolved_count == pending_count:
            break
        unresolved = pending.join(decisions, "line_no", "left_anti")
        pending, pending_count = materialize_with_count(
            _filter_pending_lines(
                unresolved, _explode_unique_keys(accepted_dfs[-1]), bool(parent)
            )
        )
        is_stalled = not is_stalled and pending_count > max(
            _MOST_LEFT_BY_A_PASS * previous_count, previous_count - LINES_PER_REPLAY
        )
    return union_all(df.select("line_no") for df in accepted_dfs)


def _assign_outcomes(
    lines: DataFrame,
    validated: DataFrame,
    table: Table,
    stored: DataFrame,
    now: datetime,
) -> DataFrame:
    """Add an ``outcome`` to each line, plus ``new_id`` and ``new_time`` for accepted lines.

    ``validated`` holds each line's ``fault`` so far. Only keys are shuffled from there; long text is joined back last.
    """
    (time_col,), unique_cols = table.defaults_to_now, ["id", *table.also_unique]
    validated = materialize(validated.select("line_no", *unique_cols, "fault"))
    accepted = resolve_unique_conflicts(
        validated.where(col("fault").isNull()), stored, unique_cols
    )
    requested_ids = validated.select("line_no", "id").join(accepted, "line_no")
    ids = select_with_id_as(
        assign_ids(requested_ids, ["line_no"], get_max_id(stored, validated)),
        "new_id",
        "line_no",
    )
    is_accepted = col("new_id").isNotNull()
    outcome = when(is_accepted, ACCEPTED).otherwise(coalesce("fault", lit("duplicate")))
    outcomes = validated.join(ids, "line_no", "left").select(
        "line_no", outcome.alias("outcome"), "new_id"
    )
    new_time = when(is_accepted, parse_timestamp(col(time_col), now))
    return lines.join(outcomes, "line_no").withColumn("new_time", new_time)


def validate_signups(signups: DataFrame, users: DataFrame, now: datetime) -> DataFrame:
    """Add an ``outcome`` to each sign-up, plus ``new_id`` and ``new_time`` if it is accepted."""
    return _assign_outcomes(
        signups,
        signups.withColumn("fault", _line_rejection_reason(USERS, now)),
        USERS,
        users,
        now,
    )


def validate_uploads(
    uploads: DataFrame,
    images: DataFrame,
    users: DataFrame,
    categories: DataFrame,
    now: datetime,
) -> DataFrame:
    """Add an ``outcome`` to each upload, plus ``new_id`` and ``new_time`` if it is accepted."""
    lines = flag_parent_exists(
        uploads, "user_id", users, "known_user", spread_by="line_no"
    )
    lines = flag_parent_exists(
        lines,
        "category_id",
        categories,
        "known_category",
        spread_by="line_no",
        like=uploads,
    )
    reason = (
        _line_rejection_reason(IMAGES, now)
        .when(~col("known_user"), "unknown_user")
        .when(
            col("category_id").isNotNull() & ~col("known_category"), "unknown_category"
        )
    )
    return _assign_outcomes(
        uploads, lines.withColumn("fault", reason), IMAGES, images, now
    )


def validate_category_requests(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each category request, plus ``new_id`` if it is accepted."""
    unique_cols = ["id", *CATEGORIES.also_unique]
    validated = materialize(
        requests.withColumn("fault", _value_rejection_reason(CATEGORIES))
    )
    candidates = validated.where(isnull("fault")).withColumn(
        "claims", _encode_unique_keys(unique_cols)
    )
    accepted = materialize(
        candidates.join(
            resolve_unique_conflicts(
                candidates, categories, unique_cols, parent="parent_id"
            ),
            "line_no",
        )
    )
    ids = select_with_id_as(
        assign_ids(accepted, ["line_no"], get_max_id(categories, validated)),
        "new_id",
        "line_no",
    )

    rejected_keys = _explode_unique_keys(
        candidates.join(accepted, "line_no", "left_anti")
    )
    used_keys = (
        _explode_unique_keys(accepted)
        .unionByName(_get_existing_keys(categories, unique_cols, rejected_keys))
        .toDF("holder", "claim")
    )
    conflicts = join_dimension(
        rejected_keys, used_keys, "claim", spread_by="line_no"
    ).where("holder <= line_no")
    duplicates = conflicts.select("line_no", lit("duplicate").alias("clash")).distinct()
    outcome = coalesce(
        "fault", "clash", when(isnull("new_id"), "unknown_parent").otherwise(ACCEPTED)
    )
    joined = validated.join(ids, "line_no", "left").join(duplicates, "line_no", "left")
    return joined.select(*requests.columns, outcome.alias("outcome"), "new_id")


def get_accepted_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return the accepted lines in the schema of ``table``."""
    (time_col,) = table.defaults_to_now
    accepted = validated.where(col("outcome") == ACCEPTED)
    return accepted.withColumns(
        {"id": col("new_id"), time_col: col("new_time")}
    ).select(*table.columns)


def _tag_name_rejection_reason(name: Column) -> Column:
    return when(name.isNull(), "missing_value").when(
        length(name) > TAGS.max_length["name"], "too_long"
    )


def valid_tag_names() -> Column:
    """Return the distinct valid names in ``tag_names``."""
    names = coalesce("tag_names", array())
    return array_distinct(
        F.filter(names, lambda name: _tag_name_rejection_reason(name).isNull())
    )


def explode_tag_names(uploads: DataFrame) -> DataFrame:
    """Explode ``tag_names``, adding each name's ``element_no`` and its rejection ``reason``, if any."""
    exploded_tags = uploads.select(
        "line_no", posexplode("tag_names").alias("element_no", "name")
    )
    return exploded_tags.withColumns(
        {
            "element_no": col("element_no") + 1,
            "reason": _tag_name_rejection_reason(col("name")),
        }
    )


def resolve_tag_names(exploded_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the tag ``id``, ``is_new`` flag and ``upload_count`` for each valid ``name``.

    New names are numbered after the largest stored id, in order of first appearance.
    """
    valid_tags = exploded_tags.where(col("reason").isNull())
    per_line = valid_tags.groupBy("name", "line_no").agg(
        F.min("element_no").alias("element_no")
    )
    names = per_line.groupBy("name").agg(
        count("*").alias("upload_count"),
        F.min("line_no").alias("first_line"),
        min_by("element_no", "line_no").alias("first_element"),
    )
    joined = materialize(
        names.join(tags.select("name", "id"), "name", "left").withColumn(
            "is_new", isnull("id")
        )
    )
    numbered = assign_ids(joined, ["first_line", "first_element"], get_max_id(tags))
    return numbered.select("name", "id", "is_new", "upload_count")


def get_new_tags(resolved_tags: DataFrame) -> DataFrame:
    """Return the rows to insert into the tags table."""
    return resolved_tags.where("is_new").select(
        "id", "name", lit(None).cast("string").alias("description")
    )


def new_links(accepted_uploads: DataFrame, resolved_tags: DataFrame) -> DataFrame:
    """Return the image-tag links to insert for accepted uploads."""
    image_tags = accepted_uploads.select(
        col("new_id").alias("image_id"), explode(valid_tag_names()).alias("name")
    )
    return join_dimension(
        image_tags,
        select_with_id_as(resolved_tags, "tag_id", "name"),
        "name",
        spread_by="image_id",
    ).drop("name")
