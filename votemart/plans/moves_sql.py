"""SQL equivalents of the jobs in ``votemart.plans.moves``."""

from votemart.plans import common_sql as sql
from votemart.plans.deletes_sql import category_delete_ctes

_MOVES = """moves AS (
    FROM catalog_edits WHERE new_category_id IS NULL OR new_category_id IN (SELECT id FROM categories))"""


def _last_move_target(
    entity: str, id_column: str, default: str, condition: str = "true"
) -> str:
    """Build SQL for the latest move target of ``id_column``. A list wrapper preserves null targets in ``coalesce``."""
    return f"""coalesce((
        SELECT arg_max([m.new_category_id], m.seq) FROM moves m
        WHERE m.kind = 'move_{entity}' AND m.{entity}_id = {id_column} AND {condition}), [{default}])[1]"""


def _symmetric_difference(
    left: str,
    right: str,
    label_column: str = "side",
    labels: tuple[str, str] = ("stored", "rebuilt"),
) -> str:
    return f"""SELECT '{labels[0]}' AS {label_column}, * FROM (FROM {left} EXCEPT FROM {right})
    UNION ALL SELECT '{labels[1]}', * FROM (FROM {right} EXCEPT FROM {left})"""


def _subtree_metrics_cte(name: str, source: str, digits: int = 5) -> str:
    return f"{name} AS (SELECT *, {sql.score_or_zero(digits)} AS score FROM {sql.aggregate_counters(source, 'category_id')})"


_MOVED_IMAGES = f"moved_images AS (SELECT id, {_last_move_target('image', 'i.id', 'i.category_id')} AS category_id FROM images i)"
_MOVED_CATEGORIES = f"""moved_categories AS (
    SELECT id, {_last_move_target("category", "c.id", "c.parent_id")} AS parent_id FROM categories c)"""

CATEGORY_MOVES_APPLY = sql.query(
    sql.CLOSURE_CTE,
    _MOVES,
    _MOVED_CATEGORIES,
    sql.closure("moved_closure", "moved_categories"),
    "old_links AS (SELECT category_id, ancestor_id FROM closure)",
    "new_links AS (SELECT category_id, ancestor_id FROM moved_closure)",
    f"""SELECT category_id, ancestor_id, change
    FROM ({_symmetric_difference("old_links", "new_links", "change", ("lost", "gained"))})""",
)

CATEGORY_METRICS_APPLY_DELTA = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    _MOVES,
    _MOVED_IMAGES,
    f"""placed AS (SELECT category_id, value, 1 AS sign, 1 AS side FROM {sql.reach("stored", "moved_images")}
        UNION ALL SELECT category_id, value, 0, -1 FROM {sql.reach("stored")})""",
    f"""SELECT category_id, d_tot, d_pos, d_neg, {sql.OVERALL_MEASURES}
    FROM (
        SELECT category_id, {sql.COUNTER_AGGS}, sum(side)::BIGINT AS d_tot,
            sum(if(value = 1, side, 0))::BIGINT AS d_pos, sum(if(value = -1, side, 0))::BIGINT AS d_neg
        FROM placed GROUP BY category_id)
    WHERE d_tot != 0 OR d_pos != 0 OR d_neg != 0""",
)

PERIODIC_UNDER_MOVES = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    _MOVES,
    _MOVED_IMAGES,
    f"""placed AS (
        SELECT category_id, value, voted_at, 1 AS sign, 1 AS side FROM {sql.reach("stored", "moved_images")}
        UNION ALL SELECT category_id, value, voted_at, 0, -1 FROM {sql.reach("stored")})""",
    f"""SELECT grain, {sql.BUCKET_KEY}, d_tot, d_pos, d_neg, {sql.BUCKET_MEASURES}
    FROM (
        SELECT grain, {sql.BUCKET_KEY}, {sql.COUNTER_AGGS}, sum(side)::BIGINT AS d_tot,
            sum(if(value = 1, side, 0))::BIGINT AS d_pos, sum(if(value = -1, side, 0))::BIGINT AS d_neg
        FROM {sql.expand_grains("placed")} GROUP BY ALL)
    WHERE d_tot != 0 OR d_pos != 0 OR d_neg != 0""",
)

_OPERATIONAL_TOTALS = ",\n".join(
    [
        sql.CLOSURE_CTE,
        sql.EVENTS_CTE,
        _MOVES,
        f"""placed AS (
            SELECT value, sign, {_last_move_target("image", "i.id", "i.category_id", "m.edited_at <= e.changed_at")} AS own_id
            FROM events_so_far e JOIN images i ON i.id = e.image_id)""",
        "reached AS (SELECT ancestor_id AS category_id, value, sign FROM placed JOIN closure ON category_id = own_id)",
        _subtree_metrics_cte("as_counted", "reached", digits=20),
    ]
)

CATEGORY_METRICS_UNDER_MOVES = sql.query(
    _OPERATIONAL_TOTALS,
    f"SELECT *, least({sql.COUNTERS}) < 0 AS has_negative FROM as_counted",
)

METRICS_RECONCILE = sql.query(
    _OPERATIONAL_TOTALS,
    _MOVED_IMAGES,
    _subtree_metrics_cte(
        "rebuilt", sql.reach("events_so_far", "moved_images"), digits=20
    ),
    f"FROM ({_symmetric_difference('as_counted', 'rebuilt')}) WHERE ({sql.COUNTERS}) != (0, 0, 0)",
)

METRICS_DRIFT_REPAIR = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    _MOVES,
    _MOVED_IMAGES,
    _MOVED_CATEGORIES,
    category_delete_ctes("moved_categories", "moved_images"),
    sql.closure("closure_left", "categories_left"),
    _subtree_metrics_cte("stale", sql.reach("stored")),
    _subtree_metrics_cte("rebuilt", sql.reach("stored", "images_left", "closure_left")),
    _symmetric_difference("stale", "rebuilt"),
)
