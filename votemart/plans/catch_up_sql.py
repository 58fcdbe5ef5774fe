"""SQL equivalent of the job in ``votemart.plans.catch_up``. Replays the catalog edits sequentially."""

from votemart.plans import common_sql as sql

_NULL_YEAR_MONTH = "NULL::INT AS year, NULL::INT AS month"


def _latest_move_target(entity: str, fallback_col: str) -> str:
    """Return SQL for the target category of row ``r``'s latest move, or ``fallback_col`` if it was never moved."""
    return f"""coalesce((
        SELECT arg_max([new_category_id], step) FROM done WHERE kind = 'move_{entity}' AND subject = '{entity}' || r.id),
        [r.{fallback_col}])[1]"""


def _level_query(level: str, source: str, group_by: str) -> str:
    return (
        f"SELECT '{level}' AS level, * FROM {sql.aggregate_counters(source, group_by)}"
    )


MART_CATCH_UP = sql.query(
    """things AS (
        SELECT 'user' || id AS subject, NULL AS owner FROM users
        UNION ALL SELECT 'image' || id, 'user' || user_id FROM images
        UNION ALL SELECT 'category' || id, NULL FROM categories
        UNION ALL SELECT 'tag' || id, NULL FROM tags)""",
    """requests AS (
        SELECT seq, kind, new_category_id, if(kind LIKE 'move%', 'category' || new_category_id, NULL) AS target,
            CASE WHEN kind = 'delete_user' THEN 'user' || user_id WHEN kind = 'delete_tag' THEN 'tag' || tag_id
                WHEN kind IN ('delete_image', 'move_image') THEN 'image' || image_id
                WHEN kind IN ('delete_category', 'move_category') THEN 'category' || category_id END AS subject
        FROM catalog_edits)""",
    """steps AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY seq) AS step FROM requests JOIN things USING (subject)
        WHERE target IS NULL OR target IN (SELECT subject FROM things))""",
    """replayed (step, applies, gone) AS (
        SELECT 0::BIGINT, false, []::VARCHAR[]
        UNION ALL
        SELECT s.step, NOT list_has_any(gone, [subject, owner, target]) AS is_there,
            if(is_there AND kind LIKE 'delete%', list_append(gone, subject), gone)
        FROM replayed r JOIN steps s ON s.step = r.step + 1)""",
    "done AS MATERIALIZED (SELECT steps.* FROM steps JOIN replayed USING (step) WHERE applies)",
    "deleted AS (SELECT subject FROM done WHERE kind LIKE 'delete%')",
    """alive AS MATERIALIZED (
        SELECT subject FROM things
        WHERE subject NOT IN (FROM deleted) AND (owner IS NULL OR owner NOT IN (FROM deleted)))""",
    f"""images_left AS (
        SELECT id, {_latest_move_target("image", "category_id")} AS category_id FROM images r
        WHERE 'image' || id IN (FROM alive))""",
    f"""categories_left AS MATERIALIZED (
        SELECT id, {_latest_move_target("category", "parent_id")} AS parent_id FROM categories r
        WHERE 'category' || id IN (FROM alive))""",
    sql.closure(categories="categories_left"),
    """merged AS (
        SELECT image_id, user_id, value, voted_at FROM votes ANTI JOIN vote_changes USING (image_id, user_id)
        UNION ALL
        SELECT image_id, user_id, value, voted_at
        FROM (FROM vote_changes QUALIFY row_number() OVER (PARTITION BY image_id, user_id ORDER BY seq DESC) = 1)
        WHERE op = 'INSERT')""",
    """live AS MATERIALIZED (
        SELECT *, 1 AS sign FROM merged
        WHERE 'image' || image_id IN (FROM alive) AND 'user' || user_id IN (FROM alive))""",
    """labelled AS (
        FROM live JOIN (SELECT DISTINCT * FROM image_tags) USING (image_id) WHERE 'tag' || tag_id IN (FROM alive))""",
    f"reached AS {sql.reach('live', 'images_left')}",
    "\nUNION ALL ".join(
        [
            _level_query("image", "live", f"image_id AS id, {_NULL_YEAR_MONTH}"),
            _level_query("tag", "labelled", f"tag_id, {_NULL_YEAR_MONTH}"),
            _level_query("category", "reached", f"category_id, {_NULL_YEAR_MONTH}"),
            _level_query(
                "month",
                "reached",
                f"category_id, {sql.select_dimensions('year', 'month')}",
            ),
        ]
    ),
)
