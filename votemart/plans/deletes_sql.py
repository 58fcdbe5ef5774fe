"""Reference SQL queries for ``votemart.plans.deletes``."""

from votemart.plans import common_sql as sql


def _delete_request_ids(table: str, entity: str) -> str:
    """Build a subquery for the ids in ``table`` that match a delete request."""
    requested_ids = (
        f"SELECT {entity}_id FROM catalog_edits WHERE kind = 'delete_{entity}'"
    )
    return f"(SELECT id FROM {table} WHERE id IN ({requested_ids}))"


_USERS = _delete_request_ids("users", "user")
_IMAGES = _delete_request_ids("images", "image")
_TAGS = _delete_request_ids("tags", "tag")
_DELETED_CATEGORY_IDS = _delete_request_ids("categories", "category")


def category_delete_ctes(categories: str, images: str) -> str:
    """Build the ``categories_left`` and ``images_left`` CTEs, which apply the requested category deletes."""
    return f"""categories_left AS (
        SELECT id, if(parent_id IN {_DELETED_CATEGORY_IDS}, NULL, parent_id) AS parent_id
        FROM {categories} WHERE id NOT IN {_DELETED_CATEGORY_IDS}),
    images_left AS (SELECT id, if(category_id IN {_DELETED_CATEGORY_IDS}, NULL, category_id) AS category_id FROM {images})"""


CATALOG_DELETES_APPLY = sql.query(
    f"lost_images AS (SELECT id FROM images WHERE id IN {_IMAGES} OR user_id IN {_USERS})",
    f"""SELECT 'users' AS table_name, id AS row_id, NULL::BIGINT AS tag_id, 'deleted' AS effect FROM {_USERS}
    UNION ALL SELECT 'tags', id, NULL, 'deleted' FROM {_TAGS}
    UNION ALL SELECT 'categories', id, NULL, if(id IN {_DELETED_CATEGORY_IDS}, 'deleted', 'set_null')
        FROM categories WHERE id IN {_DELETED_CATEGORY_IDS} OR parent_id IN {_DELETED_CATEGORY_IDS}
    UNION ALL SELECT 'images', id, NULL, if(id IN (FROM lost_images), 'deleted', 'set_null')
        FROM images WHERE id IN (FROM lost_images) OR category_id IN {_DELETED_CATEGORY_IDS}
    UNION ALL SELECT 'votes', id, NULL, 'deleted'
        FROM votes WHERE image_id IN (FROM lost_images) OR user_id IN {_USERS}
    UNION ALL SELECT 'image_tags', image_id, tag_id, 'deleted'
        FROM image_tags WHERE image_id IN (FROM lost_images) OR tag_id IN {_TAGS}""",
)

_REMOVED_VOTES_AGG = "count(*) FILTER (sign = 0) AS removed_votes"

DELETE_USERS_CASCADE = sql.query(
    f"""on_surviving_images AS (
        SELECT *, if(user_id IN {_USERS}, 0, 1) AS sign FROM votes
        WHERE image_id IN (SELECT id FROM images WHERE user_id NOT IN {_USERS}))""",
    f"""SELECT image_id, removed_votes, {sql.OVERALL_MEASURES}
    FROM {sql.aggregate_counters("on_surviving_images", "image_id", _REMOVED_VOTES_AGG)} WHERE removed_votes > 0""",
)

DELETE_IMAGES_CASCADE = sql.query(
    sql.CLOSURE_CTE,
    f"marked AS (SELECT *, if(image_id IN {_IMAGES}, 0, 1) AS sign FROM votes)",
    f"""SELECT category_id, year, removed_votes, {sql.BUCKET_MEASURES}
    FROM {sql.aggregate_counters(sql.reach("marked"), "category_id, " + sql.select_dimensions("year"), _REMOVED_VOTES_AGG)}
    WHERE removed_votes > 0""",
)

DELETE_CATEGORIES_SET_NULL = sql.query(
    sql.CLOSURE_CTE,
    category_delete_ctes("categories", "images"),
    sql.closure("closure_left", "categories_left"),
    f"""SELECT c.id AS category_id, c.parent_id,
        (SELECT ancestor_id FROM closure_left a WHERE a.category_id = c.id AND next_id IS NULL) AS root_id,
        (SELECT count(*) FROM {sql.reach("votes")} v WHERE v.category_id = c.id) AS votes_before,
        (SELECT count(*) FROM {sql.reach("votes", "images_left", "closure_left")} v WHERE v.category_id = c.id)
            AS votes_after
    FROM categories_left c""",
)

DELETE_TAGS_CASCADE = f"""
SELECT image_id, count(*) FILTER (is_gone) AS removed_tags,
    coalesce(list(tag_id ORDER BY tag_id) FILTER (NOT is_gone), []) AS remaining_tag_ids
FROM (SELECT *, tag_id IN {_TAGS} AS is_gone FROM image_tags) GROUP BY image_id HAVING removed_tags > 0
"""
