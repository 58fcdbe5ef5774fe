"""Reference SQL queries for ``votemart.plans.hierarchy``."""

from votemart.plans import common_sql as sql

CATEGORY_CLOSURE = sql.query(
    sql.CLOSURE_CTE, "SELECT category_id, ancestor_id, depth FROM closure"
)

CATEGORY_ANCESTORS = sql.query(
    sql.CLOSURE_CTE,
    """SELECT category_id, list(ancestor_id ORDER BY depth) AS ancestor_ids,
        string_agg(name, ' > ' ORDER BY depth DESC) AS path, max(ancestor_id) FILTER (parent_id IS NULL) AS root_id
    FROM closure JOIN categories ON id = ancestor_id
    WHERE category_id IN (SELECT category_id FROM image_uploads) GROUP BY category_id""",
)

CATEGORY_CYCLE_CHECK = sql.query(
    sql.CLOSURE_CTE,
    "looped AS (SELECT *, list_position(visited, next_id) AS entry FROM closure WHERE list_contains(visited, next_id))",
    """SELECT category_id, list_min(visited[entry:]) AS cycle_id, len(visited[entry:])::INT AS cycle_length,
        (entry - 1)::INT AS steps_to_cycle,
        (SELECT count(*) FROM images i WHERE i.category_id = looped.category_id) AS image_count
    FROM looped""",
)

CATEGORY_SUBTREE_SUMMARY = sql.query(
    sql.CLOSURE_CTE,
    """subtrees AS (
        SELECT ancestor_id AS category_id, count(DISTINCT a.category_id) AS subtree_categories, max(depth) AS height,
            count(DISTINCT i.id) FILTER (depth = 0) AS own_images, count(v.id) FILTER (depth = 0) AS own_votes,
            count(DISTINCT i.id) AS subtree_images, count(v.id) AS subtree_votes
        FROM closure a LEFT JOIN images i ON i.category_id = a.category_id LEFT JOIN votes v ON v.image_id = i.id
        GROUP BY ancestor_id)""",
    """SELECT s.*, s.subtree_votes / nullif(p.subtree_votes, 0) AS parent_share
    FROM subtrees s JOIN categories c ON c.id = s.category_id LEFT JOIN subtrees p ON p.category_id = c.parent_id""",
)
