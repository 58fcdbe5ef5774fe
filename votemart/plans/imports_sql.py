"""SQL equivalents of the jobs in ``votemart.plans.imports``."""

from votemart.plans import common_sql as sql


def _parse_timestamp(column: str) -> str:
    """Build SQL that parses a timestamp string, validating its format with a round trip back to text."""
    parsed = f"TRY_CAST({column} AS TIMESTAMP)"
    return f"""CASE WHEN {column} = 'DEFAULT' THEN {sql.RUN_TIME}
        WHEN year({parsed}) BETWEEN 1 AND 9999 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} THEN {parsed} END"""


def _next_id(target: str, source: str, condition: str = "true") -> str:
    max_id = f"(SELECT greatest(max(id), 0) FROM (SELECT id FROM {target} UNION ALL SELECT id FROM {source}))"
    return f"coalesce(id, {max_id} + count(*) FILTER (id IS NULL AND {condition}) OVER (ORDER BY line_no))"


_ACCEPTED = "outcome = 'accepted'"

USER_IMPORT = sql.query(
    f"""lines AS (
        SELECT *, {_parse_timestamp("created_at")} AS parsed,
            list_filter(['i' || id, 'u' || username, 'e' || email], lambda claim: claim IS NOT NULL) AS claims,
            CASE WHEN username IS NULL OR email IS NULL THEN 'missing_value'
                WHEN length(username) > 50 OR length(email) > 100 THEN 'too_long'
                WHEN created_at IS NOT NULL AND parsed IS NULL THEN 'bad_time'
                WHEN id IN (SELECT id FROM users) OR username IN (SELECT username FROM users)
                    OR email IN (SELECT email FROM users) THEN 'duplicate' END AS fault
        FROM user_signups)""",
    """contested AS (
        SELECT line_no, claims, row_number() OVER (ORDER BY line_no) AS step FROM lines
        WHERE line_no IN (
            SELECT line_no FROM (SELECT line_no, unnest(claims) AS claim FROM lines WHERE fault IS NULL)
            QUALIFY count(*) OVER (PARTITION BY claim) > 1))""",
    """inserted (step, line_no, clashes, taken) AS (
        SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
        UNION ALL
        SELECT c.step, c.line_no, list_has_any(taken, claims), if(list_has_any(taken, claims), taken, taken || claims)
        FROM inserted i JOIN contested c ON c.step = i.step + 1)""",
    """judged AS (
        SELECT *, coalesce(fault, if(clashes, 'duplicate', 'accepted')) AS outcome
        FROM lines LEFT JOIN inserted USING (line_no))""",
    f"""SELECT line_no, outcome, if({_ACCEPTED}, {_next_id("users", "user_signups", _ACCEPTED)}, NULL) AS user_id,
        if({_ACCEPTED}, parsed, NULL) AS created_at
    FROM judged""",
)

IMAGE_IMPORT = sql.query(
    f"""lines AS (
        SELECT *, {_parse_timestamp("uploaded_at")} AS parsed,
            CASE WHEN user_id IS NULL OR url IS NULL THEN 'missing_value'
                WHEN length(title) > 255 THEN 'too_long'
                WHEN uploaded_at IS NOT NULL AND parsed IS NULL THEN 'bad_time'
                WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
                WHEN category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories) THEN 'unknown_category'
                WHEN id IN (SELECT id FROM images) THEN 'duplicate' END AS fault
        FROM image_uploads)""",
    """judged AS (
        SELECT *, coalesce(fault, if(
            id IS NOT NULL AND count(*) FILTER (fault IS NULL) OVER (PARTITION BY id ORDER BY line_no) > 1,
            'duplicate', 'accepted')) AS outcome
        FROM lines)""",
    f"""SELECT line_no, outcome, if({_ACCEPTED}, {_next_id("images", "image_uploads", _ACCEPTED)}, NULL) AS image_id,
        if({_ACCEPTED}, parsed, NULL) AS uploaded_at,
        if({_ACCEPTED}, coalesce(list_unique(list_filter(tag_names, lambda name: length(name) <= 50)), 0), NULL)::INT
            AS tag_count
    FROM judged""",
)

CATEGORY_IMPORT = sql.query(
    """lines AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY line_no) AS step, ['n' || name, 'i' || id] AS claims,
            parent_id IS NULL OR parent_id = id OR parent_id IN (SELECT id FROM categories) AS has_parent,
            CASE WHEN name IS NULL THEN 'missing_value' WHEN length(name) > 100 THEN 'too_long'
                WHEN name IN (SELECT name FROM categories) OR id IN (SELECT id FROM categories) THEN 'duplicate'
            END AS fault
        FROM category_requests)""",
    """inserted (step, outcome, taken) AS (
        SELECT 0::BIGINT, NULL::VARCHAR, []::VARCHAR[]
        UNION ALL
        SELECT l.step,
            coalesce(fault, CASE WHEN list_has_any(taken, claims) THEN 'duplicate'
                WHEN has_parent OR list_contains(taken, 'i' || parent_id) THEN 'accepted'
                ELSE 'unknown_parent' END) AS verdict,
            if(verdict = 'accepted', taken || claims, taken)
        FROM inserted i JOIN lines l ON l.step = i.step + 1)""",
    f"""judged AS MATERIALIZED (
        SELECT line_no, outcome, parent_id,
            if({_ACCEPTED}, {_next_id("categories", "category_requests", _ACCEPTED)}, NULL) AS category_id
        FROM lines JOIN inserted USING (step))""",
    f"""grown AS (
        SELECT id, parent_id FROM categories UNION ALL SELECT category_id, parent_id FROM judged WHERE {_ACCEPTED})""",
    sql.closure(categories="grown"),
    """SELECT line_no, outcome, category_id, nullif(count(ancestor_id), 0)::INT AS ancestor_count,
        max(ancestor_id) FILTER (next_id IS NULL) AS root_id
    FROM judged LEFT JOIN closure USING (category_id) GROUP BY ALL""",
)

TAG_NAMES_UPSERT = """
SELECT name AS tag_name,
    coalesce(id, (SELECT greatest(max(id), 0) FROM tags) + count(*) FILTER (id IS NULL) OVER (ORDER BY first_seen))
        AS tag_id,
    id IS NULL AS is_new, upload_count
FROM (
    SELECT name, min((line_no, place)) AS first_seen, count(DISTINCT line_no) AS upload_count
    FROM (SELECT line_no, unnest(tag_names) AS name, generate_subscripts(tag_names, 1) AS place FROM image_uploads)
    WHERE length(name) <= 50 GROUP BY name)
LEFT JOIN tags USING (name)
"""

ASSIGN_SURROGATE_IDS = f"""
SELECT line_no, {_next_id("images", "image_uploads")} AS id, u.id IS NULL AS is_assigned FROM image_uploads u
"""
