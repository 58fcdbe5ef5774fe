"""SQL equivalents of the jobs in ``votemart.plans.quality``."""

from votemart.plans import common_sql as sql
from votemart.plans.periodic_sql import CORRECTION_BUCKET

VALIDATE_VOTE_COMMANDS = """
SELECT seq, op, reason, count(*) AS deliveries
FROM (
    SELECT seq, op,
        CASE WHEN op = 'UPDATE' THEN 'update_not_allowed'
            WHEN op IS DISTINCT FROM 'DELETE' AND (value IN (1, -1)) IS NOT true THEN 'invalid_value'
            WHEN (op IN ('INSERT', 'DELETE')) IS NOT true THEN 'unsupported_op'
            WHEN image_id IS NULL OR user_id IS NULL THEN 'missing_key'
            WHEN image_id NOT IN (SELECT id FROM images) THEN 'unknown_image'
            WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user' END AS reason
    FROM vote_commands)
WHERE reason IS NOT NULL GROUP BY ALL
"""

VALIDATE_VOTE_CHANGES = """
SELECT feed, op, value, count(*) AS row_count,
    CASE WHEN (value IN (1, -1)) IS NOT true THEN 'invalid_value'
        WHEN (op IN ('INSERT', 'DELETE')) IS NOT true THEN 'unsupported_op' END AS reason
FROM (SELECT 'vote_changes' AS feed, op, value FROM vote_changes
    UNION ALL SELECT 'vote_commands', op, value FROM vote_commands)
GROUP BY feed, op, value
"""

VALIDATE_REQUIRED_AND_LENGTH = sql.query(
    """fields (source, line_no, column_name, element_no, content, is_required, max_length) AS (
        SELECT 'user_signups', line_no, 'username', 0, username, true, 50 FROM user_signups
        UNION ALL SELECT 'user_signups', line_no, 'email', 0, email, true, 100 FROM user_signups
        UNION ALL SELECT 'image_uploads', line_no, 'user_id', 0, user_id::VARCHAR, true, NULL FROM image_uploads
        UNION ALL SELECT 'image_uploads', line_no, 'url', 0, url, true, NULL FROM image_uploads
        UNION ALL SELECT 'image_uploads', line_no, 'title', 0, title, false, 255 FROM image_uploads
        UNION ALL
        SELECT 'image_uploads', line_no, 'tag_names', generate_subscripts(tag_names, 1), unnest(tag_names), true, 50
        FROM image_uploads)""",
    """SELECT source, line_no, column_name, element_no::INT AS element_no,
        if(content IS NULL, 'required', 'too_long') AS rule, length(content)::INT AS actual_length
    FROM fields WHERE (is_required AND content IS NULL) OR length(content) > max_length""",
)

VALIDATE_UNIQUE_KEYS = sql.query(
    """accounts AS (SELECT id, username, email, false AS is_incoming FROM users
        UNION ALL SELECT id, username, email, true FROM user_signups)""",
    """claims (key_name, key_value, is_incoming) AS (
        SELECT 'user_id', id::VARCHAR, is_incoming FROM accounts
        UNION ALL SELECT 'username', username, is_incoming FROM accounts
        UNION ALL SELECT 'email', email, is_incoming FROM accounts
        UNION ALL SELECT 'image_id', id::VARCHAR, false FROM images
        UNION ALL SELECT 'image_id', id::VARCHAR, true FROM image_uploads
        UNION ALL SELECT 'vote_pair', image_id || ':' || user_id, false FROM votes
        UNION ALL SELECT 'vote_pair', image_id || ':' || user_id, true
        FROM (SELECT DISTINCT * FROM vote_commands WHERE op = 'INSERT'))""",
    """SELECT key_name, key_value, count(*) FILTER (NOT is_incoming) AS stored_rows,
        count(*) FILTER (is_incoming) AS incoming_rows
    FROM claims WHERE key_value IS NOT NULL GROUP BY ALL HAVING incoming_rows > 0 AND count(*) > 1""",
)

VALIDATE_FOREIGN_KEYS = "\nUNION ALL ".join(
    f"""SELECT '{child}.{column}' AS reference, count(*) AS checked_rows,
        count(*) FILTER (c.{column} IS NULL) AS null_rows, count(c.{column}) FILTER (p.id IS NULL) AS orphan_rows,
        count(DISTINCT c.{column}) FILTER (p.id IS NULL) AS orphan_keys
    FROM {child} c LEFT JOIN {parent} p ON p.id = c.{column}"""
    for child, column, parent in (
        ("categories", "parent_id", "categories"),
        ("images", "user_id", "users"),
        ("images", "category_id", "categories"),
        ("votes", "image_id", "images"),
        ("votes", "user_id", "users"),
        ("image_tags", "image_id", "images"),
        ("image_tags", "tag_id", "tags"),
        ("vote_commands", "image_id", "images"),
        ("vote_commands", "user_id", "users"),
        ("image_uploads", "user_id", "users"),
        ("image_uploads", "category_id", "categories"),
        ("periodic_deltas", "category_id", "categories"),
    )
)

VALIDATE_PERIODIC_DOMAINS = "\nUNION ALL ".join(
    f"""SELECT seq, '{name}' AS dimension, {name}::VARCHAR AS bad_value,
        dimension = 'week_of_month' AND bad_value = '6' AS strict_only
    FROM periodic_deltas WHERE NOT list_contains({allowed}, {name})"""
    for name, allowed in {
        "semester": "generate_series(1, 2)",
        "quarter": "generate_series(1, 4)",
        "trimester": "generate_series(1, 3)",
        "month": "generate_series(1, 12)",
        "week_of_year": "generate_series(1, 53)",
        "week_of_month": "generate_series(1, 5)",
        "day": "generate_series(1, 31)",
        "day_of_week": "generate_series(1, 7)",
        "day_period": "['morning', 'afternoon', 'night']",
        "hour": "generate_series(0, 23)",
    }.items()
)

_NON_NULL_DIMENSIONS = ", ".join(
    f"if({name} IS NULL, NULL, '{name}')" for name in sql.DIMENSIONS if name != "year"
)

VALIDATE_GRAIN_UNIQUENESS = f"""
SELECT {CORRECTION_BUCKET}, grain, count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT *, coalesce(nullif(concat_ws('+', {_NON_NULL_DIMENSIONS}), ''), 'year') AS grain FROM periodic_deltas)
WHERE category_id IS NOT NULL AND year IS NOT NULL AND list_contains({sql.GRAIN_LABELS}, grain)
GROUP BY ALL HAVING count(*) > 1
"""
