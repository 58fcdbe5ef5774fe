"""SQL equivalents of the jobs in ``votemart.plans.metrics``."""

from votemart.plans import common_sql as sql

_CATEGORISED = "(SELECT s.*, category_id FROM stored s JOIN images i ON i.id = image_id WHERE category_id IS NOT NULL)"

IMAGE_METRICS = sql.query(sql.IMAGE_SCORES_CTE, "FROM image_scores")

IMAGE_CATEGORY_TOTALS = sql.query(
    sql.STORED_VOTES_CTE,
    f"FROM {sql.aggregate_counters(_CATEGORISED, 'image_id, category_id')}",
)

ANCESTOR_FANOUT = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    "FROM "
    + sql.aggregate_counters(
        f"{_CATEGORISED} JOIN closure USING (category_id)",
        "category_id, ancestor_id, depth",
    ),
)

CATEGORY_METRICS = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    f"SELECT category_id, {sql.OVERALL_MEASURES} FROM {sql.aggregate_counters(sql.reach('stored'), 'category_id')}",
)

NET_SCORE = sql.query(
    sql.CHANGE_LOG_CTE,
    f"""SELECT *, {sql.score_or_zero(20)} AS score, {sql.score(20)} AS bucket_score
    FROM {sql.aggregate_counters("logged", "image_id")}""",
)

METRICS_LOOKUP = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    f"metrics AS ({sql.image_and_category_metrics_query('stored')})",
    """chosen AS (SELECT 'image' AS level, image_id AS id FROM catalog_edits
        UNION SELECT 'category', category_id FROM catalog_edits)""",
    f"""SELECT level, id, total_votes IS NOT NULL AS found, {sql.COUNTERS}, score
    FROM chosen LEFT JOIN metrics USING (level, id) WHERE id IS NOT NULL""",
)
