"""SQL equivalents of the jobs in ``votemart.plans.views``."""

from votemart.plans import common_sql as sql

SQL_CHANGE_IMPACT = sql.query(
    sql.CLOSURE_CTE,
    sql.IMAGE_SCORES_CTE,
    sql.CHANGE_LOG_CTE,
    f"subtrees AS (SELECT category_id, {sql.OVERALL_MEASURES} FROM {sql.aggregate_counters(sql.reach('stored'), 'category_id')})",
    f"""SELECT net.image_id, a.ancestor_id AS category_id,
        net.total_votes AS d_tot, net.positive_votes AS d_pos, net.negative_votes AS d_neg,
        own.total_votes AS image_votes, own.score AS image_score,
        above.total_votes AS category_votes, above.score AS category_score
    FROM {sql.aggregate_counters("logged", "image_id")} net
    LEFT JOIN images i ON i.id = net.image_id LEFT JOIN closure a ON a.category_id = i.category_id
    LEFT JOIN image_scores own ON own.image_id = net.image_id
    LEFT JOIN subtrees above ON above.category_id = a.ancestor_id""",
)
