"""Reference SQL queries for the exact values that ``votemart.plans.estimates`` approximates."""

from votemart.plans import common_sql as sql

EXACT_CATEGORY_VOTERS = sql.query(
    sql.CLOSURE_CTE,
    f"""SELECT category_id, year, count(*) AS total_votes, count(DISTINCT user_id) AS voters
    FROM (SELECT *, unnest([{sql.DIMENSIONS["year"]}, NULL]) AS year FROM {sql.reach("votes")}) GROUP BY ALL""",
)

EXACT_ROLLING_ACTIVE_VOTERS = sql.query(
    """calendar AS (
        SELECT unnest(generate_series(min(voted_at)::DATE, max(voted_at)::DATE, INTERVAL 1 DAY))::DATE AS vote_date
        FROM votes)""",
    "aged AS (SELECT *, voted_at::DATE + age AS vote_date FROM (SELECT *, unnest(range(30))::INT AS age FROM votes))",
    """SELECT vote_date, count(*) FILTER (age = 0) AS total_votes,
        count(DISTINCT user_id) FILTER (age < 1) AS voters_1d, count(DISTINCT user_id) FILTER (age < 7) AS voters_7d,
        count(DISTINCT user_id) AS voters_30d
    FROM calendar LEFT JOIN aged USING (vote_date) GROUP BY vote_date""",
)

APPROX_SCORE_QUANTILES = sql.query(
    sql.CLOSURE_CTE,
    sql.IMAGE_SCORES_CTE,
    f"""SELECT category_id, n AS voted_images,
        scores[(n + 9) // 10] AS p10, scores[(n + 1) // 2] AS p50, scores[(9 * n + 9) // 10] AS p90
    FROM (
        SELECT category_id, count(*) AS n, list(score ORDER BY score) AS scores
        FROM {sql.reach("image_scores")} GROUP BY category_id)""",
)

EXACT_MONTHLY_IMAGE_VOTES = f"""
SELECT *, sum(votes) OVER (PARTITION BY year, month)::BIGINT AS month_votes
FROM (SELECT {sql.select_dimensions("year", "month")}, image_id, count(*) AS votes FROM votes GROUP BY ALL)
"""
