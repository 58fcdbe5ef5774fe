"""SQL equivalents of the jobs in ``votemart.plans.audience``."""

from votemart.plans import common_sql as sql

UPLOADER_METRICS = sql.query(
    sql.STORED_VOTES_CTE,
    f"""SELECT user_id, username, image_count, voted_images, {sql.OVERALL_MEASURES}, self_votes, voters
    FROM (
        SELECT u.id AS user_id, username, count(DISTINCT i.id) AS image_count,
            count(DISTINCT v.image_id) AS voted_images, {sql.COUNTER_AGGS},
            count(*) FILTER (v.user_id = u.id) AS self_votes, count(DISTINCT v.user_id) AS voters
        FROM users u JOIN images i ON i.user_id = u.id LEFT JOIN stored v ON v.image_id = i.id GROUP BY ALL)""",
)

VOTER_PROFILES = sql.query(
    sql.STORED_VOTES_CTE,
    """compared AS (
        SELECT *, sum(value) OVER (PARTITION BY image_id) - value AS others FROM stored)""",
    f"""SELECT user_id, {sql.OVERALL_MEASURES}, * EXCLUDE (user_id, {sql.COUNTERS})
    FROM (
        SELECT u.id AS user_id, {sql.COUNTER_AGGS}, count(DISTINCT voted_at::DATE) AS active_days,
            min(voted_at) AS first_voted_at, max(voted_at) AS last_voted_at,
            count(*) FILTER (sign(others) = value) AS agreeing_votes,
            count(*) FILTER (sign(others) = -value) AS dissenting_votes
        FROM users u LEFT JOIN compared v ON v.user_id = u.id GROUP BY ALL)""",
)

VOTER_RETENTION_COHORTS = sql.query(
    """members AS (
        SELECT id AS user_id, date_trunc('month', created_at)::DATE AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_users
        FROM users WHERE created_at IS NOT NULL)""",
    """SELECT *, active_users / cohort_users AS retention
    FROM (
        SELECT cohort_month, date_diff('month', cohort_month, voted_at)::INT AS months_since, cohort_users,
            count(DISTINCT user_id) AS active_users, count(*) AS total_votes
        FROM members JOIN votes USING (user_id) GROUP BY ALL)
    WHERE months_since >= 0""",
)

VOTING_SESSIONS = sql.query(
    sql.STORED_VOTES_CTE,
    """paused AS (
        SELECT *, epoch_us(voted_at) - lag(epoch_us(voted_at)) OVER (PARTITION BY user_id ORDER BY voted_at) AS pause
        FROM stored)""",
    """numbered AS (
        SELECT *, count(*) FILTER (pause IS NULL OR pause > 30 * 60 * 1000000)
            OVER (PARTITION BY user_id ORDER BY voted_at) AS session
        FROM paused)""",
    f"""SELECT user_id, session::INT AS session_no, min(voted_at) AS started_at, max(voted_at) AS ended_at, {sql.COUNTER_AGGS}
    FROM numbered GROUP BY ALL""",
)


def _score_where(condition: str) -> str:
    return sql.round_to_two_decimals(
        f"10000 * sum(value) FILTER ({condition})", f"count(*) FILTER ({condition})"
    )


IMAGE_EARLY_RECEPTION = f"""
SELECT image_id, min(voted_at) AS first_voted_at, count(*) FILTER (is_early) AS early_votes,
    count(*) FILTER (NOT is_early) AS later_votes,
    {_score_where("is_early")} AS early_score, {_score_where("NOT is_early")} AS later_score
FROM (
    SELECT i.id AS image_id, value, voted_at, voted_at < uploaded_at + INTERVAL 168 HOUR AS is_early
    FROM images i LEFT JOIN votes v ON v.image_id = i.id AND voted_at >= uploaded_at WHERE uploaded_at IS NOT NULL)
GROUP BY image_id
"""

_UPVOTES_CTE = """upvotes AS (
    SELECT v.user_id AS voter, i.user_id AS owner FROM votes v JOIN images i ON i.id = v.image_id
    WHERE value = 1 AND v.user_id != i.user_id)"""

VOTING_RINGS = sql.query(
    _UPVOTES_CTE,
    "backs AS (SELECT voter, owner FROM upvotes GROUP BY ALL HAVING count(*) >= 2)",
    "mutual AS (FROM backs INTERSECT SELECT owner, voter FROM backs)",
    """linked (user_id, other) AS (
        SELECT voter, voter FROM mutual UNION SELECT user_id, owner FROM linked JOIN mutual ON voter = other)""",
    """SELECT user_id, min(other) AS ring_id, count(*) AS ring_size,
        (SELECT count(*) FROM mutual WHERE voter = user_id) AS partners
    FROM linked GROUP BY user_id HAVING ring_size >= 3""",
)

UPLOADER_REPUTATION = sql.query(
    _UPVOTES_CTE,
    """edges AS MATERIALIZED (
        SELECT *, 1 / count(*) OVER (PARTITION BY voter) AS share FROM upvotes
        WHERE voter IN (SELECT id FROM users) AND owner IN (SELECT id FROM users))""",
    """step_0 AS MATERIALIZED (
        SELECT id, count(*) OVER () AS n, id IN (SELECT voter FROM edges) AS gives, 1 / n AS reputation FROM users)""",
    *(f"""step_{step + 1} AS MATERIALIZED (
        SELECT id, n, gives,
            0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(gives, 0, reputation)) OVER () / n) AS reputation
        FROM step_{step} LEFT JOIN (
            SELECT owner, sum(share * reputation) AS received FROM edges JOIN step_{step} ON id = voter GROUP BY owner
        ) ON owner = id)""" for step in range(10)),
    "SELECT id AS user_id, reputation FROM step_10",
)

SIMILAR_IMAGES_BY_VOTERS = sql.query(
    "fans AS (SELECT image_id, user_id, count(*) OVER (PARTITION BY image_id) AS size FROM votes WHERE value = 1)",
    """SELECT a.image_id AS image_a, b.image_id AS image_b, count(*) AS shared_fans,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.image_id < b.image_id
    GROUP BY image_a, image_b, a.size, b.size HAVING shared_fans >= 3 AND jaccard >= 0.5""",
)
