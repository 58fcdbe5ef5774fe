"""SQL equivalents of the jobs in ``votemart.plans.votes``."""

from votemart.plans import common_sql as sql

DELTAS = (
    "if(value = 1, sign, 0) AS d_pos, if(value = -1, sign, 0) AS d_neg, sign AS d_tot"
)

VOTE_INGEST = sql.query(
    sql.CLOSURE_CTE,
    sql.REPLAY_CTE,
    """ever_voted AS (SELECT image_id, value, sign FROM final_votes
        UNION ALL SELECT image_id, vote.value, 0 FROM replay WHERE vote IS NOT NULL)""",
    sql.image_and_category_metrics_query("ever_voted"),
)

VOTE_INSERT = """
SELECT image_id, user_id, (SELECT greatest(max(id), 0) FROM votes) + row_number() OVER (ORDER BY seq) AS id,
    seq, value, coalesce(voted_at, received_at) AS voted_at
FROM (
    FROM vote_commands ANTI JOIN votes USING (image_id, user_id)
    WHERE op = 'INSERT' AND value IN (1, -1)
        AND image_id IN (SELECT id FROM images) AND user_id IN (SELECT id FROM users)
    QUALIFY row_number() OVER (PARTITION BY image_id, user_id ORDER BY seq) = 1)
"""

VOTE_DELETE = f"""
SELECT id AS vote_id, seq, image_id, user_id, value, voted_at, {DELTAS}
FROM votes
JOIN (SELECT image_id, user_id, min(seq) AS seq, -1 AS sign FROM vote_commands WHERE op = 'DELETE' GROUP BY ALL)
USING (image_id, user_id)
"""

VOTE_CHANGES_RESOLVE = sql.query(
    sql.REPLAY_CTE,
    f"""SELECT seq, if(sign = 1, 'INSERT', 'DELETE') AS op, image_id, user_id, value, voted_at, {DELTAS}
    FROM (
        SELECT seq, image_id, user_id, if(was IS NULL, 1, -1) AS sign,
            coalesce(vote.value, was.value) AS value, coalesce(vote.voted_at, was.voted_at) AS voted_at
        FROM replay WHERE (was IS NULL) != (vote IS NULL))""",
)

BLOCK_VOTE_UPDATES = sql.query(
    sql.REPLAY_CTE,
    """SELECT DISTINCT c.seq, c.image_id, c.user_id, c.value AS requested_value, r.vote.value AS live_value,
        if(r.vote IS NULL, 'no_match', 'blocked') AS outcome
    FROM vote_commands c LEFT JOIN replay r ON r.seq = c.seq WHERE c.op = 'UPDATE'""",
)
