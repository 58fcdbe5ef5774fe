"""SQL equivalents of the jobs in ``votemart.plans.rankings``."""

from votemart.plans import common_sql as sql

ORDERED_PREVIEW = """
SELECT id, row_number() OVER (ORDER BY id)::INT AS position, * EXCLUDE (id) FROM images QUALIFY position <= 5
"""

TOP_BY_SCORE = sql.query(
    sql.IMAGE_SCORES_CTE,
    f"tag_scores AS (SELECT tag_id, {sql.TAG_STATISTICS} FROM {sql.join_tagged_images()} GROUP BY tag_id)",
    """SELECT level, id,
        row_number() OVER (PARTITION BY level ORDER BY score DESC, total_votes DESC, id)::INT AS position,
        total_votes, score
    FROM (SELECT 'image' AS level, image_id AS id, total_votes, score FROM image_scores
        UNION ALL SELECT 'tag', tag_id, total_votes, avg_score FROM tag_scores)
    QUALIFY position <= 100""",
)

TOP_IMAGES_PER_CATEGORY = sql.query(
    sql.CLOSURE_CTE,
    sql.IMAGE_SCORES_CTE,
    f"""SELECT category_id, image_id,
        row_number() OVER (PARTITION BY category_id ORDER BY score DESC, total_votes DESC, image_id)::INT AS position,
        {sql.COUNTERS}, score
    FROM {sql.reach("image_scores")} QUALIFY position <= 10""",
)

IMAGE_SCORE_RANKS = sql.query(
    sql.IMAGE_SCORES_CTE,
    """SELECT *, rank() OVER (ORDER BY score DESC) AS score_rank, cume_dist() OVER (ORDER BY score) AS percentile,
        row_number() OVER (ORDER BY score DESC, total_votes DESC, image_id) AS position
    FROM image_scores""",
)
