"""SQL equivalents of the jobs in ``votemart.plans.tags``."""

from votemart.plans import common_sql as sql

TAG_STATS = sql.query(
    sql.IMAGE_SCORES_CTE,
    f"SELECT tag_id, tag_name, {sql.TAG_STATISTICS} FROM {sql.join_tagged_images()} GROUP BY tag_id, tag_name",
)

TAG_STATS_REFRESH = f"SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS last_refreshed FROM ({TAG_STATS})"

CURRENT_TAG_STATS = sql.query(
    sql.EVENTS_CTE,
    sql.image_scores(rows="events_so_far"),
    f"SELECT tag_id, {sql.TAG_STATISTICS} FROM {sql.join_tagged_images()} GROUP BY tag_id",
)

TAG_STATS_STALENESS = f"""
SELECT tag_id, s.total_votes AS stored_total, c.total_votes AS current_total,
    s.avg_score AS stored_avg_score, c.avg_score AS current_avg_score
FROM ({TAG_STATS}) s JOIN ({CURRENT_TAG_STATS}) c USING (tag_id)
WHERE s.total_votes != c.total_votes OR s.avg_score != c.avg_score
"""

TAGGED_IMAGE_METRICS = sql.query(
    sql.IMAGE_SCORES_CTE,
    f"""SELECT tag_id, image_id, tag_name, title, {sql.COUNTERS}, score,
        row_number() OVER (PARTITION BY tag_id ORDER BY score DESC NULLS LAST, total_votes DESC, image_id) AS position
    FROM {sql.join_tagged_images()}""",
)

_TAG_DAYS = sql.aggregate_counters(
    "stored JOIN image_tags USING (image_id) JOIN tags t ON t.id = tag_id",
    "tag_id, voted_at::DATE AS vote_date",
    "count(DISTINCT image_id) AS voted_images, count(DISTINCT user_id) AS voters",
)

TAG_DAILY_METRICS = sql.query(
    sql.STORED_VOTES_CTE,
    f"SELECT tag_id, vote_date, {sql.BUCKET_MEASURES}, voted_images, voters FROM {_TAG_DAYS}",
)

TAG_CATEGORY_METRICS = sql.query(
    sql.CLOSURE_CTE,
    sql.IMAGE_SCORES_CTE,
    f"SELECT category_id, tag_id, {sql.TAG_STATISTICS} FROM {sql.reach(sql.join_tagged_images())} GROUP BY category_id, tag_id",
)

TAG_COOCCURRENCE = sql.query(
    "links AS (SELECT *, count(*) OVER (PARTITION BY tag_id) AS images FROM image_tags)",
    """SELECT *, shared_images / (images_a + images_b - shared_images) AS jaccard,
        shared_images * (SELECT count(DISTINCT image_id) FROM links) / (images_a * images_b) AS lift
    FROM (
        SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS shared_images,
            a.images AS images_a, b.images AS images_b
        FROM links a JOIN links b ON a.image_id = b.image_id AND a.tag_id < b.tag_id GROUP BY ALL)
    WHERE shared_images >= 2""",
)
