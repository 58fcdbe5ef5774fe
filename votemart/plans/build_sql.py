"""SQL equivalents of the jobs in ``votemart.plans.build``."""

from votemart.plans import common_sql as sql

_SUMMARY_AGGS = """count(total_votes) AS row_count, coalesce(sum(total_votes), 0)::BIGINT AS total_votes,
    coalesce(sum(positive_votes), 0)::BIGINT AS positive_votes,
    coalesce(sum(negative_votes), 0)::BIGINT AS negative_votes"""

MART_INITIAL_LOAD = sql.query(
    sql.CLOSURE_CTE,
    sql.IMAGE_SCORES_CTE,
    f"""SELECT 'image' AS layer, {_SUMMARY_AGGS} FROM image_scores
    UNION ALL SELECT 'category', {_SUMMARY_AGGS} FROM {sql.aggregate_counters(sql.reach("stored"), "category_id")}
    UNION ALL SELECT 'periodic', {_SUMMARY_AGGS} FROM {sql.aggregate_counters(sql.expand_grains(sql.reach("stored")), sql.BUCKET_KEY)}
    UNION ALL SELECT 'tag', {_SUMMARY_AGGS} FROM (SELECT tag_id, {sql.TAG_STATISTICS} FROM {sql.join_tagged_images()} GROUP BY tag_id)""",
)

REBUILD_ALL_METRICS = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    sql.image_and_category_metrics_query("stored", f", {sql.RUN_TIME} AS updated_at"),
)

REBUILD_AFTER_FAILURE = sql.query(
    sql.CLOSURE_CTE,
    sql.EVENTS_CTE,
    f"first_release AS ({sql.image_and_category_metrics_query('stored')})",
    f"second_release AS ({sql.image_and_category_metrics_query('events_so_far')})",
    "\nUNION ALL ".join(
        f"""SELECT '{phase}' AS phase, '{level}' AS level, {_SUMMARY_AGGS}, coalesce(sum(score), 0)::DECIMAL(20, 2) AS score_sum
        FROM {release} r WHERE r.level = '{level}' AND r.total_votes > 0"""
        for phase, release in (
            ("before", "first_release"),
            ("after_failure", "first_release"),
            ("after_restart", "second_release"),
        )
        for level in ("image", "category")
    ),
)
