"""SQL equivalents of the final results of ``votemart.streaming.boards``."""

from votemart.plans import common_sql as sql
from votemart.plans import tags_sql

STREAM_TAG_STATS = tags_sql.CURRENT_TAG_STATS

STREAM_WEEKLY_LEADERS = sql.query(
    sql.CLOSURE_CTE,
    sql.EVENTS_CTE,
    f"rooted AS (FROM {sql.reach('events_so_far')} WHERE is_root)",
    f"""SELECT year, week_of_year, category_id AS root_id, positive_votes
    FROM {sql.aggregate_counters("rooted", "category_id, " + sql.select_dimensions("year", "week_of_year"))}
    QUALIFY positive_votes > 0 AND positive_votes = max(positive_votes) OVER (PARTITION BY year, week_of_year)""",
)

STREAM_VOTE_BURSTS = sql.query(
    sql.CHANGE_LOG_CTE,
    """windowed AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, changed_at) - to_minutes(unnest([0, 5])) AS window_start
        FROM logged WHERE op = 'INSERT')""",
    f"""FROM {sql.aggregate_counters("windowed", "image_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end")}
    WHERE total_votes >= 10""",
)
