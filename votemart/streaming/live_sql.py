"""SQL equivalents of the final results of ``votemart.streaming.live``."""

from votemart.plans import changes_sql
from votemart.plans import common_sql as sql

STREAM_VOTE_MART = sql.query(
    sql.CLOSURE_CTE,
    sql.REPLAY_CTE,
    f"""SELECT *, {sql.score()} AS score
    FROM {sql.aggregate_counters(sql.reach("final_votes"), "category_id, " + sql.select_dimensions("year", "month"))}""",
)

STREAM_VOTE_LEDGER = sql.query(
    sql.REPLAY_CTE, "SELECT * EXCLUDE (sign) FROM final_votes"
)

STREAM_IMAGE_METRICS = (
    f"SELECT * EXCLUDE (updated_at) FROM ({changes_sql.IMAGE_METRICS_INCREMENTAL})"
)

STREAM_CATEGORY_METRICS = (
    f"SELECT * EXCLUDE (updated_at) FROM ({changes_sql.CATEGORY_METRICS_INCREMENTAL})"
)

STREAM_PERIODIC_METRICS = (
    f"SELECT * EXCLUDE (updated_at) FROM ({changes_sql.CURRENT_BUCKETS})"
)
