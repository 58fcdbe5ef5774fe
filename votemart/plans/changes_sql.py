"""SQL equivalents of the jobs in ``votemart.plans.changes``."""

from votemart.plans import common_sql as sql
from votemart.plans.votes_sql import DELTAS

_LAST_COMMIT = f"coalesce(arg_max(changed_at, seq), {sql.SNAPSHOT_TIME}) AS updated_at"
_SUBTREE_EVENTS = sql.reach("events_so_far")

IMAGE_METRICS_INCREMENTAL = sql.query(
    sql.EVENTS_CTE,
    f"""SELECT image_id, {sql.OVERALL_MEASURES}, updated_at
    FROM {sql.aggregate_counters("events_so_far", "image_id", _LAST_COMMIT)}""",
)

CATEGORY_METRICS_INCREMENTAL = sql.query(
    sql.CLOSURE_CTE,
    sql.EVENTS_CTE,
    f"SELECT category_id, {sql.OVERALL_MEASURES}, updated_at FROM {sql.aggregate_counters(_SUBTREE_EVENTS, 'category_id', _LAST_COMMIT)}",
)

CURRENT_BUCKETS = sql.query(
    sql.CLOSURE_CTE,
    sql.EVENTS_CTE,
    f"""SELECT grain, {sql.BUCKET_KEY}, {sql.BUCKET_MEASURES}, updated_at
    FROM {sql.aggregate_counters(sql.expand_grains(_SUBTREE_EVENTS), "grain, " + sql.BUCKET_KEY, "arg_max(voted_at, seq) AS updated_at")}""",
)

PERIODIC_INCREMENTAL = f"FROM ({CURRENT_BUCKETS}) WHERE updated_at IS NOT NULL"

VOTES_MERGE_CHANGES = sql.query(
    sql.EVENTS_CTE,
    """SELECT image_id, user_id, value, voted_at, seq AS last_seq FROM events_so_far
    QUALIFY row_number() OVER (PARTITION BY image_id, user_id ORDER BY seq DESC NULLS LAST) = 1 AND sign = 1""",
)

VOTE_DELTAS = sql.query(
    sql.CHANGE_LOG_CTE, f"SELECT * EXCLUDE (sign), {DELTAS} FROM logged"
)

VOTE_VALIDITY_HISTORY = sql.query(
    sql.EVENTS_CTE,
    """SELECT image_id, user_id, (count(*) FILTER (sign = 1) OVER pair)::INT AS version, value, voted_at,
        changed_at AS valid_from, lead(changed_at) OVER pair AS valid_to, lead(sign) OVER pair IS NULL AS is_current
    FROM events_so_far WINDOW pair AS (PARTITION BY image_id, user_id ORDER BY seq NULLS FIRST) QUALIFY sign = 1""",
)

VOTE_REVERSALS = sql.query(
    sql.CHANGE_LOG_CTE,
    """followed AS (
        SELECT *, lead(if(sign = 1, value, 0), 1, 0) OVER (PARTITION BY image_id, user_id ORDER BY seq) AS recast
        FROM logged)""",
    """SELECT image_id, count(*) AS withdrawals, count(*) FILTER (value = 1 AND recast = -1) AS up_to_down,
        count(*) FILTER (value = -1 AND recast = 1) AS down_to_up, count(*) FILTER (value = recast) AS recast_same,
        count(*) FILTER (recast = 0) AS not_recast
    FROM followed WHERE op = 'DELETE' GROUP BY image_id""",
)

CLOSED_MONTH_RESTATEMENTS = sql.query(
    sql.CLOSURE_CTE,
    sql.EVENTS_CTE,
    f"""SELECT category_id, {sql.select_dimensions("year", "month")},
        sum(if(is_late, 0, sign))::BIGINT AS reported_votes,
        count(*) FILTER (is_late AND sign = 1) AS late_inserts, count(*) FILTER (is_late AND sign = -1) AS late_deletes,
        sum(sign)::BIGINT AS restated_votes, max(changed_at) FILTER (is_late) AS last_changed_at
    FROM (SELECT *, date_diff('month', voted_at, changed_at) > 0 AS is_late FROM {_SUBTREE_EVENTS})
    GROUP BY ALL HAVING bool_or(is_late)""",
)
