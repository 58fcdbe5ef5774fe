"""SQL equivalents of the jobs in ``votemart.plans.periodic``."""

from votemart.plans import common_sql as sql

_STORED_BUCKETS = sql.aggregate_counters(
    sql.expand_grains(sql.reach("stored")),
    f"grain, {sql.BUCKET_KEY}",
    "arg_max(voted_at, id) AS updated_at",
)

CORRECTION_BUCKET = ", ".join(
    [
        "category_id",
        *(
            name if name == "day_period" else f"{name}::INT AS {name}"
            for name in sql.DIMENSIONS
        ),
    ]
)

CATEGORY_METRICS_PERIODIC = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    f"SELECT grain, {sql.BUCKET_KEY}, {sql.BUCKET_MEASURES}, updated_at FROM {_STORED_BUCKETS}",
)

PERIODIC_GRAIN_SLICE = sql.grain_query("month+week_of_month", where="year = 2024")

PERIODIC_BACKFILL_YEAR = sql.query(
    sql.CLOSURE_CTE,
    sql.EVENTS_CTE,
    "backfilled AS (FROM events_so_far WHERE seq IS NULL OR year(voted_at) = 2024)",
    f"""SELECT grain, year, count(*) AS row_count, sum(total_votes)::BIGINT AS total_votes,
        sum(positive_votes)::BIGINT AS positive_votes, sum(negative_votes)::BIGINT AS negative_votes
    FROM {sql.aggregate_counters(sql.expand_grains(sql.reach("backfilled")), "grain, " + sql.BUCKET_KEY)} b
    WHERE b.total_votes > 0 GROUP BY ALL""",
)

PERIODIC_UPSERT = f"""
SELECT {sql.BUCKET_KEY}, {sql.BUCKET_MEASURES}, updated_at
FROM (
    SELECT {CORRECTION_BUCKET}, sum(d_tot)::BIGINT AS total_votes, sum(d_pos)::BIGINT AS positive_votes,
        sum(d_neg)::BIGINT AS negative_votes, arg_max(event_at, seq) AS updated_at
    FROM periodic_deltas
    WHERE year IS NOT NULL AND category_id IN (SELECT id FROM categories)
        AND (semester BETWEEN 1 AND 2 AND quarter BETWEEN 1 AND 4 AND trimester BETWEEN 1 AND 3
            AND month BETWEEN 1 AND 12 AND week_of_year BETWEEN 1 AND 53 AND week_of_month BETWEEN 1 AND 6
            AND day BETWEEN 1 AND 31 AND day_of_week BETWEEN 1 AND 7 AND hour BETWEEN 0 AND 23
            AND day_period IN ('morning', 'afternoon', 'night')) IS NOT false
    GROUP BY ALL)
"""

_SAME_BUCKET = " AND ".join(
    f"d.{name} IS NOT DISTINCT FROM b.{name}"
    for name in ["category_id", *sql.DIMENSIONS]
)

PERIODIC_BUCKET_MATCH = sql.query(
    sql.CLOSURE_CTE,
    sql.STORED_VOTES_CTE,
    f"""SELECT seq, total_votes IS NOT NULL AS matched, {sql.COUNTERS}
    FROM periodic_deltas d LEFT JOIN {_STORED_BUCKETS} b ON {_SAME_BUCKET}""",
)
