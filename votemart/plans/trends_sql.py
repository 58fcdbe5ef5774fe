"""SQL equivalents of the jobs in ``votemart.plans.trends``."""

from votemart.plans import common_sql as sql

_ANCESTOR_VOTES = (
    f"{sql.CLOSURE_CTE},\n{sql.STORED_VOTES_CTE},\nreached AS {sql.reach('stored')}"
)


def _calendar_cte(unit: str, months: int) -> str:
    """Build CTEs for a per-category date spine and the vote counts of each period, keyed by ``start``.

    The spine runs from the category's first vote to the latest vote overall.
    """
    return f"""calendar AS (
        SELECT category_id, unnest(generate_series(first_start, last_start, INTERVAL {months} MONTH)) AS start
        FROM (SELECT category_id, date_trunc('{unit}', min(voted_at)) AS first_start,
            (SELECT date_trunc('{unit}', max(voted_at)) FROM votes) AS last_start FROM reached GROUP BY category_id)),
    periods AS (
        SELECT c.category_id, start, {sql.COUNTER_AGGS} FROM calendar c
        LEFT JOIN reached r ON r.category_id = c.category_id AND date_trunc('{unit}', voted_at) = start GROUP BY ALL)"""


TOP_CATEGORIES_BY_WEEK = sql.query(
    _ANCESTOR_VOTES,
    f"""SELECT year, week_of_year, category_id, name AS category_name, depth,
        rank() OVER (PARTITION BY year, week_of_year, depth ORDER BY positive_votes DESC)::INT AS week_rank,
        {sql.COUNTERS}
    FROM {sql.aggregate_counters("reached", "category_id, " + sql.select_dimensions("year", "week_of_year"))}
    JOIN (FROM closure WHERE next_id IS NULL) USING (category_id) JOIN categories ON id = category_id
    QUALIFY week_rank <= 3 AND positive_votes > 0""",
)

QUARTERLY_ENGAGEMENT_TREND = sql.query(
    _ANCESTOR_VOTES,
    _calendar_cte("quarter", 3),
    f"""SELECT category_id, year(start)::INT AS year, quarter(start)::INT AS quarter, {sql.BUCKET_MEASURES},
        lag(total_votes) OVER quarters AS prev_quarter_votes, lag(total_votes, 4) OVER quarters AS prev_year_votes,
        (total_votes - prev_quarter_votes) / nullif(prev_quarter_votes, 0) AS growth
    FROM periods WINDOW quarters AS (PARTITION BY category_id ORDER BY start)""",
)

CATEGORY_SCORE_HISTORY = sql.query(
    _ANCESTOR_VOTES,
    _calendar_cte("month", 1),
    f"""SELECT *, {sql.score()} AS score
    FROM (
        SELECT m.category_id, m.start::DATE AS month_start, m.total_votes AS month_votes,
            sum(e.total_votes)::BIGINT AS total_votes, sum(e.positive_votes)::BIGINT AS positive_votes,
            sum(e.negative_votes)::BIGINT AS negative_votes
        FROM periods m JOIN periods e ON e.category_id = m.category_id AND e.start <= m.start GROUP BY ALL)""",
)

PEAK_ACTIVITY_TIME = sql.query(
    _ANCESTOR_VOTES,
    f"""rooted AS (
        SELECT unnest([category_id, NULL]) AS root_id, {sql.select_dimensions("year", "hour", "day_period")}
        FROM reached WHERE is_root)""",
    """slots AS (
        SELECT year, root_id, 'hour' AS dimension, hour::VARCHAR AS slot, count(*) AS total_votes
        FROM rooted GROUP BY ALL
        UNION ALL SELECT year, root_id, 'day_period', day_period, count(*) FROM rooted GROUP BY ALL)""",
    """SELECT *, total_votes / sum(total_votes) OVER rivals AS share FROM slots
    WINDOW rivals AS (PARTITION BY year, root_id, dimension) QUALIFY total_votes = max(total_votes) OVER rivals""",
)

WEEKDAY_HOUR_HEATMAP = sql.query(
    _ANCESTOR_VOTES,
    f"""rooted AS (
        SELECT category_id AS root_id, {sql.select_dimensions("year", "day_of_week", "hour")}, value, sign
        FROM reached WHERE is_root)""",
    """cells AS (
        SELECT root_id, year, (1 + cell // 24)::INT AS day_of_week, (cell - cell // 24 * 24)::INT AS hour
        FROM (SELECT *, unnest(range(168)) AS cell FROM (SELECT DISTINCT root_id, year FROM rooted)))""",
    f"""SELECT *, {sql.score()} AS score
    FROM {sql.aggregate_counters("cells NATURAL LEFT JOIN rooted", "root_id, year, day_of_week, hour")}""",
)

CATEGORY_VOTE_SPIKES = sql.query(
    _ANCESTOR_VOTES,
    f"days AS {sql.aggregate_counters('reached', 'category_id, voted_at::DATE AS vote_date')}",
    """SELECT *, 28 * total_votes / nullif(prior_votes, 0) AS ratio
    FROM (
        SELECT d.*, coalesce(sum(p.total_votes), 0)::BIGINT AS prior_votes
        FROM days d LEFT JOIN days p ON p.category_id = d.category_id AND d.vote_date - p.vote_date BETWEEN 1 AND 28
        WHERE d.total_votes >= 10 GROUP BY ALL)
    WHERE 7 * total_votes > prior_votes""",
)

VOTE_COVERAGE_AUDIT = sql.query(
    sql.CLOSURE_CTE,
    """classed AS (
        SELECT voted_at,
            CASE WHEN category_id IN (SELECT category_id FROM closure WHERE next_id IS NULL) THEN 'rooted'
                WHEN i.id IS NOT NULL AND category_id IS NULL THEN 'uncategorised' ELSE 'rootless' END AS class
        FROM votes LEFT JOIN images i ON i.id = image_id)""",
    f"""SELECT {sql.select_dimensions("year", "month")}, count(*) AS total_votes,
        count(*) FILTER (class = 'rooted') AS rooted_votes,
        count(*) FILTER (class = 'uncategorised') AS uncategorised_votes,
        count(*) FILTER (class = 'rootless') AS rootless_votes
    FROM classed GROUP BY ALL""",
)
