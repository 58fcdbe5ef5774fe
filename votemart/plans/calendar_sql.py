"""SQL equivalents of the jobs in ``votemart.plans.calendar``."""

from votemart.plans import common_sql as sql

_RAW_WEEK = "(1 + week(voted_at) - week(make_date(year(voted_at), month(voted_at), 1)))::INT AS raw_week"

VOTE_CATEGORY_LOOKUP = """
SELECT v.id AS vote_id, image_id, v.user_id, category_id, value, voted_at
FROM votes v JOIN images i ON i.id = image_id WHERE category_id IS NOT NULL
"""

VOTE_CALENDAR_FACTS = (
    f"SELECT *, {sql.select_dimensions(*sql.DIMENSIONS)} FROM ({VOTE_CATEGORY_LOOKUP})"
)

CALENDAR_DIMENSIONS = f"""
SELECT * EXCLUDE (week_of_month, day_period)
FROM (SELECT id AS vote_id, voted_at, {sql.select_dimensions(*sql.DIMENSIONS)} FROM votes)
"""

DAY_PERIOD = f"SELECT id AS vote_id, voted_at, {sql.select_dimensions('hour', 'day_period')} FROM votes"

WEEK_OF_MONTH = f"SELECT id AS vote_id, voted_at, {_RAW_WEEK}, {sql.select_dimensions('week_of_month')} FROM votes"

STRICT_WEEK_OF_MONTH_REJECTS = f"""
SELECT vote_id, image_id, voted_at, {_RAW_WEEK}, {sql.select_dimensions("week_of_month")}
FROM ({VOTE_CATEGORY_LOOKUP}) WHERE raw_week NOT BETWEEN 1 AND 5
"""
