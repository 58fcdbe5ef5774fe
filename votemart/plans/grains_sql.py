"""Reference SQL queries for ``votemart.plans.grains``."""

from votemart.plans.common_sql import grain_query

PERIODIC_YEAR = grain_query("year")
PERIODIC_SEMESTER = grain_query("semester")
PERIODIC_QUARTER = grain_query("quarter")
PERIODIC_TRIMESTER = grain_query("trimester")
PERIODIC_MONTH = grain_query("month")
PERIODIC_WEEK = grain_query("week_of_year")
PERIODIC_MONTH_WEEK = grain_query("month+week_of_month")
PERIODIC_DATE = grain_query("month+day")
PERIODIC_DAY_OF_MONTH = grain_query("day")
PERIODIC_WEEKDAY = grain_query("day_of_week")
PERIODIC_MONTH_WEEKDAY = grain_query("month+day_of_week")
PERIODIC_MONTH_DAY_PERIOD = grain_query("month+day_period")
PERIODIC_DATE_DAY_PERIOD = grain_query("month+day+day_period")
PERIODIC_WEEKDAY_DAY_PERIOD = grain_query("day_of_week+day_period")
PERIODIC_MONTH_WEEKDAY_DAY_PERIOD = grain_query("month+day_of_week+day_period")
PERIODIC_MONTH_HOUR = grain_query("month+hour")
PERIODIC_WEEK_HOUR = grain_query("week_of_year+hour")
PERIODIC_DATE_HOUR = grain_query("month+day+hour")
PERIODIC_HOUR = grain_query("hour")
