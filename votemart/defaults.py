"""Default dates and timestamps for jobs.

Jobs never read the system clock, so runs are reproducible. A scheduler passes its own dates.
"""

from datetime import date, datetime

# Snapshot time of the stored tables. Also used as the timestamp for any prerequisite layer that a job has to build.
SNAPSHOT_TIME = datetime(2025, 10, 1)

# Timestamp assigned to rebuilt rows and used as the default for missing timestamps.
RUN_TIME = datetime(2026, 1, 1)

# The last complete calendar year in the snapshot.
CLOSED_YEAR = 2024

# Train/test split dates: models are trained on data before these dates and evaluated on the rest.
VOTE_CUTOFF = datetime(2025, 4, 1)
UPLOAD_CUTOFF = datetime(2025, 1, 1)
FORECAST_START = date(2025, 9, 3)
