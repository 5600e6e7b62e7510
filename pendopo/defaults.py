"""Default job parameters. Each can be overridden per call."""

from datetime import date, datetime

# Audit timestamp for ad hoc queries, fixed to keep their results reproducible.
RUN_TIME = datetime(2026, 3, 1)

# Daily weather is published under this village's location IDs. Uses the cleaned silver name.
VILLAGE = "tapanrejo"

# First and last day of the calendar dimension.
CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_FROM = date(2026, 2, 1)

# A two-stage stream replay stops at this timestamp, then resumes with the remaining data.
RESUME_AT = datetime(2026, 2, 1)

# Retention cutoff: names and addresses are erased for receptions held before this date.
EXPIRE_BEFORE = date(2026, 1, 1)
