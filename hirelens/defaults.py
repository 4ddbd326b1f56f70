"""Default reporting dates for jobs. No job reads the system clock."""

from datetime import date

# As-of date (at midnight) for reports on open stage intervals, overdue work and occupancy.
AS_OF = date(2026, 4, 1)

# The first month of the KPI backfill.
HISTORY_START = date(2024, 2, 1)

# Training cutoff: models train on data before this date and predict the rest.
TRAIN_BEFORE = date(2025, 10, 1)

# The Monday of the first forecast week.
FORECAST_START = date(2026, 1, 5)

# Applicants who were never hired and whose last activity was before this date are purged.
RETENTION_CUTOFF = date(2025, 4, 1)
