"""Default dates for the reporting term. Jobs take the time as a parameter so that runs are reproducible."""

# The last day of the term, and its accounting cutoff.
TERM_LAST_DAY = "2024-12-31"
TERM_CLOSE = "2025-01-01"
# The as-of date for age calculations.
CENSUS_DAY = "2025-02-28"
# The load date for students who joined during the term.
LATE_INTAKE = "2024-12-01"
# Inclusive start and end dates of each month in the term, and of the teaching period.
REPORTING_PERIODS = (
    ("2024-10-01", "2024-10-31"),
    ("2024-11-01", "2024-11-30"),
    ("2024-12-01", "2024-12-31"),
    ("2024-10-05", "2024-12-30"),
)
