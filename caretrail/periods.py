"""The programme's reporting calendar. Months and quarters close on the 21st."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

REPORT_DATE = date(2019, 12, 21)
PREVIOUS_REPORT_DATE = date(2019, 9, 21)

# Summaries include all records dated before this day.
SUMMARY_CUTOFF = date(2020, 1, 1)

# Cohorts exclude patients who started treatment before this day.
FIRST_COHORT_DAY = date(2012, 1, 1)

# Start of the period covered by programme evaluations.
EVALUATION_START = date(2015, 10, 1)


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year, month_index + 1, min(day.day, monthrange(year, month_index + 1)[1])
    )


def first_of_next_month(day: date) -> date:
    """Return the first day of the next month, when data entry for a reporting month is complete."""
    return add_months(day.replace(day=1), 1)


def monthly_dates(start: date, count: int) -> tuple[date, ...]:
    """Return ``count`` dates one month apart, beginning with ``start``."""
    return tuple(add_months(start, months) for months in range(count))
