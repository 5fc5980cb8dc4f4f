"""Calendar arithmetic following the programme's indicator definitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.functions.columns import ColumnOrName, as_column

DateLike = ColumnOrName | date

_SECONDS_PER_DAY = 24 * 60 * 60


def days_between(start: DateLike, end: DateLike) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(as_column(end), as_column(start))


def calendar_years(start: DateLike, end: DateLike) -> Column:
    """Count the year boundaries crossed: 31 December to 1 January is one year."""
    return F.year(as_column(end)) - F.year(as_column(start))


def calendar_months(start: DateLike, end: DateLike) -> Column:
    """Count the month boundaries crossed: 31 January to 1 February is one month."""
    start_col = as_column(start)
    end_col = as_column(end)
    return (
        12 * calendar_years(start_col, end_col) + F.month(end_col) - F.month(start_col)
    )


def fiscal_year(day: DateLike) -> Column:
    """Return the fiscal year, which begins on 21 September of the previous calendar year."""
    return F.year(_shift_to_fiscal_calendar(day))


def fiscal_quarter(day: DateLike) -> Column:
    """Return the fiscal quarter. Q1 to Q4 begin on 21 September, December, March and June."""
    return F.quarter(_shift_to_fiscal_calendar(day))


def whole_months(start: DateLike, end: DateLike) -> Column:
    """Count complete months: the most that can be added to ``start`` without passing ``end``."""
    start_col = as_column(start)
    end_col = as_column(end)
    is_partial = (F.dayofmonth(end_col) < F.dayofmonth(start_col)) & (
        end_col < F.last_day(end_col)
    )
    return calendar_months(start_col, end_col) - is_partial.cast("int")


def month_starts(start: date, end: date) -> Column:
    """Return an array of month start dates, from the month of ``start`` through that of ``end``."""
    one_month = F.make_ym_interval(months=F.lit(1))
    return F.sequence(F.lit(start.replace(day=1)), F.lit(end), one_month)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _shift_to_fiscal_calendar(day: DateLike) -> Column:
    """Shift a date so that 21 September maps to the following 1 January."""
    return F.add_months(F.date_sub(as_column(day), 20), 4)
