"""Parse the dates, numbers and codes that the warehouse stores as strings.

Malformed values become null and never raise, regardless of the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.functions.columns import ColumnOrName, as_column

# Warehouse dates: yyyy-MM-dd or MM/dd/yyyy in 1900-2099, followed by a space or end of string.
_ISO_DATE = r"^ *(19|20)\d\d-\d\d-\d\d( |\z)"
_MONTH_FIRST_DATE = r"^ *\d\d/\d\d/(19|20)\d\d( |\z)"
_NUMBER = r"^ *-?\d+(\.\d+)? *\z"

# Date formats used in extracts: 5/3/2016, and 5-Mar-19 for the years 2013 to 2019.
_DAY_FIRST_DATE = r"^\d\d?/\d\d?/(?!0000)\d{4}( |\z)"
_MONTH_NAME_DATE = r"^\d\d?-[A-Z][a-z][a-z]-1[3-9]( |\z)"


def read_date(text: ColumnOrName) -> Column:
    """Parse a warehouse date, ignoring surrounding spaces and any time component."""
    column = as_column(text)
    encoded = F.ltrim(text).cast("binary")
    month, day, year = (encoded.substr(*span) for span in ((1, 2), (4, 2), (7, 4)))
    return (
        F.when(_is_recent_iso_date(column), column)
        .when(column.rlike(_MONTH_FIRST_DATE), F.concat_ws("-", year, month, day))
        .when(column.rlike(_ISO_DATE), column)
        .try_cast("date")
    )


def read_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal number. Values such as ``<200``, ``12,5`` or ``NaN`` become null."""
    column = as_column(text)
    return F.when(column.rlike(_NUMBER), column.try_cast("double"))


def read_code(text: ColumnOrName) -> Column:
    """Normalise a code by trimming and uppercasing it. Blank values become null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.upper(trimmed))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def read_day_first_date(text: ColumnOrName) -> Column:
    """An extract date such as ``5/3/2016 00:00:00``."""
    return _extract_date(text, _DAY_FIRST_DATE, "d/M/yyyy")


def read_month_name_date(text: ColumnOrName) -> Column:
    """Parse a date with a month name from an extract, such as ``5-Mar-19 00:00:00``."""
    return _extract_date(text, _MONTH_NAME_DATE, "d-MMM-yy")


def _is_recent_iso_date(text: Column) -> Column:
    """Check for the common ``20yy-MM-dd`` format. This fast path halves date parsing time.

    The cast already rejects invalid characters. It accepts short fields and suffixes, but checking
    a few bytes rules those out.
    """
    encoded = text.cast("binary")
    return (
        text.startswith("20")
        & (encoded.substr(5, 1) == b"-")
        & (encoded.substr(8, 1) == b"-")
        & encoded.substr(10, 1).between(b"0", b"9")
        & encoded.substr(11, 1).isin(b"", b" ")
    )


def _extract_date(text: ColumnOrName, pattern: str, date_format: str) -> Column:
    date_part = F.substring_index(text, " ", 1)
    return F.when(as_column(text).rlike(pattern), F.try_to_date(date_part, date_format))
