"""Pack two dates into one integer that sorts by the first date, then the second, nulls first.

A struct has the same ordering, but ``max`` over a struct requires a sort aggregate. An integer
allows a hash aggregate, which is about twice as fast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.functions.columns import ColumnOrName

_BITS_PER_DATE = 31

# Added to epoch days so that every encoded date is positive, reserving 0 for null.
_OFFSET = 1 << (_BITS_PER_DATE - 1)


def pack_date_pair(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Pack two nullable dates into a sortable long."""
    return F.shiftleft(_encode_date(first).cast("long"), _BITS_PER_DATE) + _encode_date(
        second
    )


def first_date(pair: Column) -> Column:
    """Unpack the first date (the primary sort key)."""
    return _date(F.shiftright(pair, _BITS_PER_DATE))


def second_date(pair: Column) -> Column:
    """Unpack the second date (the tiebreaker)."""
    return _date(pair.bitwiseAND((1 << _BITS_PER_DATE) - 1))


def _encode_date(day: ColumnOrName) -> Column:
    return F.coalesce(F.unix_date(day) + _OFFSET, F.lit(0))


def _date(number: Column) -> Column:
    return F.when(number > 0, F.date_from_unix_date((number - _OFFSET).cast("int")))
