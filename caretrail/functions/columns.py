"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import lru_cache, reduce, wraps
from operator import and_, or_
from typing import Any, TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def as_column(value: ColumnOrName | date) -> Column:
    """Convert a column name or date literal to a Column. Columns pass through unchanged."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


def case_when(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, defaulting to null."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def recode(column: ColumnOrName, labels: Mapping[Any, str]) -> Column:
    """Map values to labels, returning null for unmapped values. A ``None`` key matches null."""
    code = as_column(column)
    return case_when((code.eqNullSafe(value), label) for value, label in labels.items())


def bit_mask(position: Column) -> Column:
    """Return a long with only bit ``position`` (0-63) set. Use ``bit_or`` to build a bitset."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def evaluate_once(column: Column) -> Column:
    """Prevent downstream filters from recomputing an expensive column.

    Catalyst inlines a column's expression into every filter on it, but cannot push those filters
    through a generator. Use at most once per projection.
    """
    return F.explode(F.array(column))


def reused(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoise a function that builds large column expressions. Its arguments must be hashable.

    Each step of building an expression is a JVM call. Columns are only valid for the lifetime of
    that JVM, so the cache is keyed by SparkContext.
    """

    @lru_cache
    def cached_build(_context: object, *args: Any, **kwargs: Any) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> Built:
        return cached_build(SparkSession.active().sparkContext, *args, **kwargs)

    return wrapper
