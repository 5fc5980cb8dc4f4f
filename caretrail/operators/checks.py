"""Data quality checks that fail a job before it publishes incorrect results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(ValueError):
    """Raised when data violates a constraint that a job guarantees."""


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`CheckFailed` if ``violations_df`` is not empty.

    The message omits row values, since those could identify a patient in the logs.
    """
    if not violations_df.isEmpty():
        raise CheckFailed(message)


def require_unique(rows: DataFrame, key: Sequence[str], name: str) -> None:
    """Raise :class:`CheckFailed` on duplicate keys, treating nulls as equal."""
    duplicates_df = rows.groupBy(*key).count().filter(F.col("count") > 1)
    require_no_violations(duplicates_df, f"{name} repeats its key ({', '.join(key)})")


def require_same_count(count_before: int, count_after: int, step: str) -> None:
    """Raise :class:`CheckFailed` if a step changed the row count."""
    if count_before != count_after:
        raise CheckFailed(
            f"{step} changed the row count from {count_before} to {count_after}"
        )
