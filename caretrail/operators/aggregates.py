"""Multi-level aggregation using grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.columns import recode


def aggregate_levels(
    df: DataFrame,
    level_col: str,
    levels: Mapping[str, Sequence[str]],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by each level's columns in one pass, with the level's name in ``level_col``.

    Columns that a level does not group by are null; ``level_col`` distinguishes these from null
    keys. Rows are partially aggregated on the map side, so a hot key adds no cost.
    """
    group_cols = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )
    names_by_id = {
        _grouping_id(level, group_cols): name for name, level in levels.items()
    }
    grouped = df.groupingSets([list(level) for level in levels.values()], *group_cols)
    totals_df = grouped.agg(
        recode(F.grouping_id(), names_by_id).alias(level_col), *aggregates
    )
    return totals_df.select(
        level_col, *(name for name in totals_df.columns if name != level_col)
    )


def _grouping_id(level: Sequence[str], group_cols: Sequence[str]) -> int:
    """Return a level's Spark grouping ID: a bitmask of omitted columns, with the last as bit 0."""
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(group_cols))
        if column not in level
    )
