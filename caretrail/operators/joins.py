"""Joins and unions: skew-tolerant lookups, merges with an indicator and positional joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import all_of

# Values of the merge_side indicator column.
LEFT_ONLY, RIGHT_ONLY, BOTH = 1, 2, 3


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one or a few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides of the join
    come directly from a shuffle. A table just grouped by the join key would not be reshuffled under
    plain equality. Null-safe equality partitions differently, which keeps the skew join
    optimization available at the cost of one extra shuffle of the small side.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_of(F.col(name).isNotNull() for name in on))
    return _join_null_safe(df, lookup_df, on, how).drop(*map(_right, on))


def merge(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join, with ``merge_side`` indicating each row's source."""
    joined_df = _join_null_safe(
        left_df.withColumn("_in_left", F.lit(True)),
        right_df.withColumn("_in_right", F.lit(True)),
        on,
        "full",
    )
    merge_side = (
        F.when(F.isnull("_in_right"), LEFT_ONLY)
        .when(F.isnull("_in_left"), RIGHT_ONLY)
        .otherwise(BOTH)
    )
    return joined_df.select(
        *(F.coalesce(name, _right(name)).alias(name) for name in on),
        *(name for name in left_df.columns + right_df.columns if name not in on),
        merge_side.alias("merge_side"),
    )


def merge_by_position(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Join rows by position within each key, forward-filling the shorter side's last row.

    Returns the key and the structs ``left_row`` and ``right_row``, null for a side that lacks the
    key. Each key yields as many rows as its longer side, never the Cartesian product. All rows of a
    key are sorted in one task, so this is intended for pre-aggregated inputs.
    """
    position = F.row_number().over(Window.partitionBy(*on).orderBy(*order_by))
    numbered_df = append(
        df.select(*on, position.alias("position"), F.struct(*df.columns).alias(side))
        for side, df in (("left_row", left_df), ("right_row", right_df))
    )
    # The default range frame includes both sides' rows at the current position.
    running_window = Window.partitionBy(*on).orderBy("position")
    paired_df = numbered_df.select(
        *on,
        F.last("left_row", ignorenulls=True).over(running_window).alias("left_row"),
        F.last("right_row", ignorenulls=True).over(running_window).alias("right_row"),
        (F.row_number().over(running_window) == F.rank().over(running_window)).alias(
            "first_of_position"
        ),
    )
    return paired_df.filter("first_of_position").drop("first_of_position")


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    renamed_df = right_df.withColumnsRenamed({name: _right(name) for name in on})
    return left_df.join(
        renamed_df, [F.col(name).eqNullSafe(F.col(_right(name))) for name in on], how
    )


def _right(name: str) -> str:
    return f"_right_{name}"
