"""Merge overlapping date ranges into continuous intervals (spells)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import ColumnOrName, as_column, is_true


def merge_spells(
    df: DataFrame, keys: Sequence[str], start_col: ColumnOrName, end_col: ColumnOrName
) -> DataFrame:
    """Merge each key's date ranges that overlap by at least one day, directly or transitively.

    Returns the keys, a 1-based ``spell_no``, ``spell_start``, ``spell_end`` and ``n_start_days``, the
    number of distinct start dates in the spell. Ranges are first aggregated to one per start date,
    so each window partition is bounded by the number of calendar days.
    """
    daily_df = df.groupBy(*keys, as_column(start_col).alias("first_day")).agg(
        F.max(end_col).alias("last_day")
    )
    key_window = Window.partitionBy(*keys).orderBy("first_day")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_max_end = F.max("last_day").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.withColumn(
            "opens_spell", ~is_true(F.col("first_day") <= previous_max_end)
        )
        .withColumn(
            "spell_no", F.count_if("opens_spell").over(running_window).cast("int")
        )
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("first_day").alias("spell_start"),
            F.max("last_day").alias("spell_end"),
            F.count("*").alias("n_start_days"),
        )
    )
