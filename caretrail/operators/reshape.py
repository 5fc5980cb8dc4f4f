"""Reshape DataFrames: pivot histories from long to wide, and replicate rows by a count column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.operators.joins import append
from caretrail.operators.products import repartition_for_fanout

# Few keys have more daily entries than this.
TYPICAL_HISTORY_LENGTH = 64

COPIES_PER_BLOCK = 100_000


def collect_history(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Collect each key's rows into a ``history`` array of structs, earliest first.

    ``daily_df`` must have one row per key and date, so the number of calendar days bounds the array.
    """
    entry = F.struct(
        date_col, *(name for name in daily_df.columns if name not in (*keys, date_col))
    )
    return daily_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("history")
    )


def max_history_length(history_df: DataFrame) -> int:
    """Return the length of the longest ``history`` array, or 0 if there are no rows."""
    return history_df.agg(F.max(F.size("history"))).first()[0] or 0


def pivot_history(
    history_df: DataFrame, keys: Sequence[str], field: str, width: int, prefix: str
) -> DataFrame:
    """Pivot a history field into columns ``<prefix>1`` to ``<prefix><width>``, padded with nulls."""

    def to_wide(df: DataFrame, n_cols: int) -> DataFrame:
        # Use SQL strings, because thousands of Column objects take seconds to send to the JVM.
        exprs = (
            f"get(history, {index}).{field} AS {prefix}{index + 1}"
            for index in range(n_cols)
        )
        return df.selectExpr(*keys, *exprs)

    if width <= TYPICAL_HISTORY_LENGTH:
        return to_wide(history_df, width)
    # One placeholder card can add thousands of columns. Null-pad short histories to skip computing them.
    is_long = F.size("history") > TYPICAL_HISTORY_LENGTH
    return append(
        [
            to_wide(history_df.filter(is_long), width),
            to_wide(history_df.filter(~is_long), TYPICAL_HISTORY_LENGTH),
        ]
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``, which must be at least 1.

    Large counts are split into blocks that are distributed across the cluster before being exploded.
    """
    output_cols = [name for name in df.columns if name != count_col]
    block_size = F.lit(COPIES_PER_BLOCK)
    blocks_df = df.withColumn(
        "done", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, block_size))
    )
    copies_in_block = F.least(F.col(count_col) - F.col("done"), block_size)
    return (
        repartition_for_fanout(blocks_df, [*output_cols, "done"])
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), copies_in_block)))
        .select(*output_cols)
    )
