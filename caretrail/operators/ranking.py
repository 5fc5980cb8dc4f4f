"""Select the first, last and n-th rows per key. Nulls always sort lowest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.operators.joins import lookup


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the latest ``n`` rows per key, with ``recency`` 1 for the most recent.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per key.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    numbered_df = df.withColumn("recency", F.row_number().over(recency_window))
    return numbered_df.filter(F.col("recency") <= n)


def pivot_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Pivot each key's latest rows into the struct columns ``output_cols``, most recent first."""
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    pivot_cols = (
        F.first(
            F.when(F.col("recency") == recency, row_struct), ignorenulls=True
        ).alias(name)
        for recency, name in enumerate(output_cols, start=1)
    )
    return (
        latest_rows(df, keys, order_by, len(output_cols))
        .groupBy(*keys)
        .agg(*pivot_cols)
    )


def latest_rows_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return all rows with their key's maximum ``order_by``. Only each task's top rows are shuffled."""
    return _filter_top_ranks(df, keys, F.desc(order_by), places=1).drop("place")


def earliest_rows_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: str, places: int = 1
) -> DataFrame:
    """Dense-rank each key's rows by ascending ``order_by`` as ``place``, keeping ranks up to ``places``."""
    return _filter_top_ranks(df, keys, F.asc(order_by), places)


def row_number_by_day(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tiebreakers: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a 1-based row number ``name`` per key, ordered by ``date_col`` and then ``tiebreakers``.

    Rows are sorted only within each day, then offset by the key's row count on earlier days, so a
    long history is distributed across many tasks.
    """
    daily_key = [*keys, date_col]
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(date_col))
    offsets_df = (
        df.groupBy(*daily_key)
        .count()
        .select(*daily_key, (running_count - F.col("count")).alias("earlier_rows"))
    )
    daily_row_number = F.row_number().over(
        Window.partitionBy(*daily_key).orderBy(*tiebreakers)
    )
    numbered_df = lookup(
        df.withColumn(name, daily_row_number), offsets_df, daily_key, nulls_match=True
    )
    row_number = (F.col("earlier_rows") + F.col(name)).cast("int")
    return numbered_df.withColumn(name, row_number).drop("earlier_rows")


def _filter_top_ranks(
    df: DataFrame, keys: Sequence[str], order_by: Column, places: int
) -> DataFrame:
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= places)
