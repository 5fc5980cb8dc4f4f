"""Exact statistics computed from histograms to avoid sorting a group's rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DETAIL_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def describe_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the sample size ``n``, moments and percentiles of a count column per group.

    Variance divides by n - 1. Skewness and kurtosis are the plain moment ratios, so a normal
    distribution has kurtosis 3. A percentile that falls exactly between two values is their mean.
    Counts that sum to N take at most sqrt(2N) distinct values, which bounds the histogram size.
    """
    value = F.col(value_col)
    weight = F.col("count")
    group_window = Window.partitionBy(*keys)
    n = F.sum(weight)
    histogram_df = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "total": n.over(group_window),
                "rank": n.over(group_window.orderBy(value_col)),
                "deviation": value
                - F.sum(value * weight).over(group_window) / n.over(group_window),
            }
        )
    )
    m2, m3, m4 = (
        F.sum(weight * F.col("deviation") ** power) / n for power in (2, 3, 4)
    )
    variance = F.try_divide(m2 * n, n - 1)
    return histogram_df.groupBy(*keys).agg(
        n.alias("n"),
        (F.sum(value * weight) / n).alias(f"{value_col}_mean"),
        F.min(value).alias(f"{value_col}_min"),
        F.max(value).alias(f"{value_col}_max"),
        variance.alias(f"{value_col}_variance"),
        F.sqrt(variance).alias(f"{value_col}_sd"),
        F.try_divide(m3, m2**1.5).alias(f"{value_col}_skewness"),
        F.try_divide(m4, m2**2).alias(f"{value_col}_kurtosis"),
        *(
            _percentile(value, percent).alias(f"p{percent}")
            for percent in DETAIL_PERCENTILES
        ),
    )


def kaplan_meier(
    df: DataFrame, keys: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per group, with one row per integer duration.

    Rows where ``event_col`` is false are right-censored: they leave the risk set after their duration.
    """
    group_window = Window.partitionBy(*keys)
    event_counts_df = df.groupBy(*keys, duration_col).agg(
        F.count_if(event_col).alias("n_events"),
        F.count_if(~F.col(event_col)).alias("n_censored"),
    )
    n_at_risk = F.sum(F.col("n_events") + F.col("n_censored")).over(
        group_window.orderBy(F.desc(duration_col))
    )
    conditional_survival = 1 - F.col("n_events") / F.col("n_at_risk")
    return event_counts_df.select(
        *keys, duration_col, n_at_risk.alias("n_at_risk"), "n_events", "n_censored"
    ).withColumn(
        "survival",
        F.product(conditional_survival).over(group_window.orderBy(duration_col)),
    )


def _percentile(value: Column, percent: int) -> Column:
    """Average the first value whose cumulative share reaches ``percent`` and the first to exceed it."""
    rank_diff = F.col("rank") * 100 - F.col("total") * percent
    return (
        F.min(F.when(rank_diff >= 0, value)) + F.min(F.when(rank_diff > 0, value))
    ) / 2
