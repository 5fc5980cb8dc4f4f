"""Patient support groups, whose members take turns to collect each other's drugs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import is_true
from caretrail.functions.dates import month_starts
from caretrail.periods import EVALUATION_START, REPORT_DATE
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, GROUP_KEY, GROUPS


def support_group_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_date: date = EVALUATION_START,
) -> DataFrame:
    """Write groups founded since ``first_date`` with their facility, partitioned by province.

    Source rows are kept as entered, including duplicates and end dates that precede start dates.
    """
    groups = get_groups_founded_since(RawSnapshot(spark, source), first_date)
    return Output(spark, output).write_extracts(
        "support_group_list", groups, "provincia"
    )


def support_group_trend(
    spark: SparkSession,
    source: str,
    *,
    first_date: date = EVALUATION_START,
    last_date: date = REPORT_DATE,
) -> DataFrame:
    """Count the support groups founded, ended and running per province and calendar month.

    Months with no changes are included. Groups founded before ``first_date`` are not counted as
    running.
    """
    lifespans = _get_group_lifespans(
        get_groups_founded_since(Snapshot(spark, source), first_date)
    )
    month, founded_in, ended_in = map(F.col, ["month_start", "founded_in", "ended_in"])

    def count_groups_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Pre-aggregate by start and end month before exploding into one row per calendar month.
    return (
        lifespans.groupBy("provincia", founded_in, ended_in)
        .count()
        .withColumn("month_start", F.explode(month_starts(first_date, last_date)))
        .groupBy("provincia", month)
        .agg(
            count_groups_if(founded_in == month).alias("founded"),
            count_groups_if(ended_in == month).alias("ended"),
            count_groups_if((founded_in <= month) & ~is_true(ended_in <= month)).alias(
                "n_running"
            ),
        )
    )


def get_groups_founded_since(snapshot: Snapshot, first_date: date) -> DataFrame:
    """Return source rows for groups founded on or after ``first_date`` in a known province."""
    groups = snapshot.with_facility(snapshot.dated(GROUPS))
    eligible_groups = groups.filter(
        (F.col("datainicio") >= first_date) & F.isnotnull("provincia")
    )
    return eligible_groups.select(
        "accessfilepath",
        "numgaac",
        *FACILITY_COLUMNS,
        "datainicio",
        "datadesintegracao",
        "afinidade",
    )


def _get_group_lifespans(groups: DataFrame) -> DataFrame:
    """Return the months of each group's earliest start and earliest end on or after that start."""
    group_key = [*GROUP_KEY, "provincia"]
    end_date = F.col("datadesintegracao")
    return (
        groups.groupBy(*group_key, end_date)
        .agg(F.min("datainicio").alias("start"))
        .withColumn("start", F.min("start").over(Window.partitionBy(*group_key)))
        .groupBy(*group_key)
        .agg(
            F.trunc(F.min("start"), "month").alias("founded_in"),
            F.trunc(F.min(F.when(end_date >= F.col("start"), end_date)), "month").alias(
                "ended_in"
            ),
        )
    )
