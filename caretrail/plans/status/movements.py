"""Patient status transitions between consecutive monthly snapshots: dropouts, starts, returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.codes import Status
from caretrail.functions.dates import calendar_months
from caretrail.plans.status.monthly import (
    MONTHLY_DATES,
    RECENT_VISIT_DATES,
    monthly_statuses,
    compute_recent_visit_statuses,
    load_or_build_monthly_statuses,
)
from caretrail.plans.status.rules import is_active
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, PATIENT_KEY

_PAIR_COLUMNS = ["prior_status", "status", "prior_outcome", "outcome", "movement"]


def month_pair_dropouts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_dates: Sequence[date] = MONTHLY_DATES,
) -> DataFrame:
    """Write each patient's status transition for every pair of consecutive snapshots.

    Pairs are built from the stored monthly snapshots. Partitions for other months are left
    unchanged. ``movement`` is ``Dropped Out`` when a patient goes from active to inactive, and the
    current status otherwise.
    """
    sink = Output(spark, output)
    statuses = load_or_build_monthly_statuses(
        Snapshot(spark, source), sink, evaluation_dates
    )
    pairs = pair_consecutive_months(statuses, min(evaluation_dates)).select(
        "eval_date",
        "accessfilepath",
        "nid",
        "hdd",
        "provincia",
        *_PAIR_COLUMNS,
        _months_on_treatment("prior_date").alias("prior_months_on_art"),
        _months_on_treatment("eval_date").alias("months_on_art"),
    )
    all_pairs = sink.write_partitions("month_pair_dropouts", pairs, "eval_date")
    return all_pairs.filter(F.col("eval_date").isin(sorted(set(evaluation_dates))[1:]))


def monthly_dropout_trend(
    spark: SparkSession,
    source: str,
    *,
    evaluation_dates: Sequence[date] = MONTHLY_DATES,
) -> DataFrame:
    """Count dropouts, new starts and returning patients by month and province.

    A stable active count can hide large inflows and outflows. The three flows account for the net
    change in the active count.
    """
    statuses = monthly_statuses(Snapshot(spark, source), evaluation_dates)
    active_before = is_active("prior_status")
    active_now = is_active()
    is_new_start = F.col("datainiciotarv") > F.col("prior_date")
    return (
        pair_consecutive_months(statuses, min(evaluation_dates))
        .groupBy("eval_date", "provincia")
        .agg(
            F.count_if(active_before).alias("active_before"),
            F.count_if(active_now).alias("active_now"),
            F.count_if(active_before & ~active_now).alias("dropped"),
            F.count_if(active_now & ~active_before & is_new_start).alias("started"),
            F.count_if(active_now & ~active_before & ~is_new_start).alias("returned"),
        )
        .withColumn("dropout_rate", F.try_divide("dropped", "active_before"))
    )


def recent_visit_dropouts(
    spark: SparkSession,
    source: str,
    *,
    evaluation_dates: Sequence[date] = RECENT_VISIT_DATES,
) -> DataFrame:
    """Flag dropouts between consecutive snapshots under the recent-visit rule.

    Patients only appear in these snapshots from their first pickup onward, so a new patient has a
    null prior status. ``two_way_movement`` is the legacy label, which reports everyone except new
    dropouts as active.
    """
    statuses = compute_recent_visit_statuses(Snapshot(spark, source), evaluation_dates)
    is_dropout = F.col("movement") == Status.DROPPED_OUT
    return pair_consecutive_months(statuses, min(evaluation_dates)).select(
        "eval_date",
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        "pregnant",
        *_PAIR_COLUMNS,
        F.when(is_dropout, Status.DROPPED_OUT)
        .otherwise(Status.ACTIVE)
        .alias("two_way_movement"),
    )


def pair_consecutive_months(statuses: DataFrame, first_date: date) -> DataFrame:
    """Return rows after ``first_date`` with the patient's prior values and ``movement`` added."""
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("eval_date")
    lag_columns = {
        "prior_date": F.lag("eval_date").over(patient_window),
        "prior_status": F.lag("status").over(patient_window),
        "prior_outcome": F.lag("outcome").over(patient_window),
    }
    is_dropout = is_active("prior_status") & ~is_active()
    return (
        statuses.withColumns(lag_columns)
        .filter(F.col("eval_date") > first_date)
        .withColumn(
            "movement",
            F.when(is_dropout, Status.DROPPED_OUT).otherwise(F.col("status")),
        )
    )


def _months_on_treatment(date_col: str) -> Column:
    return F.when(
        F.col("datainiciotarv") < F.col(date_col),
        calendar_months("datainiciotarv", date_col),
    )
