"""Uptake of multi-month dispensing, compared with patient eligibility."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.labels import LONG_SUPPLY_DAYS
from caretrail.operators.ranking import latest_rows
from caretrail.periods import PREVIOUS_REPORT_DATE
from caretrail.plans.eligibility.three_month import (
    ELIGIBLE,
    get_statuses_with_eligibility,
)
from caretrail.plans.status.rules import is_active
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY, PICKUP_ORDER


def three_month_uptake(
    spark: SparkSession, source: str, *, evaluation_date: date = PREVIOUS_REPORT_DATE
) -> DataFrame:
    """Count active patients whose last pickup was a long supply, by district and eligibility.

    The facility reports only compare totals. This report joins at patient level, so it also
    shows long supplies dispensed to patients who are ineligible or were never assessed.
    """
    snapshot = Snapshot(spark, source)
    pickups = snapshot.pickups.filter(F.col("datatarv") <= evaluation_date)
    last_supplies = latest_rows(pickups, PATIENT_KEY, PICKUP_ORDER, 1).select(
        *PATIENT_KEY, "dias"
    )
    is_eligible = F.col("eligibility") == ELIGIBLE
    is_long_supply = F.col("dias") >= LONG_SUPPLY_DAYS
    return (
        get_statuses_with_eligibility(snapshot, evaluation_date)
        .filter(is_active())
        .join(last_supplies, PATIENT_KEY)
        .groupBy("provincia", "distrito")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(is_eligible).alias("n_eligible"),
            F.count_if(is_long_supply & is_eligible).alias("long_and_eligible"),
            F.count_if(is_long_supply & ~is_eligible).alias("long_not_eligible"),
            F.count_if(is_long_supply & is_eligible.isNull()).alias(
                "long_not_assessed"
            ),
        )
        .withColumn("uptake", F.try_divide("long_and_eligible", "n_eligible"))
    )
