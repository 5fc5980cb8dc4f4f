"""Point-in-time patient attendance features shared by all models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.dates import days_between
from caretrail.functions.labels import LONG_SUPPLY_DAYS
from caretrail.plans.attendance.punctuality import (
    GRACE_DAYS,
    ON_TIME_DAYS,
    pickup_delays,
)
from caretrail.sources.tables import PATIENT_KEY


def attendance_through(pickups_df: DataFrame, eval_dates: Sequence[date]) -> DataFrame:
    """Aggregate pickup days through each ``eval_date`` for every patient key with at least one."""
    delay = F.col("delay")
    days_ago = days_between("datatarv", "eval_date")
    is_late = delay > ON_TIME_DAYS
    is_recent = days_ago < 365
    # The delays are already partitioned by patient, so exploding them by date adds no shuffle.
    return (
        pickup_delays(pickups_df.filter(F.col("datatarv") <= max(eval_dates)))
        .withColumn("eval_date", F.explode(F.lit(list(eval_dates))))
        .filter(days_ago >= 0)
        .groupBy(*PATIENT_KEY, "eval_date")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_late).alias("n_late"),
            F.count_if(delay > GRACE_DAYS).alias("n_gaps"),
            F.count_if(F.col("dias") >= LONG_SUPPLY_DAYS).alias("n_long"),
            F.count_if(is_recent).alias("n_recent"),
            F.count_if(is_recent & is_late).alias("n_recent_late"),
            F.sum(F.log1p(F.greatest(delay, F.lit(0)))).alias("total_log_delay"),
            F.min(days_ago).alias("days_since_pickup"),
        )
    )


def shared_features() -> dict[str, Column]:
    """Return features derived from the patient record and the :func:`attendance_through` output.

    Rates are shrunk towards zero, so one late visit in two gives a lower rate than twenty in forty.
    """
    age_days = days_between("datanasc", "eval_date")
    age = F.when(age_days >= 0, age_days / 365.25)
    smoothed_visits = F.col("n_days") + 3
    return {
        "child": age < 15,
        "youth": (age >= 15) & (age < 25),
        "over_40": age >= 40,
        "male": F.col("sexo") == "M",
        "log_pickups": F.ln("n_days"),
        "late_rate": F.col("n_late") / smoothed_visits,
        "gap_rate": F.col("n_gaps") / smoothed_visits,
        "long_supply_rate": F.col("n_long") / smoothed_visits,
        "recent_late_rate": F.col("n_recent_late") / (F.col("n_recent") + 2),
        "mean_log_delay": F.col("total_log_delay") / smoothed_visits,
    }
