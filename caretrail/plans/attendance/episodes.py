"""Continuous care episodes, first-episode survival, and interruptions between episodes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns
from caretrail.functions.dates import days_between, fiscal_quarter, fiscal_year
from caretrail.operators.intervals import merge_spells
from caretrail.operators.statistics import kaplan_meier
from caretrail.periods import FIRST_COHORT_DAY, REPORT_DATE
from caretrail.plans.attendance.punctuality import DEFAULT_SUPPLY_DAYS, GRACE_DAYS
from caretrail.sources.snapshot import RawSnapshot
from caretrail.sources.tables import PATIENT_KEY

# A return within this many days of an interruption counts as an early return.
EARLY_RETURN_DAYS = 90


def care_episodes(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Group each patient's pickups into care episodes, split where they were over 28 days late.

    A pickup's interval ends 28 days after its next appointment, which defaults to 30 days after
    the pickup if missing or invalid. Overlapping intervals are merged into one episode.
    """
    pickup_date = F.col("datatarv")
    scheduled = F.col("dataproxima")
    due_date = F.when(scheduled >= pickup_date, scheduled).otherwise(
        F.date_add(pickup_date, DEFAULT_SUPPLY_DAYS)
    )
    pickups = RawSnapshot(spark, source).pickups.filter(pickup_date <= as_of)
    spells = merge_spells(
        pickups, PATIENT_KEY, pickup_date, F.date_add(due_date, GRACE_DAYS)
    )
    episode_cols = alias_columns(
        episode_no="spell_no",
        episode_start="spell_start",
        episode_end="spell_end",
        n_pickup_days="n_start_days",
        interrupted=F.col("spell_end") < as_of,
    )
    return spells.select("accessfilepath", "nid", *episode_cols)


def time_in_care_survival(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of first care episodes for each start year.

    An episode that is still ongoing on ``as_of`` is right-censored at that date.
    """
    start = F.col("episode_start")
    end = F.least("episode_end", F.lit(as_of))
    durations = (
        care_episodes(spark, source, as_of=as_of)
        .filter((F.col("episode_no") == 1) & (start >= FIRST_COHORT_DAY))
        .withColumns(
            {"cohort_year": F.year(start), "duration_days": days_between(start, end)}
        )
    )
    return kaplan_meier(durations, ["cohort_year"], "duration_days", "interrupted")


def care_interruptions(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count care interruptions per fiscal quarter, by whether and when patients returned.

    Status snapshots miss anyone who lapses and returns between two of them. ``after_first_pickup``
    counts the patients who lapsed immediately after their first pickup.
    """
    lapse_date = F.date_add("episode_end", 1)
    window = Window.partitionBy(*PATIENT_KEY).orderBy("episode_no")
    is_first_pickup_only = (F.col("episode_no") == 1) & (F.col("n_pickup_days") == 1)
    return (
        care_episodes(spark, source, as_of=as_of)
        .withColumn(
            "days_away", days_between(lapse_date, F.lead("episode_start").over(window))
        )
        .filter("interrupted")
        .groupBy(
            fiscal_year(lapse_date).alias("fiscal_year"),
            fiscal_quarter(lapse_date).alias("fiscal_quarter"),
        )
        .agg(
            F.count("*").alias("n_interruptions"),
            F.count_if(is_first_pickup_only).alias("after_first_pickup"),
            F.count_if(F.col("days_away") <= EARLY_RETURN_DAYS).alias("back_soon"),
            F.count_if(F.col("days_away") > EARLY_RETURN_DAYS).alias("back_later"),
            F.count_if(F.isnull("days_away")).alias("not_back"),
        )
    )
