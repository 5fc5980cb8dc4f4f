"""Return-to-care outcomes for patients traced after an absence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns
from caretrail.functions.dates import days_between, fiscal_year
from caretrail.operators.joins import append, lookup
from caretrail.periods import REPORT_DATE
from caretrail.plans.attendance.episodes import EARLY_RETURN_DAYS
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY, TRACINGS


def tracing_outcomes(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count traced absences by return-to-care outcome, per province and fiscal year.

    Absences are deduplicated by patient and first missed date, and end at the first pickup after
    that date. Absences from the last 90 days are excluded so that every absence in ``return_rate``
    has a full follow-up window.
    """
    snapshot = Snapshot(spark, source)
    has_full_follow_up = days_between("datacomecoufaltar", as_of) >= EARLY_RETURN_DAYS
    absences = snapshot.events(TRACINGS).filter(has_full_follow_up)
    pickups = snapshot.pickups.filter(F.col("datatarv") <= as_of)
    events = append(
        [
            absences.select(
                *PATIENT_KEY,
                *alias_columns(day="datacomecoufaltar", missed=F.lit(True)),
            ),
            pickups.select(
                *PATIENT_KEY, *alias_columns(day="datatarv", missed=F.lit(False))
            ),
        ]
    )
    # In descending order an absence sorts before a same-day pickup, so its frame excludes it.
    desc_window = Window.partitionBy(*PATIENT_KEY).orderBy(
        F.desc("day"), F.desc("missed")
    )
    next_pickup = F.min(F.when(~F.col("missed"), F.col("day"))).over(desc_window)
    with_days_away = events.distinct().withColumn(
        "days_away", days_between("day", next_pickup)
    )

    provinces = snapshot.with_facility(snapshot.patients).select(
        *PATIENT_KEY, "provincia"
    )
    return (
        lookup(with_days_away.filter("missed"), provinces, PATIENT_KEY, "inner")
        .groupBy("provincia", fiscal_year("day").alias("fiscal_year"))
        .agg(
            F.count("*").alias("n_absences"),
            F.count_if(F.col("days_away") <= EARLY_RETURN_DAYS).alias("back_soon"),
            F.count_if(F.col("days_away") > EARLY_RETURN_DAYS).alias("back_later"),
            F.count_if(F.isnull("days_away")).alias("not_back"),
        )
        .withColumn("return_rate", F.col("back_soon") / F.col("n_absences"))
    )
