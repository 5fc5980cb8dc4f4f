"""Linkage to treatment after a positive PCR, the test used for infant diagnosis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import POSITIVE_PCR, LabTest
from caretrail.functions.dates import days_between, fiscal_year
from caretrail.periods import REPORT_DATE
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY

# Treatment should begin within this many days of a positive result.
LINKAGE_DAYS = 30


def pcr_linkage_to_treatment(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count patients by time from first positive PCR to first pickup, per province and fiscal year.

    Linkage is urgent because untreated infants fall ill within months. Results from the last 30
    days are excluded so that every patient has a full follow-up window. ``linkage_rate`` also
    excludes ``treated_before`` patients, and is null if no others remain.
    """
    snapshot = Snapshot(spark, source)
    has_full_follow_up = days_between("dataresultado", as_of) >= LINKAGE_DAYS
    diagnoses = (
        snapshot.results(LabTest.PCR)
        .filter((F.col("codparametro") == POSITIVE_PCR) & has_full_follow_up)
        .groupBy(*PATIENT_KEY)
        .agg(F.min("dataresultado").alias("diagnosed"))
    )
    pickups = snapshot.pickups.filter(F.col("datatarv") <= as_of)
    first_pickups = pickups.groupBy(*PATIENT_KEY).agg(
        F.min("datatarv").alias("first_pickup")
    )
    patients = snapshot.patients.join(diagnoses, PATIENT_KEY).join(
        first_pickups, PATIENT_KEY, "left"
    )

    days_to_start = days_between("diagnosed", "first_pickup")
    n_eligible = F.col("n_diagnosed") - F.col("treated_before")
    return (
        snapshot.with_facility(patients)
        .groupBy("provincia", fiscal_year("diagnosed").alias("fiscal_year"))
        .agg(
            F.count("*").alias("n_diagnosed"),
            F.count_if(days_to_start < 0).alias("treated_before"),
            F.count_if(days_to_start.between(0, LINKAGE_DAYS)).alias("started_soon"),
            F.count_if(days_to_start > LINKAGE_DAYS).alias("started_later"),
            F.count_if(days_to_start.isNull()).alias("not_started"),
        )
        .withColumn("linkage_rate", F.try_divide("started_soon", n_eligible))
    )
