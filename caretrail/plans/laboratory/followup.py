"""Identify follow-up consultations after high viral load results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.codes import LabTest
from caretrail.functions.columns import alias_columns
from caretrail.functions.dates import days_between
from caretrail.functions.labels import HIGH_VIRAL_LOAD
from caretrail.operators.joins import append
from caretrail.sources.tables import PATIENT_KEY

FOLLOWUP_DAYS = 90


def build_followup_events(
    lab_results: DataFrame, consultations: DataFrame
) -> DataFrame:
    """Union high viral load results and consultations, flagging consultations as ``seen``."""
    high_viral_loads = lab_results.filter(
        (F.col("codexame") == LabTest.VIRAL_LOAD)
        & (F.col("resultado") >= HIGH_VIRAL_LOAD)
    )
    return append(
        [
            high_viral_loads.select(
                *PATIENT_KEY, *alias_columns(day="dataresultado", vl_value="resultado")
            ),
            consultations.select(
                *PATIENT_KEY, *alias_columns(day="dataseguimento", seen=F.lit(True))
            ),
        ]
    )


def high_load_followups(days: DataFrame) -> DataFrame:
    """Return each high viral load date with the first consultation in the next 90 days, if any.

    Expects events aggregated to one row per patient key and day. Uses a single window pass per
    patient in descending date order, which avoids joining results to consultations.
    """
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy(F.desc("day"))
    later_days_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    followup_date = F.when(
        days_between("day", "next_seen") <= FOLLOWUP_DAYS, F.col("next_seen")
    )
    return (
        days.withColumn(
            "next_seen",
            F.min(F.when(F.col("seen"), F.col("day"))).over(later_days_window),
        )
        .filter(F.isnotnull("vl_value"))
        .select(
            "accessfilepath",
            "nid",
            F.col("day").alias("dataresultado"),
            "vl_value",
            followup_date.alias("followup_date"),
            days_between("day", followup_date).alias("days_to_followup"),
        )
    )
