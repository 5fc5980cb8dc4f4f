"""Virological failure: a confirmed high viral load on an established regimen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns
from caretrail.functions.labels import HIGH_VIRAL_LOAD
from caretrail.operators.joins import append, lookup
from caretrail.operators.ranking import earliest_rows_with_ties
from caretrail.plans.laboratory.viral_load import get_numeric_viral_loads
from caretrail.scratch import materialize
from caretrail.sources.snapshot import RawSnapshot
from caretrail.sources.tables import PATIENT_KEY

MAX_CONFIRMATION_MONTHS = 3
MIN_MONTHS_ON_REGIMEN = 6


def virological_failure(spark: SparkSession, source: str) -> DataFrame:
    """Find each patient's first treatment failure.

    A failure is two consecutive viral loads above 1000 within three months, the first of them after
    at least six continuous months on the same regimen.
    """
    snapshot = RawSnapshot(spark, source)
    # Few patients have such a pair. Materializing gives Spark accurate size statistics, so it can
    # filter out all other patients' pickups before any shuffle.
    pairs = materialize(
        find_confirmed_high_viral_loads(get_numeric_viral_loads(snapshot))
    )
    candidate_keys = pairs.select(*PATIENT_KEY).distinct()
    regimen_starts = find_regimen_starts(
        lookup(snapshot.pickups, candidate_keys, PATIENT_KEY, "left_semi")
    )
    is_established = F.add_months("regimen_start", MIN_MONTHS_ON_REGIMEN) <= F.col(
        "first_date"
    )
    failures = _with_current_regimen(pairs, regimen_starts).filter(is_established)
    return earliest_rows_with_ties(failures, PATIENT_KEY, "first_date").select(
        "accessfilepath",
        "nid",
        "first_date",
        "first_result",
        "second_date",
        "second_result",
        "codregime",
        "regimen_start",
    )


def find_confirmed_high_viral_loads(viral_loads: DataFrame) -> DataFrame:
    """Find each patient's pairs of consecutive test days, both high, in the confirmation period."""
    tests = viral_loads.groupBy(
        *PATIENT_KEY, F.col("dataresultado").alias("first_date")
    ).agg(F.max("resultado").alias("first_result"))
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("first_date")
    next_test = {
        "second_date": F.lead("first_date").over(patient_window),
        "second_result": F.lead("first_result").over(patient_window),
    }
    return tests.withColumns(next_test).filter(
        (F.col("first_result") > HIGH_VIRAL_LOAD)
        & (F.col("second_result") > HIGH_VIRAL_LOAD)
        & (F.col("second_date") <= F.add_months("first_date", MAX_CONFIRMATION_MONTHS))
    )


def find_regimen_starts(pickups: DataFrame) -> DataFrame:
    """Return the ``regimen_start`` and ``codregime`` of each continuous period on one regimen.

    Each day takes its last regimen. A day with multiple regimens starts a new period even if its
    last regimen matches that of the previous pickup day.
    """
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("datatarv")
    return (
        pickups.filter(F.isnotnull("codregime"))
        .groupBy(*PATIENT_KEY, "datatarv")
        .agg(
            F.max_by("codregime", F.struct("dataproxima", "idtarv")).alias("closing"),
            (F.min("codregime") != F.max("codregime")).alias("mixed"),
        )
        .withColumn("previous", F.lag("closing").over(patient_window))
        .filter(F.col("mixed") | ~F.col("closing").eqNullSafe(F.col("previous")))
        .select(
            *PATIENT_KEY, *alias_columns(regimen_start="datatarv", codregime="closing")
        )
    )


def _with_current_regimen(pairs: DataFrame, regimen_starts: DataFrame) -> DataFrame:
    """As-of join each pair to the regimen in effect at its first test, using a union and window."""
    regimen = F.struct("regimen_start", "codregime")
    timeline = append(
        [
            regimen_starts.select(
                *PATIENT_KEY, *alias_columns(day="regimen_start", run=regimen)
            ),
            pairs.withColumn("day", F.col("first_date")),
        ]
    )
    running_window = Window.partitionBy(*PATIENT_KEY).orderBy("day")
    return (
        timeline.withColumn("run", F.max("run").over(running_window))
        .filter(F.isnotnull("first_date"))
        .select(*pairs.columns, "run.*")
    )
