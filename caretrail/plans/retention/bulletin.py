"""Health bulletin retention tables for a single cohort year, at 6, 12 and 18 months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import LabTest
from caretrail.functions.columns import alias_columns
from caretrail.operators.joins import lookup
from caretrail.operators.visits import visit_log, visits_by_deadline
from caretrail.periods import add_months
from caretrail.plans.retention import rules
from caretrail.plans.retention.cohorts import horizon_months, outcome_dates_for_horizons
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import (
    FACILITY_COLUMNS,
    LAB_RESULTS,
    PATIENT_KEY,
    RESULT_ORDER,
)

HORIZONS = (6, 12, 18)
BULLETIN_YEAR = 2017

_OUTPUT_COLUMNS = [
    "accessfilepath",
    "nid",
    "horizon_months",
    *FACILITY_COLUMNS,
    "sexo",
    "datainiciotarv",
    "outcome_date",
    "last_pickup",
    "next_pickup",
    "last_consult",
    "next_consult",
    "outcome",
]


def bulletin_retention(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cohort_year: int = BULLETIN_YEAR,
) -> DataFrame:
    """Write bulletin retention at each horizon for patients who started in ``cohort_year``.

    The bulletin is more lenient than the standard cohorts: a future appointment counts as retained.
    """
    cohort = build_bulletin_cohort(Snapshot(spark, source), cohort_year)
    return Output(spark, output).write("bulletin_retention", cohort, "horizon_months")


def bulletin_retention_labs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cohort_year: int = BULLETIN_YEAR,
) -> DataFrame:
    """Write the bulletin table and a copy with the latest viral load and first CD4 result.

    The lab results allow retention to be compared with viral suppression and baseline disease
    severity.
    """
    sink = Output(spark, output)
    cohort = bulletin_retention(spark, source, sink.folder, cohort_year=cohort_year)
    enriched = with_bulletin_labs(cohort, Snapshot(spark, source))
    return sink.write("bulletin_retention_labs", enriched, "horizon_months")


def build_bulletin_cohort(snapshot: Snapshot, cohort_year: int) -> DataFrame:
    """Return one row per horizon and cohort patient with a pickup by six months after starting."""
    cohort_patients = snapshot.patients.filter(F.year("datainiciotarv") == cohort_year)
    max_outcome_date = add_months(date(cohort_year, 12, 31), max(HORIZONS))
    visit_events = visit_log(snapshot.pickups, snapshot.consults).filter(
        F.col("visit_date") <= max_outcome_date
    )

    # For horizons over six months, use the pickup whose supply runs out last.
    use_furthest_pickup = F.col("horizon_months") > 6
    replacement_columns = {
        "last_pickup": "furthest_pickup",
        "next_pickup": "furthest_next_pickup",
    }
    pickup_exprs = {
        name: F.when(use_furthest_pickup, F.col(replacement)).otherwise(F.col(name))
        for name, replacement in replacement_columns.items()
    }
    outcome_dates = outcome_dates_for_horizons(HORIZONS)
    visits = (
        visits_by_deadline(
            cohort_patients, visit_events, outcome_dates, bucketed=snapshot.is_bucketed
        )
        .filter(F.col("first_pickup") <= F.add_months("datainiciotarv", 6))
        .select("*", horizon_months())
        .withColumns(pickup_exprs)
    )
    outcomes = rules.with_retention(
        snapshot.with_facility(visits), rules.has_recent_visit_or_appointment()
    )
    return outcomes.select(*_OUTPUT_COLUMNS)


def with_bulletin_labs(cohort: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the latest viral load as of the outcome date and the first CD4 result (null dates first)."""
    cohort_key = [*PATIENT_KEY, "horizon_months"]
    lab_result = F.struct(*RESULT_ORDER)
    latest_viral_load = (
        lookup(
            snapshot.viral_loads,
            cohort.select(*cohort_key, "outcome_date"),
            PATIENT_KEY,
            "inner",
        )
        .filter(F.col("dataresultado") <= F.col("outcome_date"))
        .groupBy(*cohort_key)
        .agg(F.max(lab_result).alias("vl"))
    )
    first_cd4 = (
        snapshot.rows(LAB_RESULTS)
        .filter(F.col("codexame") == LabTest.CD4)
        .groupBy(*PATIENT_KEY)
        .agg(F.min(lab_result).alias("cd4"))
    )
    enriched = cohort.join(first_cd4, PATIENT_KEY, "left").join(
        latest_viral_load, cohort_key, "left"
    )
    return enriched.select(
        "accessfilepath",
        "nid",
        "horizon_months",
        "provincia",
        "outcome_date",
        "outcome",
        *alias_columns(vl_date="vl.dataresultado", vl_value="vl.resultado"),
        *alias_columns(cd4_date="cd4.dataresultado", cd4_value="cd4.resultado"),
    )
