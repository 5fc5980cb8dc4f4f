"""The original retention table, based on each patient's latest visit dates with no cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import ExitCode, Outcome, Status
from caretrail.functions.columns import alias_columns
from caretrail.operators.joins import append, lookup
from caretrail.plans.retention import rules
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import (
    CONSULTS,
    FACILITY_COLUMNS,
    GROUP_KEY,
    GROUPS,
    MEMBERSHIPS,
    PATIENT_KEY,
    PICKUPS,
)

# Maps each latest-date output column to its source visit column.
LATEST_DATE_COLUMNS = {
    "max_pickup": "datatarv",
    "max_next_pickup": "dataproxima",
    "max_consult": "dataseguimento",
    "max_next_consult": "dataproximaconsulta",
}

_OUTPUT_COLUMNS = [
    "accessfilepath",
    "nid",
    *FACILITY_COLUMNS,
    "sexo",
    "datanasc",
    "idade",
    "datainiciotarv",
    "datasaidatarv",
    "codestado",
    "outcome_date",
    *LATEST_DATE_COLUMNS,
    "group_start",
    "status",
    "outcome",
]


def retention_full_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the twelve-month retention table with no visit cutoff, for the data quality checks.

    A patient whose latest visits all fall after the outcome date counts as not retained here. That
    is why the standard cohorts only use visits on or before the outcome date.
    """
    cohort = build_full_history_cohort(RawSnapshot(spark, source))
    return Output(spark, output).write("retention_full_history", cohort)


def build_full_history_cohort(snapshot: Snapshot) -> DataFrame:
    """Return one row per patient with facility, latest dates, support group start and outcome."""
    patients = compute_full_history_outcomes(snapshot).join(
        _get_group_start_dates(snapshot), PATIENT_KEY, "left"
    )
    return snapshot.with_facility(patients).select(*_OUTPUT_COLUMNS)


def compute_full_history_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return patients with their latest visit dates and the derived ``status`` and ``outcome``."""
    rule_inputs = alias_columns(
        outcome_date=F.add_months("datainiciotarv", 12),
        last_pickup="max_pickup",
        next_pickup="max_next_pickup",
        last_consult="max_consult",
    )
    patients = snapshot.patients.join(
        get_latest_visit_dates(snapshot), PATIENT_KEY, "left"
    )
    outcomes = rules.with_retention(
        patients.select("*", *rule_inputs), rules.has_recent_visit_or_due_pickup()
    )
    return outcomes.withColumn("outcome", _outcome())


def get_latest_visit_dates(snapshot: Snapshot) -> DataFrame:
    """Return the maximum of each visit date column per patient key, computed independently."""
    visits = append([snapshot.rows(PICKUPS), snapshot.rows(CONSULTS)])
    max_date_exprs = (
        F.max(column).alias(name) for name, column in LATEST_DATE_COLUMNS.items()
    )
    return visits.groupBy(*PATIENT_KEY).agg(*max_date_exprs)


def _outcome() -> Column:
    """Return the outcome. Unlike in the standard cohorts, an inapplicable exit code yields null."""
    is_lost = F.isnull("codestado") | (F.col("codestado") == ExitCode.ABANDONED)
    return (
        F.when(F.col("status") == Status.RETAINED, Status.RETAINED)
        .when(is_lost, Outcome.LOST)
        .otherwise(rules.recorded_exit_outcome())
    )


def _get_group_start_dates(snapshot: Snapshot) -> DataFrame:
    groups = (
        snapshot.rows(GROUPS)
        .groupBy(*GROUP_KEY)
        .agg(F.min("datainicio").alias("founded"))
    )
    memberships = lookup(snapshot.rows(MEMBERSHIPS), groups, GROUP_KEY, "inner")
    return memberships.groupBy(*PATIENT_KEY).agg(F.min("founded").alias("group_start"))
