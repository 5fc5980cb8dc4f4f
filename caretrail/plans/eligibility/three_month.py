"""Eligibility for three-month dispensing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import is_true
from caretrail.functions.dates import calendar_months, calendar_years
from caretrail.functions.labels import HIGH_VIRAL_LOAD, IMPLAUSIBLE_VIRAL_LOAD
from caretrail.periods import PREVIOUS_REPORT_DATE
from caretrail.plans.eligibility.viral_loads import get_current_viral_loads
from caretrail.plans.laboratory.viral_load import get_numeric_viral_loads
from caretrail.plans.status.current import STATUS_COLUMNS, compute_statuses
from caretrail.plans.status.rules import is_active, revised_start
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, MEMBERSHIPS, PATIENT_KEY

MIN_AGE = 9
MIN_MONTHS_ON_TREATMENT = 6

# Labels as they appear in the published lists, including the leading space in the second.
ELIGIBLE = "Elegible"
NOT_ELIGIBLE = " Not Elegible"


def three_month_eligibility(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_date: date = PREVIOUS_REPORT_DATE,
) -> DataFrame:
    """Write three-month dispensing eligibility: virally suppressed and not in a support group.

    Patients are assessed from age 9 and six months of treatment, if they have a viral load.
    """
    assessed = assess_three_month_eligibility(Snapshot(spark, source), evaluation_date)
    return Output(spark, output).write("three_month_eligibility", assessed)


def three_month_eligible_by_district(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_date: date = PREVIOUS_REPORT_DATE,
) -> DataFrame:
    """Count active patients eligible for three-month dispensing per district.

    Also writes every patient's status with their eligibility, which is null if not assessed.
    """
    patients = get_statuses_with_eligibility(Snapshot(spark, source), evaluation_date)
    stored = Output(spark, output).write(
        "status_with_three_month_eligibility", patients
    )
    active_eligible = stored.filter(is_active() & (F.col("eligibility") == ELIGIBLE))
    return active_eligible.groupBy("provincia", "distrito").agg(
        F.count("*").alias("n_eligible")
    )


def get_statuses_with_eligibility(
    snapshot: Snapshot, evaluation_date: date
) -> DataFrame:
    """Return every patient's status with their ``eligibility``, which is null if not assessed."""
    statuses = compute_statuses(snapshot, [evaluation_date])
    classified = _with_eligibility(statuses, snapshot, evaluation_date)
    return classified.select(*STATUS_COLUMNS, "eligibility")


def assess_three_month_eligibility(
    snapshot: Snapshot, evaluation_date: date
) -> DataFrame:
    """Return the decision and its criteria for each patient assessable on ``evaluation_date``."""
    # No date filter is needed: patients with under six months of treatment are not assessed anyway.
    # Omitting it lets assessments at several dates reuse this shuffle of the pickups.
    first_pickups = snapshot.pickups.groupBy(*PATIENT_KEY).agg(
        F.min("datatarv").alias("first_pickup")
    )
    patients = snapshot.patients.join(first_pickups, PATIENT_KEY, "left")
    assessed = _with_eligibility(patients, snapshot, evaluation_date).filter("assessed")
    return snapshot.with_facility(assessed).select(
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        "sexo",
        "age",
        "revised_start",
        "vl_date",
        "vl_value",
        "in_group",
        "eligibility",
    )


def _with_eligibility(
    patients: DataFrame, snapshot: Snapshot, as_of: date
) -> DataFrame:
    """Add ``eligibility`` and its criteria columns. ``patients`` must include ``first_pickup``."""
    valid_loads = get_numeric_viral_loads(snapshot).filter(
        F.col("resultado") < IMPLAUSIBLE_VIRAL_LOAD
    )
    criteria = {
        "age": calendar_years("datanasc", as_of),
        "revised_start": revised_start(),
        "in_group": is_true("in_group"),
    }
    is_assessed = (
        F.isnotnull("vl_value")
        & (F.col("age") >= MIN_AGE)
        & (calendar_months("revised_start", as_of) >= MIN_MONTHS_ON_TREATMENT)
    )
    is_eligible = (F.col("vl_value") < HIGH_VIRAL_LOAD) & ~F.col("in_group")
    label = F.when(is_eligible, ELIGIBLE).otherwise(NOT_ELIGIBLE)
    return (
        patients.join(get_current_viral_loads(valid_loads, as_of), PATIENT_KEY, "left")
        .join(_get_group_membership_flags(snapshot, as_of), PATIENT_KEY, "left")
        .withColumns(criteria)
        .withColumn("assessed", is_assessed)
        .withColumn("eligibility", F.when(F.col("assessed"), label))
    )


def _get_group_membership_flags(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Flag whether each patient key with a membership joined and had not left before ``as_of``."""
    is_member = F.isnotnull("datainscricao") & ~is_true(F.col("datasaida") < as_of)
    memberships = snapshot.rows(MEMBERSHIPS).groupBy(*PATIENT_KEY)
    return memberships.agg(F.bool_or(is_member).alias("in_group"))
