"""Quarterly regimen cohort and its patients' pickup history before the quarter."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns
from caretrail.operators.ranking import latest_rows, pivot_latest_rows
from caretrail.periods import PREVIOUS_REPORT_DATE, add_months, first_of_next_month
from caretrail.plans.summary.patients import get_last_pickups, with_age
from caretrail.sinks.output import publish_view
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, PATIENT_KEY, PICKUP_ORDER

# Lookback window for prior pickups, in months before the quarter start.
LOOK_BACK_MONTHS = 5


def regimen_prior_pickups(
    spark: SparkSession, source: str, *, quarter_end: date = PREVIOUS_REPORT_DATE
) -> DataFrame:
    """Publish the ``regimen_cohort`` view and return each patient's two latest prior pickups.

    Prior pickups are those in the five months before the quarter. A patient with none gets a
    single row with a null pickup date and regimen code.
    """
    snapshot = Snapshot(spark, source)
    cohort = publish_view("regimen_cohort", regimen_cohort(snapshot, quarter_end))
    prior_pickups = latest_rows(
        _get_prior_pickups(snapshot, quarter_end), PATIENT_KEY, PICKUP_ORDER, 2
    )
    pickup_no = F.coalesce("recency", F.lit(1)).alias("pickup_no")
    return cohort.join(prior_pickups, PATIENT_KEY, "left").select(
        "accessfilepath",
        "nid",
        pickup_no,
        *FACILITY_COLUMNS,
        "sexo",
        "age_group",
        "last_regimen",
        "datatarv",
        "codregime",
    )


def regimen_switch(
    spark: SparkSession, source: str, *, quarter_end: date = PREVIOUS_REPORT_DATE
) -> DataFrame:
    """Publish a view flagging regimen changes across each patient's three latest prior pickups.

    Patients with fewer than two prior pickups are excluded. A null regimen never counts as a change.
    """
    return publish_view(
        "regimen_switch",
        build_regimen_comparisons(Snapshot(spark, source), quarter_end),
    )


def build_regimen_comparisons(snapshot: Snapshot, quarter_end: date) -> DataFrame:
    """Return one regimen comparison row per cohort patient with at least two prior pickups."""
    pickups = _get_prior_pickups(snapshot, quarter_end)
    pivoted_pickups = pivot_latest_rows(
        pickups, PATIENT_KEY, PICKUP_ORDER, ["last", "second", "third"]
    )
    last, second, third = map(
        F.col, ["last.codregime", "second.codregime", "third.codregime"]
    )
    regimen_changed = (last != second) | (second != third)
    comparison_columns = alias_columns(
        date_1="last.datatarv",
        regimen_1=last,
        date_2="second.datatarv",
        regimen_2=second,
        date_3="third.datatarv",
        regimen_3=third,
        comparison=F.when(regimen_changed, "changed_regime").otherwise("same_regime"),
    )
    return (
        snapshot.shared(regimen_cohort, quarter_end)
        .join(pivoted_pickups.filter(F.isnotnull("second")), PATIENT_KEY)
        .select(
            "accessfilepath",
            "nid",
            *FACILITY_COLUMNS,
            "sexo",
            "last_regimen",
            *comparison_columns,
        )
    )


def regimen_cohort(snapshot: Snapshot, quarter_end: date) -> DataFrame:
    """Return patients whose last pickup, as of the quarter's final month end, is in the quarter."""
    as_of = first_of_next_month(quarter_end)
    recent_pickups = snapshot.pickups.filter(
        F.col("datatarv") >= _quarter_start(quarter_end)
    )
    last_pickups = get_last_pickups(recent_pickups, as_of).filter(
        F.col("last_pickup") <= quarter_end
    )
    cohort = with_age(snapshot.patients, as_of).join(last_pickups, PATIENT_KEY)
    return snapshot.with_facility(cohort).select(
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        "sexo",
        "age_group",
        "last_pickup",
        "last_regimen",
    )


def _get_prior_pickups(snapshot: Snapshot, quarter_end: date) -> DataFrame:
    pickup_date = F.col("datatarv")
    quarter_start = _quarter_start(quarter_end)
    in_lookback = (pickup_date >= add_months(quarter_start, -LOOK_BACK_MONTHS)) & (
        pickup_date < quarter_start
    )
    pickups = snapshot.pickups.filter(in_lookback)
    return pickups.select(*PATIENT_KEY, *PICKUP_ORDER, "codregime").distinct()


def _quarter_start(quarter_end: date) -> date:
    """Return the regimen report's start date: the 20th, one day before a reporting month ends."""
    return add_months(quarter_end, -3) - timedelta(days=1)
