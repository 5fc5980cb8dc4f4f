"""Visit history used to derive each patient's treatment status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import case_when
from caretrail.functions.dates import calendar_years, days_between
from caretrail.functions.labels import treatment_time_category
from caretrail.operators.ranking import latest_rows
from caretrail.periods import REPORT_DATE
from caretrail.plans.status.monthly import MONTHLY_DATES
from caretrail.plans.status.rules import revised_start, thirty_day_rule, with_status
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import (
    CONSULT_ORDER,
    CONSULTS,
    FACILITY_COLUMNS,
    PATIENT_KEY,
    PICKUP_ORDER,
)

_VISIT_FIELDS = {
    "last_pickup": "pickup.datatarv",
    "next_pickup": "pickup.dataproxima",
    "last_supply": "pickup.dias",
    "prior_pickup": "pickup_before.datatarv",
    "prior_next_pickup": "pickup_before.dataproxima",
    "prior_supply": "pickup_before.dias",
    "last_consult": "consult.dataseguimento",
    "next_consult": "consult.dataproximaconsulta",
    "prior_consult": "consult_before.dataseguimento",
    "prior_next_consult": "consult_before.dataproximaconsulta",
}
_HISTORY_COLUMNS = [*_VISIT_FIELDS, "days_complete", "days_scheduled", "art_category"]
_BACKGROUND_COLUMNS = [
    "sexo",
    "datanasc",
    "idade",
    "datadiagnostico",
    "dataabertura",
    "datainiciotarv",
    "datasaidatarv",
    "codestado",
]


def status_visit_history(
    spark: SparkSession, source: str, *, evaluation_date: date = REPORT_DATE
) -> DataFrame:
    """Return each patient's last two pickups and consultations, which support their status.

    ``days_complete`` and ``days_scheduled`` count the days from the evaluation date to the later of
    the last visits and of the next appointments, respectively. Each is null if its consultation
    date is null.
    """
    snapshot = Snapshot(spark, source)
    first_pickups = (
        snapshot.pickups.filter(F.col("datatarv") <= evaluation_date)
        .groupBy(*PATIENT_KEY)
        .agg(F.min("datatarv").alias("first_pickup"))
    )
    patients = snapshot.patients.join(first_pickups, PATIENT_KEY, "left")
    histories = _with_history(
        patients, snapshot, [evaluation_date], start=revised_start()
    )
    return histories.select("accessfilepath", "nid", *_HISTORY_COLUMNS)


def monthly_snapshot_detail(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_dates: Sequence[date] = MONTHLY_DATES,
) -> DataFrame:
    """Write monthly snapshots with status, patient background and the last two visits of each type.

    Time on treatment is measured from the recorded start date. All dates are computed in one pass
    over the visits, and rerunning a month overwrites only that month's partition.
    """
    snapshot = Snapshot(spark, source)
    dates = sorted(set(evaluation_dates))
    patients = snapshot.with_facility(snapshot.patients)
    histories = _with_history(patients, snapshot, dates, start=F.col("datainiciotarv"))
    details = with_status(histories, thirty_day_rule).select(
        "eval_date",
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        *_BACKGROUND_COLUMNS,
        *_HISTORY_COLUMNS,
        "status",
        "outcome",
    )
    stored = Output(spark, output).write_partitions(
        "monthly_snapshot_detail", details, "eval_date"
    )
    return stored.filter(F.col("eval_date").isin(dates))


def _with_history(
    patients: DataFrame, snapshot: Snapshot, dates: Sequence[date], start: Column
) -> DataFrame:
    """Return one row per patient and ``eval_date``, with the visit history columns added."""
    pickups = snapshot.pickups.select(*PATIENT_KEY, *PICKUP_ORDER, "dias").distinct()
    consults = snapshot.events(CONSULTS, repeats=False).select(
        *PATIENT_KEY, *CONSULT_ORDER
    )

    def get_last_two_visits(visit_type: str, date_col: str) -> dict[str, Column]:
        visits_to_date = F.filter(
            f"{visit_type}s", lambda visit: visit[date_col] <= F.col("eval_date")
        )
        return {
            visit_type: F.get(visits_to_date, 0),
            f"{visit_type}_before": F.get(visits_to_date, 1),
        }

    art_category = treatment_time_category(calendar_years(start, "eval_date"))
    return (
        patients.join(
            _get_last_two_visits_per_period(pickups, PICKUP_ORDER, dates, "pickups"),
            PATIENT_KEY,
            "left",
        )
        .join(
            _get_last_two_visits_per_period(consults, CONSULT_ORDER, dates, "consults"),
            PATIENT_KEY,
            "left",
        )
        .withColumn("eval_date", F.explode(F.lit(list(dates))))
        .withColumns(
            get_last_two_visits("pickup", "datatarv")
            | get_last_two_visits("consult", "dataseguimento")
        )
        .withColumns({name: F.col(field) for name, field in _VISIT_FIELDS.items()})
        .withColumns(
            {
                "days_complete": days_between(
                    "eval_date", _later_visit_date("last_pickup", "last_consult")
                ),
                "days_scheduled": days_between(
                    "eval_date", _later_visit_date("next_pickup", "next_consult")
                ),
                "art_category": F.when(F.isnotnull("last_pickup"), art_category),
            }
        )
    )


def _get_last_two_visits_per_period(
    visits: DataFrame, order_by: Sequence[str], dates: Sequence[date], name: str
) -> DataFrame:
    """Collect each patient's last two visits per period into an array, newest first.

    Each of ``dates`` ends a period. The array contains the last two visits as of any of those
    dates, regardless of how many visits a patient has.
    """
    visit_date = F.col(order_by[0])
    period = case_when(
        (visit_date <= period_end, index) for index, period_end in enumerate(dates)
    )
    visits_with_period = visits.filter(visit_date <= dates[-1]).withColumn(
        "period", period
    )
    visit_struct = F.struct(*visits.drop(*PATIENT_KEY).columns)
    grouped_by_patient = latest_rows(
        visits_with_period, [*PATIENT_KEY, "period"], order_by, 2
    ).groupBy(*PATIENT_KEY)
    return grouped_by_patient.agg(
        F.sort_array(F.collect_list(visit_struct), asc=False).alias(name)
    )


def _later_visit_date(pickup_col: str, consult_col: str) -> Column:
    pickup_date = F.col(pickup_col)
    consult_date = F.col(consult_col)
    return F.when(pickup_date > consult_date, pickup_date).otherwise(consult_date)
