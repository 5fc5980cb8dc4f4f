"""Forecast next quarter's drug demand, in days of supply per province and regimen.

A trend per series would ignore two known factors: when each patient is due, and who is still on the
regimen being phased out. The forecast is therefore built from patient-level data. Two tables are
estimated from recent months using a rolling forecast origin:

- the days of supply per patient in each forecast month, by supply length and due week;
- the transition shares from a patient's previous regimen to each regimen, by forecast horizon.

Patients without a recent pickup, including new patients, add a separate demand term per province.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.functions.columns import alias_columns
from caretrail.functions.dates import calendar_months, days_between
from caretrail.functions.labels import pickup_type
from caretrail.operators.joins import append, lookup
from caretrail.periods import PREVIOUS_REPORT_DATE, first_of_next_month
from caretrail.plans.attendance.coverage import is_plausible_supply
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY, PICKUP_ORDER

log = logging.getLogger(__name__)

FIRST_MONTH = first_of_next_month(PREVIOUS_REPORT_DATE)
FORECAST_MONTHS = 3
TRAINING_MONTHS = 6
# A series or patient with no pickup in this many months is considered inactive.
RECENT_MONTHS = 12
# Weight of a training month relative to the next, since regimen switching rates vary over time.
MONTHLY_DISCOUNT = 0.5
# Due weeks, counted from the first forecast month, are clamped to this range.
DUE_WEEK_RANGE = (-9, 13)

_SERIES_KEY = ["provincia", "codregime"]
_PROFILE_KEY = ["supply", "due_week", "ahead"]


def drug_demand_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Forecast a quarter's days of supply per province, regimen and month, and evaluate the result.

    Data from ``first_month`` onward is excluded from training and used only for ``actual_days``.
    Writes ``demand_history``, ``demand_forecast`` and ``demand_forecast_error``, which holds the
    total absolute error over total demand (WAPE) for the forecast and a naive last-month baseline.
    """
    sink = Output(spark, output)
    first_month = first_month.replace(day=1)
    month = F.col("month")
    month_start = F.add_months(F.lit(first_month), "month")
    patient_months_df = materialize(
        _patient_months(Snapshot(spark, source), first_month)
    )
    demand_df = patient_months_df.groupBy(*_SERIES_KEY, "month").agg(
        F.sum("days").alias("actual_days")
    )
    history_df = demand_df.filter(month < 0).withColumn("month_start", month_start)
    sink.write(
        "demand_history", history_df.select(*_SERIES_KEY, "month_start", "actual_days")
    )

    series_df = (
        history_df.filter(month >= -RECENT_MONTHS)
        .groupBy(*_SERIES_KEY)
        .agg(F.sum(F.when(month == -1, F.col("actual_days"))).alias("last_month_days"))
        .withColumn("month", _months_ahead())
    )
    for totals_df in (
        demand_df,
        _forecast(patient_months_df.filter(month < 0), first_month),
    ):
        series_df = lookup(
            series_df, totals_df, [*_SERIES_KEY, "month"], nulls_match=True
        )
    demand_cols = ["actual_days", "forecast_days", "last_month_days"]
    series_df = series_df.select(
        *_SERIES_KEY, month_start.alias("month_start"), *demand_cols
    ).fillna(0, demand_cols)
    forecast_df = sink.write("demand_forecast", series_df)
    _report_error(forecast_df, sink)
    return forecast_df.drop("last_month_days")


def _patient_months(snapshot: Snapshot, first_month: date) -> DataFrame:
    """Aggregate total ``days`` and the ``last`` pickup per patient, regimen and ``month`` offset."""
    monthly_df = (
        snapshot.pickups.filter(is_plausible_supply())
        .select(*PATIENT_KEY, *PICKUP_ORDER, "dias", "codregime")
        .distinct()
        .groupBy(
            *PATIENT_KEY,
            "codregime",
            calendar_months(first_month, "datatarv").alias("month"),
        )
        .agg(
            F.sum("dias").alias("days"),
            F.max(F.struct(*PICKUP_ORDER, "dias", "codregime")).alias("last"),
        )
    )
    provinces_df = snapshot.with_facility(snapshot.patients).select(
        *PATIENT_KEY, "provincia"
    )
    return monthly_df.join(provinces_df, PATIENT_KEY)


def _months_ahead() -> Column:
    return F.explode(F.lit(list(range(FORECAST_MONTHS))))


def _expected_patients(history_df: DataFrame, first_month: date) -> DataFrame:
    """Return each recent patient's state as of ``ahead`` months before the start of each ``month``."""
    origins = F.lit(list(range(1 - TRAINING_MONTHS - FORECAST_MONTHS, 1)))
    pickup_date = F.col("last.datatarv")
    scheduled_date = F.col("last.dataproxima")
    due_date = F.when(scheduled_date > pickup_date, scheduled_date).otherwise(
        F.date_add(pickup_date, "last.dias")
    )
    due_week = F.floor(
        days_between(F.add_months(F.lit(first_month), "origin"), due_date) / 7
    )
    state_cols = alias_columns(
        month=F.col("origin") + F.col("ahead"),
        earlier_regimen="last.codregime",
        supply=pickup_type("last.dias"),
        due_week=F.least(
            F.greatest(due_week, F.lit(DUE_WEEK_RANGE[0])), F.lit(DUE_WEEK_RANGE[1])
        ),
    )
    return (
        history_df.withColumn("origin", F.explode(origins))
        .filter((F.col("origin") - F.col("month")).between(1, RECENT_MONTHS))
        .groupBy(*PATIENT_KEY, "provincia", "origin")
        .agg(F.max("last").alias("last"))
        .withColumn("ahead", _months_ahead())
        .select(*PATIENT_KEY, "provincia", "origin", "ahead", *state_cols)
    )


def _forecast(history_df: DataFrame, first_month: date) -> DataFrame:
    """Compute ``forecast_days`` per series and month from the history before ``first_month``."""
    expected_df = _expected_patients(history_df, first_month)
    in_training = F.col("month").between(-TRAINING_MONTHS, -1)
    outcomes_df = (
        history_df.filter(in_training)
        .withColumn("ahead", _months_ahead())
        .join(expected_df.drop("provincia"), [*PATIENT_KEY, "month", "ahead"], "left")
    )
    group_cols = ["provincia", "earlier_regimen", *_PROFILE_KEY, "month"]
    weight = F.pow(F.lit(MONTHLY_DISCOUNT), -F.col("month"))
    weighted_days = F.sum(weight * F.col("days")).alias("days")
    patient_counts_df, dispensed_df = run_concurrently(
        history_df.sparkSession,
        lambda: materialize(expected_df.groupBy(*group_cols, "origin").count()),
        lambda: materialize(
            outcomes_df.groupBy(*group_cols, "codregime").agg(weighted_days)
        ),
    )
    known_dispensed_df = dispensed_df.filter(F.isnotnull("supply"))

    exposure_df = patient_counts_df.filter(in_training).withColumn(
        "patients", weight * F.col("count")
    )
    supply_rates = append([known_dispensed_df, exposure_df]).groupBy(*_PROFILE_KEY)
    supply_rates = supply_rates.agg(
        (F.zeroifnull(F.sum("days")) / F.sum("patients")).alias("each")
    )
    transition_key = ["earlier_regimen", "ahead"]
    share = F.sum("days") / F.sum(F.sum("days")).over(
        Window.partitionBy(*transition_key)
    )
    transitions_df = known_dispensed_df.groupBy(*transition_key, "codregime").agg(
        share.alias("share")
    )

    due_df = patient_counts_df.filter(F.col("origin") == 0).join(
        supply_rates, _PROFILE_KEY
    )
    no_transition = F.isnull("share")
    known_demand_df = lookup(
        due_df, transitions_df, transition_key, nulls_match=True
    ).withColumns(
        {
            "codregime": F.when(no_transition, F.col("earlier_regimen")).otherwise(
                F.col("codregime")
            ),
            "days": F.col("count") * F.col("each") * F.coalesce("share", F.lit(1)),
        }
    )
    total_weight = sum(MONTHLY_DISCOUNT**lag for lag in range(1, TRAINING_MONTHS + 1))
    other_demand_df = dispensed_df.filter(F.isnull("supply")).withColumn(
        "days", F.col("days") / total_weight
    )
    grouped = append([known_demand_df, other_demand_df]).groupBy(
        *_SERIES_KEY, F.col("ahead").alias("month")
    )
    return grouped.agg(F.sum("days").alias("forecast_days"))


def _report_error(forecast_df: DataFrame, sink: Output) -> None:
    def wape(prediction_col: str) -> Column:
        return F.try_divide(
            F.sum(F.abs(F.col(prediction_col) - F.col("actual_days"))),
            F.sum("actual_days"),
        )

    error_cols = alias_columns(
        forecast_error=wape("forecast_days"), last_month_error=wape("last_month_days")
    )
    errors_df = sink.write("demand_forecast_error", forecast_df.agg(*error_cols))
    log.info("drug demand: %s", errors_df.first().asDict())
