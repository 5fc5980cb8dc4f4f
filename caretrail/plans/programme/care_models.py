"""Retention of patients in the newer care models compared with matched controls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import is_true
from caretrail.functions.dates import calendar_years
from caretrail.functions.labels import pickup_type
from caretrail.periods import REPORT_DATE, add_months
from caretrail.plans.status.current import compute_statuses
from caretrail.plans.status.rules import is_active, revised_start
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import MEMBERSHIPS, PATIENT_KEY, PICKUP_ORDER

BASELINE_DATE = add_months(REPORT_DATE, -12)

_STRATUM_COLUMNS = ["provincia", "sexo", "start_year", "age_decade"]


def care_model_evaluation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    baseline_date: date = BASELINE_DATE,
    outcome_date: date = REPORT_DATE,
) -> DataFrame:
    """Compare retention in support groups, same-day starts and multi-month dispensing to controls.

    Cases are patients who are active and in a care model at baseline. Each is matched to all
    controls with the same province, sex, start year and ten-year age band. Matching adjusts only
    for those variables; selection bias remains because sites enrol their more stable patients.
    All cases and controls are written to ``care_model_patients``.
    """
    sink = Output(spark, output)
    is_case = F.col("is_case")
    retained = F.col("retained")
    patients = build_case_control_cohort(
        Snapshot(spark, source), baseline_date, outcome_date
    )
    strata = (
        sink.write("care_model_patients", patients)
        .groupBy("care_model", *_STRATUM_COLUMNS)
        .agg(
            F.count_if(is_case).alias("cases"),
            F.count_if(is_case & retained).alias("retained_cases"),
            F.avg(F.when(~is_case, retained.cast("int"))).alias("control_share"),
        )
        .filter(F.col("cases") > 0)
    )
    n_matched, n_retained = (
        F.sum(F.when(F.isnotnull("control_share"), F.col(count_col)).otherwise(0))
        for count_col in ("cases", "retained_cases")
    )
    n_expected = F.sum(F.col("cases") * F.col("control_share"))
    comparison = strata.groupBy("care_model", "provincia").agg(
        F.sum("cases").alias("n_cases"),
        n_matched.alias("n_matched"),
        F.try_divide(n_retained, n_matched).alias("case_retention"),
        F.try_divide(n_expected, n_matched).alias("control_retention"),
    )
    return sink.write("care_model_evaluation", comparison)


def build_case_control_cohort(
    snapshot: Snapshot, baseline_date: date, outcome_date: date
) -> DataFrame:
    """Return one row per ``care_model`` and case or control patient active at baseline."""
    start_date = F.col("datainiciotarv")
    diagnosis_date = F.col("datadiagnostico")
    supply = F.col("supply")
    case_flags = {
        "support_group": F.isnotnull("in_group"),
        "same_day_start": F.when(
            start_date >= diagnosis_date, start_date == diagnosis_date
        ),
        "long_supply": F.when(supply != "Other", supply != "1M"),
    }
    members = (
        snapshot.rows(MEMBERSHIPS)
        .filter(F.col("datainscricao") <= baseline_date)
        .filter(~is_true(F.col("datasaida") <= baseline_date))
        .select(*PATIENT_KEY)
        .distinct()
        .withColumn("in_group", F.lit(True))
    )
    baseline_supplies = (
        snapshot.pickups.filter(F.col("datatarv") <= baseline_date)
        .groupBy(*PATIENT_KEY)
        .agg(pickup_type(F.max_by("dias", F.struct(*PICKUP_ORDER))).alias("supply"))
    )
    is_active_at_outcome = is_active() & (F.col("eval_date") == outcome_date)
    return (
        compute_statuses(snapshot, [baseline_date, outcome_date])
        .withColumn(
            "retained",
            F.bool_or(is_active_at_outcome).over(Window.partitionBy(*PATIENT_KEY)),
        )
        .filter(is_active() & (F.col("eval_date") == baseline_date))
        .join(members, PATIENT_KEY, "left")
        .join(baseline_supplies, PATIENT_KEY, "left")
        .withColumn("start_year", F.year(revised_start()))
        .withColumn(
            "age_decade", F.floor(calendar_years("datanasc", baseline_date) / 10)
        )
        .withColumns(case_flags)
        .unpivot(
            [*PATIENT_KEY, *_STRATUM_COLUMNS, "retained"],
            list(case_flags),
            "care_model",
            "is_case",
        )
        .filter(F.isnotnull("is_case"))
    )
