"""Point-in-time treatment status and its sensitivity to the status rule and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import is_true, alias_columns
from caretrail.operators.visits import visit_log, visits_as_of
from caretrail.periods import PREVIOUS_REPORT_DATE, REPORT_DATE, first_of_next_month
from caretrail.plans.status import rules
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, PATIENT_KEY

VISIT_DATE_COLUMNS = ["last_pickup", "next_pickup", "last_consult", "next_consult"]
STATUS_COLUMNS = [
    "accessfilepath",
    "nid",
    *FACILITY_COLUMNS,
    "revised_start",
    *VISIT_DATE_COLUMNS,
    "status",
    "outcome",
]


def active_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_date: date = REPORT_DATE,
) -> DataFrame:
    """Write each patient's treatment status and outcome under the 28-day rule.

    This is the programme's primary indicator. There is one row per patient, with the visits and
    appointments used to derive the status.
    """
    statuses = current_status(Snapshot(spark, source), evaluation_date)
    return Output(spark, output).write("active_status", statuses)


def status_restatement(
    spark: SparkSession,
    source: str,
    *,
    early_source: str | None = None,
    evaluation_date: date = PREVIOUS_REPORT_DATE,
) -> DataFrame:
    """Report per province how late-arriving data changed a past active count.

    ``early_source`` is the snapshot used for the original count. If it is not provided, ``source``
    is filtered to the records entered by the end of the evaluation month.
    """
    full_snapshot = Snapshot(spark, source)
    if early_source is None:
        early_snapshot = full_snapshot.entered_before(
            first_of_next_month(evaluation_date)
        )
    else:
        early_snapshot = Snapshot(spark, early_source)
    early_statuses, full_statuses = (
        current_status(snapshot, evaluation_date).select(
            *PATIENT_KEY, F.struct("provincia", "status").alias(name)
        )
        for name, snapshot in (("early", early_snapshot), ("full", full_snapshot))
    )
    is_active_early = is_true(rules.is_active("early.status"))
    is_active_full = is_true(rules.is_active("full.status"))
    return (
        early_statuses.join(full_statuses, PATIENT_KEY, "full")
        .groupBy(F.coalesce("full", "early")["provincia"].alias("provincia"))
        .agg(
            F.count_if(is_active_early).alias("active_early"),
            F.count_if(is_active_full).alias("active_full"),
            F.count_if(is_active_full & ~is_active_early).alias("gained"),
            F.count_if(is_active_early & ~is_active_full).alias("withdrawn"),
        )
    )


def status_rule_comparison(
    spark: SparkSession, source: str, *, evaluation_date: date = REPORT_DATE
) -> DataFrame:
    """Count treated patients by province and outcome under every definition of "active".

    This shows how much of a break in a time series is due to a rule change.
    """
    rule_results = {name: rule() for name, rule in rules.RULES.items()}
    rule_structs = [
        F.struct(
            *alias_columns(
                rule=F.lit(name), status=result.status, outcome=result.outcome
            )
        )
        for name, result in rule_results.items()
    ]
    return (
        get_patient_last_visits(Snapshot(spark, source), [evaluation_date])
        .filter(F.isnotnull("last_pickup"))
        .withColumns(dict(zip(rule_results, rule_structs)))
        .select("provincia", F.inline(F.array(*rule_results)))
        .groupBy("rule", "provincia", "status", "outcome")
        .agg(F.count("*").alias("n_patients"))
    )


def get_patient_last_visits(snapshot: Snapshot, dates: Sequence[date]) -> DataFrame:
    """Return one row per patient and ``eval_date``, with their facility and latest visits."""
    visit_events = visit_log(snapshot.pickups, snapshot.consults)
    return visits_as_of(
        snapshot.with_facility(snapshot.patients), visit_events, sorted(set(dates))
    )


def compute_statuses(
    snapshot: Snapshot,
    dates: Sequence[date],
    rule: rules.StatusRule = rules.twenty_eight_day_rule,
) -> DataFrame:
    """Apply ``rule`` to add a status and outcome to each row of :func:`get_patient_last_visits`."""
    return rules.with_status(get_patient_last_visits(snapshot, dates), rule)


def current_status(snapshot: Snapshot, evaluation_date: date) -> DataFrame:
    """Return one row per patient, with their status and outcome under the 28-day rule."""
    statuses = compute_statuses(snapshot, [evaluation_date])
    return statuses.withColumn("revised_start", rules.revised_start()).select(
        *STATUS_COLUMNS
    )
