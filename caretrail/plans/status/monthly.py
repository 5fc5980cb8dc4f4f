"""Monthly snapshots of every patient's treatment status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import is_true
from caretrail.periods import FIRST_COHORT_DAY, monthly_dates
from caretrail.plans.status.current import VISIT_DATE_COLUMNS, compute_statuses
from caretrail.plans.status.rules import (
    RULES,
    StatusRule,
    recent_visit_rule,
    thirty_day_rule,
)
from caretrail.sinks.output import Output
from caretrail.sinks.runs import get_completed_steps, resumable_run
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import (
    CONSULTS,
    FACILITIES,
    FACILITY_COLUMNS,
    PATIENTS,
    PICKUPS,
)

MONTHLY_DATES = monthly_dates(date(2018, 6, 21), 13)
RECENT_VISIT_DATES = monthly_dates(date(2018, 10, 21), 9)
DRAFT_DATES = (
    *monthly_dates(date(2018, 10, 21), 2),
    *monthly_dates(date(2019, 5, 21), 2),
)

# Batch size for each pass over the visits. Also bounds the work lost if a run is interrupted.
MONTHS_PER_PASS = 24

# Patients enrolled through this service, at this age or above, are assumed to be pregnant.
ANTENATAL_SERVICE = "PTV"
MIN_ANTENATAL_AGE = 14

_MONTHLY_TABLE = "active_status_monthly"
_SOURCE_TABLES = (PATIENTS, FACILITIES, PICKUPS, CONSULTS)


def active_status_monthly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_dates: Sequence[date] = MONTHLY_DATES,
    months_per_pass: int = MONTHS_PER_PASS,
) -> DataFrame:
    """Write a snapshot of every patient's status under the 30-day rule for each evaluation date.

    Rerunning a month overwrites only that month's partition. An interrupted run resumes with the
    unfinished months.
    """
    snapshot = Snapshot(spark, source)
    sink = Output(spark, output)
    table_name = _MONTHLY_TABLE
    dates = sorted(set(evaluation_dates))
    source_fingerprint = snapshot.fingerprint(_SOURCE_TABLES)
    stored = None
    with resumable_run(
        sink, table_name, {"inputs": source_fingerprint, "dates": dates}
    ) as run:
        pending_dates = [
            eval_date for eval_date in dates if not run.is_finished(str(eval_date))
        ]
        for offset in range(0, len(pending_dates), months_per_pass):
            batch_dates = pending_dates[offset : offset + months_per_pass]
            stored = sink.write_partitions(
                table_name, monthly_statuses(snapshot, batch_dates), "eval_date"
            )
            for eval_date in batch_dates:
                run.finish(str(eval_date))
    if stored is None:
        stored = sink.read(table_name, monthly_statuses(snapshot, dates).schema)
    return _filter_by_eval_dates(stored, dates)


def active_status_monthly_draft(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_dates: Sequence[date] = DRAFT_DATES,
) -> DataFrame:
    """Write monthly snapshots under the draft 30-day rule, which codes exits only after a pickup."""
    snapshot = Snapshot(spark, source)
    sink = Output(spark, output)
    statuses = monthly_statuses(snapshot, evaluation_dates, RULES["thirty_day_draft"])
    stored = sink.write_partitions("active_status_monthly_draft", statuses, "eval_date")
    return _filter_by_eval_dates(stored, evaluation_dates)


def active_status_recent_visit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_dates: Sequence[date] = RECENT_VISIT_DATES,
) -> DataFrame:
    """Write monthly snapshots under the original rule: a visit within 30 days or remaining supply.

    Rows with an exit after the evaluation date are also written to ``exits_after_evaluation``.
    """
    sink = Output(spark, output)
    statuses = compute_recent_visit_statuses(Snapshot(spark, source), evaluation_dates)
    stored = sink.write_partitions("active_status_recent_visit", statuses, "eval_date")
    sink.write("exits_after_evaluation", stored.filter("exit_after"))
    return _filter_by_eval_dates(stored, evaluation_dates)


def load_or_build_monthly_statuses(
    snapshot: Snapshot, sink: Output, dates: Sequence[date]
) -> DataFrame:
    """Load the stored snapshots for ``dates``, first building any that are missing or stale."""
    source_fingerprint = snapshot.fingerprint(_SOURCE_TABLES)
    completed_dates = get_completed_steps(
        sink,
        _MONTHLY_TABLE,
        source_fingerprint,
        [str(eval_date) for eval_date in dates],
    )
    if missing_dates := [
        eval_date for eval_date in dates if str(eval_date) not in completed_dates
    ]:
        active_status_monthly(
            sink.spark, snapshot.folder, sink.folder, evaluation_dates=missing_dates
        )
    schema = monthly_statuses(snapshot, dates[:1]).schema
    return _filter_by_eval_dates(sink.read(_MONTHLY_TABLE, schema), dates)


def monthly_statuses(
    snapshot: Snapshot, dates: Sequence[date], rule: StatusRule = thirty_day_rule
) -> DataFrame:
    """Return one row per date and patient, including patients not yet enrolled on that date."""
    return compute_statuses(snapshot, dates, rule).select(
        "eval_date",
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        "datainiciotarv",
        *VISIT_DATE_COLUMNS,
        "status",
        "outcome",
    )


def compute_recent_visit_statuses(
    snapshot: Snapshot, dates: Sequence[date]
) -> DataFrame:
    """Return one row per date and cohort patient with a pickup on or before that date."""
    treated_patients = compute_statuses(snapshot, dates, recent_visit_rule).filter(
        F.isnotnull("last_pickup") & (F.col("datainiciotarv") >= FIRST_COHORT_DAY)
    )
    is_antenatal = F.col("codproveniencia") == ANTENATAL_SERVICE
    flags = {
        "pregnant": F.when(is_antenatal & (F.col("idade") >= MIN_ANTENATAL_AGE), 1),
        "exit_after": is_true(F.col("datasaidatarv") > F.col("eval_date")),
    }
    return treated_patients.withColumns(flags).select(
        "eval_date",
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        "last_pickup",
        "next_pickup",
        "last_consult",
        "pregnant",
        "status",
        "outcome",
        "exit_after",
    )


def _filter_by_eval_dates(stored: DataFrame, dates: Sequence[date]) -> DataFrame:
    return stored.filter(F.col("eval_date").isin(*dates))
