"""Retention rules, applied to patients and their latest visits as of ``outcome_date``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.codes import ExitCode, Outcome, Status
from caretrail.functions.columns import recode
from caretrail.functions.dates import days_between

# The only exit codes that retention reports distinguish from loss to follow-up.
_EXIT_OUTCOMES = {
    ExitCode.TRANSFERRED: Outcome.TRANSFERRED,
    ExitCode.DIED: Outcome.DEAD,
}


def with_retention(
    visits: DataFrame, in_care_condition: Column, creation_date: date = date.max
) -> DataFrame:
    """Add ``status`` and ``outcome`` columns using the cohort's ``in_care_condition``.

    An exit does not affect the status if it is after the outcome date or followed by a visit.
    Outcome dates after ``creation_date`` are not evaluated.
    """
    exit_date, outcome_date, status = map(
        F.col, ["datasaidatarv", "outcome_date", "status"]
    )
    not_exited = (
        exit_date.isNull()
        | (exit_date > outcome_date)
        | (exit_date < _last_visit_date())
    )
    return visits.withColumn(
        "status",
        F.when(outcome_date > creation_date, Status.NOT_EVALUATED)
        .when(not_exited & in_care_condition, Status.RETAINED)
        .otherwise(Status.NOT_RETAINED),
    ).withColumn(
        "outcome",
        F.when(status != Status.NOT_RETAINED, status).otherwise(
            F.coalesce(recorded_exit_outcome(), F.lit(Outcome.LOST))
        ),
    )


def recorded_exit_outcome() -> Column:
    """Return the outcome for a transfer or death before the outcome date, otherwise null."""
    has_exited = F.col("datasaidatarv") < F.col("outcome_date")
    return F.when(has_exited, recode("codestado", _EXIT_OUTCOMES))


def has_visit_after_start() -> Column:
    """Check for any visit after the treatment start date (one-month rule)."""
    return _last_visit_date() > F.col("datainiciotarv")


def has_visit_in_last_two_months() -> Column:
    """Check for a visit at most 61 days before the outcome date (three-month rule)."""
    return days_between(_last_visit_date(), "outcome_date") <= 61


def has_recent_visit_or_due_pickup() -> Column:
    """Check for a visit in the last 90 days or a pickup due in the last 60 (long-term rule)."""
    return (
        _is_within_days_before_outcome("last_pickup", 90)
        | _is_within_days_before_outcome("last_consult", 90)
        | _is_within_days_before_outcome("next_pickup", 60)
    )


def has_recent_visit_or_appointment() -> Column:
    """Check for a recent visit, or a recent or future appointment (bulletin rule)."""
    has_recent_activity = F.greatest(_last_visit_date(), "next_consult") > F.add_months(
        "outcome_date", -3
    )
    return has_recent_activity | (
        F.col("next_pickup") > F.add_months("outcome_date", -2)
    )


def _last_visit_date() -> Column:
    return F.greatest("last_pickup", "last_consult")


def _is_within_days_before_outcome(date_col: str, days: int) -> Column:
    return days_between(date_col, "outcome_date").between(0, days - 1)
