"""Versioned rules that define "currently on treatment".

Each rule evaluates a patient and their latest visits as of ``eval_date``. Older rules are retained
so that published figures remain reproducible.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.codes import ExitCode, Outcome, Status
from caretrail.functions.columns import is_true, recode, reused
from caretrail.functions.dates import DateLike, days_between

EXIT_OUTCOMES = {
    ExitCode.ABANDONED: Outcome.ABANDONED,
    ExitCode.SUSPENDED: Outcome.SUSPENDED,
    ExitCode.TRANSFERRED: Outcome.TRANSFERRED,
    ExitCode.DIED: Outcome.DEAD,
}
_FIRST_EXIT_OUTCOMES = {
    ExitCode.TRANSFERRED: Outcome.TRANSFERRED,
    ExitCode.DIED_RARE_SPELLING: Outcome.DEAD,
}


class StatusResult(NamedTuple):
    """The result of a status rule: a non-null active flag and the outcome to report."""

    is_active: Column
    outcome: Column

    @property
    def status(self) -> Column:
        """The report label for ``is_active``."""
        return F.when(self.is_active, Status.ACTIVE).otherwise(Status.NOT_ACTIVE)


StatusRule = Callable[[], StatusResult]


def with_status(visits: DataFrame, rule: StatusRule) -> DataFrame:
    """Add the ``status`` and ``outcome`` columns computed by ``rule``."""
    result = rule()
    return visits.withColumns({"status": result.status, "outcome": result.outcome})


def is_active(status_col: str = "status") -> Column:
    """Check whether a status or outcome column marks the patient as on treatment."""
    return F.col(status_col) == Status.ACTIVE


def revised_start() -> Column:
    """Return the earlier of the treatment start and first pickup dates, ignoring nulls."""
    return F.least("datainiciotarv", "first_pickup")


@reused
def recent_visit_rule() -> StatusResult:
    """Build the first rule: seen within 30 days or still supplied. Only OBITO counts as death."""
    eval_date = F.col("eval_date")
    in_care = (
        (F.col("next_pickup") >= eval_date)
        | (_days_since("last_consult") <= 30)
        | (
            (_days_since("last_pickup") <= 30)
            & _has_no_effective_exit(F.col("last_pickup"))
        )
    )
    active = is_true((F.col("datainiciotarv") < eval_date) & in_care)
    exit_outcome = F.when(
        F.col("datasaidatarv") < eval_date, recode("codestado", _FIRST_EXIT_OUTCOMES)
    )
    outcome = F.coalesce(
        F.when(active, Status.ACTIVE), exit_outcome, F.lit(Outcome.LOST)
    )
    return StatusResult(active, outcome)


@reused
def thirty_day_rule(*, draft: bool = False) -> StatusResult:
    """Build the second rule: pickup and consultation scheduled, and one at most 30 days overdue.

    The draft version only reports exit outcomes for patients with at least one pickup.
    """
    eval_date = F.col("eval_date")
    active = is_true(
        F.isnotnull("dataabertura")
        & F.isnotnull("next_pickup")
        & F.isnotnull("next_consult")
        & (F.col("datainiciotarv") < eval_date)
        & _has_open_appointment(30, visit_that_voids_exit=_earlier_last_visit_date())
    )
    has_visit = F.isnotnull("last_pickup")
    if not draft:
        has_visit |= F.col("last_consult") < eval_date
    outcome = (
        F.when(active, Status.ACTIVE)
        .when(_is_unexplained_loss(30), Outcome.LOST)
        .when(has_visit, _coded_exit_outcome())
    )
    return StatusResult(active, outcome)


@reused
def twenty_eight_day_rule(*, draft: bool = False) -> StatusResult:
    """Build the current rule: at least one pickup, and an appointment at most 28 days overdue.

    A consultation after the recorded exit sets the outcome to LTFU, even for an active patient.
    The draft omits the check that marks patients with no pickup and no next consultation as lost.
    """
    eval_date = F.col("eval_date")
    exit_date = F.col("datasaidatarv")
    last_pickup = F.col("last_pickup")
    last_consult = F.col("last_consult")
    active = is_true(
        F.isnotnull("dataabertura")
        & last_pickup.isNotNull()
        & (revised_start() < eval_date)
        & _has_open_appointment(
            28, visit_that_voids_exit=F.greatest(last_pickup, last_consult)
        )
    )
    is_lost = _is_unexplained_loss(28) | (exit_date < last_pickup)
    if not draft:
        is_lost |= last_pickup.isNull() & F.isnull("next_consult")
    outcome = (
        F.when(exit_date < last_consult, Outcome.LOST)
        .when(active, Status.ACTIVE)
        .when(is_lost, Outcome.LOST)
        .when(
            (_earlier_last_visit_date() < eval_date) | (last_pickup == last_consult),
            _coded_exit_outcome(),
        )
    )
    return StatusResult(active, outcome)


RULES: dict[str, StatusRule] = {
    "recent_visit": recent_visit_rule,
    "thirty_day_draft": partial(thirty_day_rule, draft=True),
    "thirty_day": thirty_day_rule,
    "twenty_eight_day_draft": partial(twenty_eight_day_rule, draft=True),
    "twenty_eight_day": twenty_eight_day_rule,
}


def _days_since(start_date: DateLike) -> Column:
    return days_between(start_date, "eval_date")


def _earlier_last_visit_date() -> Column:
    return F.least("last_pickup", "last_consult")


def _has_not_exited() -> Column:
    return F.isnull("datasaidatarv") | (F.col("datasaidatarv") > F.col("eval_date"))


def _has_no_effective_exit(visit_that_voids_exit: Column) -> Column:
    return _has_not_exited() | (F.col("datasaidatarv") < visit_that_voids_exit)


def _has_open_appointment(grace_days: int, visit_that_voids_exit: Column) -> Column:
    """Check for a consultation, or a pickup with no effective exit, within the grace period."""
    has_open_consult = _days_since("next_consult") <= grace_days
    has_open_pickup = _days_since("next_pickup") <= grace_days
    return has_open_consult | (
        has_open_pickup & _has_no_effective_exit(visit_that_voids_exit)
    )


def _is_unexplained_loss(grace_days: int) -> Column:
    """Check for a null exit code, or an appointment past the grace period with no exit yet."""
    is_overdue = _days_since(F.least("next_pickup", "next_consult")) > grace_days
    return F.isnull("codestado") | (_has_not_exited() & is_overdue)


def _coded_exit_outcome() -> Column:
    return F.when(
        F.col("datasaidatarv") <= F.col("eval_date"), recode("codestado", EXIT_OUTCOMES)
    )
