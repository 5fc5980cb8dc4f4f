"""Standard retention cohorts at 1, 3 and 12 months, and retention rates for arbitrary horizons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import Outcome, Status
from caretrail.functions.dates import calendar_months, fiscal_year
from caretrail.operators.checks import require_no_violations
from caretrail.operators.visits import visit_log, visits_by_deadline
from caretrail.periods import FIRST_COHORT_DAY, REPORT_DATE
from caretrail.plans.retention import rules
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, PATIENT_KEY

_EARLY_COLUMNS = [
    "accessfilepath",
    "nid",
    *FACILITY_COLUMNS,
    "sexo",
    "datainiciotarv",
    "cohort_year",
    "outcome_date",
    "last_pickup",
    "last_consult",
    "status",
    "outcome",
]
_LONG_TERM_COLUMNS = [
    "accessfilepath",
    "nid",
    *FACILITY_COLUMNS,
    "sexo",
    "datanasc",
    "datainiciotarv",
    "cohort_year",
    "fiscal_year",
    "outcome_date",
    "last_pickup",
    "next_pickup",
    "last_consult",
    "next_consult",
    "status",
    "outcome",
]
_REVIEW_COLUMNS = [
    "accessfilepath",
    "nid",
    *FACILITY_COLUMNS,
    "sexo",
    "datanasc",
    "datadiagnostico",
    "idade",
    "datainiciotarv",
    "cohort_year",
    "fiscal_year",
    "outcome_date",
    "datasaidatarv",
    "codestado",
    "last_pickup",
    "next_pickup",
    "last_consult",
    "next_consult",
    "status",
    "outcome",
]


def retention_1m(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    creation_date: date = REPORT_DATE,
) -> DataFrame:
    """Write the one-month cohort, based on a return visit within 33 days of treatment start.

    Many patients never return after their first supply, so this is the earliest indicator of
    attrition at a site.
    """
    cohort = build_one_month_cohort(Snapshot(spark, source), creation_date)
    return Output(spark, output).write("retention_1m", cohort)


def retention_3m(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    creation_date: date = REPORT_DATE,
) -> DataFrame:
    """Write the three-month cohort, based on a visit 59 to 120 days after treatment start.

    This distinguishes patients established in care from those who returned only once.
    """
    cohort = build_three_month_cohort(Snapshot(spark, source), creation_date)
    return Output(spark, output).write("retention_3m", cohort)


def retention_12m(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    months: int = 12,
    creation_date: date = REPORT_DATE,
) -> DataFrame:
    """Write the retention cohort evaluated ``months`` months (default 12) after treatment start.

    Patients who are not retained are reported as transferred out, dead or lost to follow-up. Those
    whose outcome date is after ``creation_date`` are not evaluated.
    """
    cohort = build_long_term_cohort(Snapshot(spark, source), [months], creation_date)
    return Output(spark, output).write(f"retention_{months}m", cohort)


def retention_12m_review(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    months: int = 12,
    creation_date: date = REPORT_DATE,
) -> DataFrame:
    """Write the twelve-month cohort with diagnosis date, age at initiation and recorded exit.

    Each outcome can be recomputed from its own row. The job validates the written rows this way
    before replacing the previous table version.
    """
    spec = replace(_long_term_spec([months]), columns=_REVIEW_COLUMNS)
    cohort = spec.build(Snapshot(spark, source), creation_date)
    status_and_outcome = F.struct("status", "outcome")

    def validate_outcomes(written: DataFrame) -> None:
        with_stored_outcome = written.withColumn("stored", status_and_outcome)
        recomputed = rules.with_retention(
            with_stored_outcome, spec.evidence, creation_date
        )
        require_no_violations(
            recomputed.filter(F.col("stored") != status_and_outcome),
            "a stored outcome does not follow",
        )

    table = Output(spark, output).versioned(f"retention_{months}m_review", PATIENT_KEY)
    return table.replace(
        cohort.withColumnRenamed("idade", "initiation_age"), check=validate_outcomes
    )


def retention_rates_by_horizon(
    spark: SparkSession,
    source: str,
    *,
    horizons: Sequence[int] = (6, 12, 24, 36),
    creation_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute retention rates by province and fiscal start year for several horizons in one pass.

    Uses the twelve-month retention rule. Patients whose outcome date is after ``creation_date`` are
    counted but excluded from the rate.
    """
    cohort = build_long_term_cohort(Snapshot(spark, source), horizons, creation_date)
    outcome = F.col("outcome")
    counts = cohort.groupBy(horizon_months(), "provincia", "fiscal_year").agg(
        F.count("*").alias("n_patients"),
        F.count_if(outcome == Status.RETAINED).alias("n_retained"),
        F.count_if(outcome == Outcome.LOST).alias("n_lost"),
        F.count_if(outcome == Outcome.TRANSFERRED).alias("n_transferred"),
        F.count_if(outcome == Outcome.DEAD).alias("n_dead"),
        F.count_if(outcome == Status.NOT_EVALUATED).alias("n_not_evaluated"),
    )
    n_evaluated = F.col("n_patients") - F.col("n_not_evaluated")
    return counts.withColumn("retention_rate", F.try_divide("n_retained", n_evaluated))


def build_one_month_cohort(snapshot: Snapshot, creation_date: date) -> DataFrame:
    """Return one row per cohort patient, evaluated on day 33. Retention requires a return visit."""
    return _one_month_spec().build(snapshot, creation_date)


def build_three_month_cohort(snapshot: Snapshot, creation_date: date) -> DataFrame:
    """Return one row per cohort patient, evaluated on day 120."""
    return _three_month_spec().build(snapshot, creation_date)


def build_long_term_cohort(
    snapshot: Snapshot, horizons: Sequence[int], creation_date: date
) -> DataFrame:
    """Return one row per cohort patient and horizon, evaluated that many months after starting."""
    return _long_term_spec(horizons).build(snapshot, creation_date)


def build_standard_cohorts(
    snapshot: Snapshot, creation_date: date
) -> dict[int, DataFrame]:
    """Build the 1-, 3- and 12-month cohorts from a single materialized pass over the visits."""
    specs = {1: _one_month_spec(), 3: _three_month_spec(), 12: _long_term_spec([12])}
    deadlines = [deadline for spec in specs.values() for deadline in spec.deadlines]
    treated_patients = materialize(
        _get_patients_treated_by_deadlines(snapshot, deadlines)
    )
    return {
        months: spec.judge(
            treated_patients.filter(F.col("outcome_date").isin(spec.deadlines)),
            creation_date,
        )
        for months, spec in specs.items()
    }


def outcome_dates_for_horizons(horizons: Sequence[int]) -> list[Column]:
    """Return an outcome date expression for each distinct horizon, given in months."""
    return [F.add_months("datainiciotarv", months) for months in sorted(set(horizons))]


def horizon_months() -> Column:
    """Return the number of calendar months from treatment start to the outcome date."""
    return calendar_months("datainiciotarv", "outcome_date").alias("horizon_months")


@dataclass(frozen=True)
class _CohortSpec:
    """A cohort's outcome dates, in-care condition and output columns."""

    deadlines: list[Column]
    evidence: Column
    columns: list[str]

    def build(self, snapshot: Snapshot, creation_date: date) -> DataFrame:
        return self.judge(
            _get_patients_treated_by_deadlines(snapshot, self.deadlines), creation_date
        )

    def judge(self, treated_patients: DataFrame, creation_date: date) -> DataFrame:
        return rules.with_retention(
            treated_patients, self.evidence, creation_date
        ).select(*self.columns)


def _one_month_spec() -> _CohortSpec:
    return _CohortSpec(
        [F.date_add("datainiciotarv", 33)],
        rules.has_visit_after_start(),
        _EARLY_COLUMNS,
    )


def _three_month_spec() -> _CohortSpec:
    deadline = F.date_add("datainiciotarv", 120)
    return _CohortSpec([deadline], rules.has_visit_in_last_two_months(), _EARLY_COLUMNS)


def _long_term_spec(horizons: Sequence[int]) -> _CohortSpec:
    return _CohortSpec(
        outcome_dates_for_horizons(horizons),
        rules.has_recent_visit_or_due_pickup(),
        _LONG_TERM_COLUMNS,
    )


def _get_patients_treated_by_deadlines(
    snapshot: Snapshot, deadlines: Sequence[Column]
) -> DataFrame:
    """Return, per deadline, the cohort patients with a pickup between their start and that date."""
    treatment_start = F.col("datainiciotarv")
    cohort_patients = snapshot.patients.filter(treatment_start >= FIRST_COHORT_DAY)
    visit_events = visit_log(snapshot.pickups, snapshot.consults)
    visits = visits_by_deadline(
        cohort_patients, visit_events, deadlines, bucketed=snapshot.is_bucketed
    )
    treated_patients = snapshot.with_facility(
        visits.filter(F.col("last_pickup") >= treatment_start)
    )
    return treated_patients.withColumns(
        {
            "cohort_year": F.year(treatment_start),
            "fiscal_year": fiscal_year(treatment_start),
        }
    )
