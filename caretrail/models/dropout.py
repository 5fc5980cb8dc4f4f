"""Predict which active patients will drop out by the next quarter."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.dates import days_between
from caretrail.models import classifier
from caretrail.models.features import attendance_through, shared_features
from caretrail.periods import PREVIOUS_REPORT_DATE, add_months
from caretrail.plans.attendance.punctuality import GRACE_DAYS
from caretrail.plans.status.current import compute_statuses
from caretrail.plans.status.rules import is_active
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY


def dropout_risk_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    scoring_date: date = PREVIOUS_REPORT_DATE,
    training_quarters: int = 3,
) -> DataFrame:
    """Train a dropout model on earlier quarters and score the patients active on ``scoring_date``.

    Writes the model, the scores and the evaluation metrics for the scored quarter.
    """
    sink = Output(spark, output)
    eval_dates = [
        add_months(scoring_date, 3 * quarter)
        for quarter in range(-training_quarters, 1)
    ]
    examples_df = materialize(dropout_examples(Snapshot(spark, source), eval_dates))
    train_df = examples_df.filter(F.col("eval_date") < scoring_date)
    scoring_df = examples_df.filter(F.col("eval_date") == scoring_date).drop(
        "eval_date"
    )

    model_path = sink.path("dropout_model")
    classifier.train(train_df, "dropped", len(dropout_features()), model_path)
    scores_df = sink.write("dropout_risk", classifier.score(scoring_df, model_path))
    classifier.report_metrics(scores_df, "dropped", sink, "dropout_model_quality")
    return scores_df


def dropout_examples(snapshot: Snapshot, eval_dates: Sequence[date]) -> DataFrame:
    """Build ``features`` and the ``dropped`` label per active patient, for dates a quarter apart."""
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("eval_date")
    return (
        compute_statuses(snapshot, [*eval_dates, add_months(max(eval_dates), 3)])
        .withColumn("dropped", F.lead(~is_active()).over(patient_window).cast("int"))
        .filter(is_active())
        .join(
            attendance_through(snapshot.pickups, eval_dates),
            [*PATIENT_KEY, "eval_date"],
        )
        .withColumn("features", classifier.feature_array(dropout_features()))
        .select(
            "eval_date", "accessfilepath", "nid", "provincia", "dropped", "features"
        )
    )


def dropout_features() -> dict[str, Column]:
    """Return the dropout model's features.

    Exit dates and codes are excluded because they are recorded retroactively and would leak the label.
    """
    next_visit = F.greatest("next_pickup", "next_consult")
    active_until = F.date_add(next_visit, GRACE_DAYS)
    return {
        **shared_features(),
        "new_patient": days_between("first_pickup", "eval_date") < 180,
        "pickup_overdue": F.col("next_pickup") < F.col("eval_date"),
        "pickup_days_overdue": _days_overdue("next_pickup"),
        "consult_days_overdue": _days_overdue("next_consult"),
        "days_ahead": F.least(days_between("eval_date", next_visit), F.lit(63)),
        "booked_past_quarter": active_until >= F.add_months("eval_date", 3),
    }


def _days_overdue(appointment_col: str) -> Column:
    """Return days overdue, clamped to [0, 30] so a mistyped year cannot dominate other features."""
    return F.least(
        F.greatest(days_between(appointment_col, "eval_date"), F.lit(0)), F.lit(30)
    )
