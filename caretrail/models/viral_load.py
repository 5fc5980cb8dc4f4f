"""Predict the risk of a high viral load from demographics and attendance alone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.labels import HIGH_VIRAL_LOAD
from caretrail.models import classifier
from caretrail.models.features import attendance_through, shared_features
from caretrail.plans.laboratory.viral_load import get_numeric_viral_loads
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY, RESULT_ORDER

# Splitting on the card number's last character keeps all records of a card in the same split.
HOLDOUT_SUFFIXES = ("0", "1", "2")


def high_viral_load_model(
    spark: SparkSession, source: str, output: str | None = None, *, year: int = 2019
) -> DataFrame:
    """Score each treated patient's risk that their first viral load of ``year`` is high.

    Features use only data from before that year, so untested patients can be ranked for testing.
    Writes the model, the scores and the evaluation metrics for the holdout set.
    """
    sink = Output(spark, output)
    examples_df = materialize(viral_load_examples(Snapshot(spark, source), year))
    has_label = F.isnotnull("high_load")
    is_holdout = F.col("held_out")

    model_path = sink.path("high_viral_load_model")
    n_features = len(viral_load_features())
    classifier.train(
        examples_df.filter(has_label & ~is_holdout), "high_load", n_features, model_path
    )
    scores_df = sink.write(
        "high_viral_load_risk", classifier.score(examples_df, model_path)
    )
    holdout_df = scores_df.filter(has_label & is_holdout)
    classifier.report_metrics(
        holdout_df, "high_load", sink, "high_viral_load_model_quality"
    )
    return scores_df


def viral_load_examples(snapshot: Snapshot, year: int) -> DataFrame:
    """Build ``features`` per patient treated before ``year``, with a ``high_load`` label if tested."""
    first_viral_load = F.min(F.struct(*RESULT_ORDER))["resultado"]
    labels_df = (
        get_numeric_viral_loads(snapshot)
        .filter(F.year("dataresultado") == year)
        .groupBy(*PATIENT_KEY)
        .agg((first_viral_load >= HIGH_VIRAL_LOAD).cast("int").alias("high_load"))
    )
    attendance_df = attendance_through(snapshot.pickups, [date(year - 1, 12, 31)])
    return (
        snapshot.patients.join(attendance_df, PATIENT_KEY)
        .join(labels_df, PATIENT_KEY, "left")
        .withColumn("held_out", F.substring("nid", -1, 1).isin(*HOLDOUT_SUFFIXES))
        .withColumn("features", classifier.feature_array(viral_load_features()))
        .select("accessfilepath", "nid", "held_out", "high_load", "features")
    )


def viral_load_features() -> dict[str, Column]:
    """Return the viral load model's features."""
    return {**shared_features(), "away_half_a_year": F.col("days_since_pickup") > 180}
