"""Markov projection of patient counts by outcome, based on observed monthly transitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.plans.status.monthly import MONTHLY_DATES, monthly_statuses
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY

UNKNOWN_STATE = "Unknown"


def outcome_projection(
    spark: SparkSession,
    source: str,
    *,
    evaluation_dates: Sequence[date] = MONTHLY_DATES,
    months_ahead: int = 24,
) -> DataFrame:
    """Project outcome counts per province, assuming a closed cohort and constant transition rates.

    Month 0 holds the counts from the latest snapshot. A state with no observed transitions,
    including self-transitions, is treated as absorbing.
    """
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("eval_date")
    transition_counts = (
        monthly_statuses(Snapshot(spark, source), evaluation_dates)
        .filter(F.col("datainiciotarv") < F.col("eval_date"))
        .withColumn("state", F.coalesce("outcome", F.lit(UNKNOWN_STATE)))
        .withColumn("next_state", F.lead("state").over(patient_window))
        .groupBy("provincia", "state", "next_state")
        .agg(F.count("*").alias("n"))
    )
    return project_states(transition_counts, months_ahead)


def project_states(transition_counts: DataFrame, months_ahead: int) -> DataFrame:
    """Run each province's Markov chain from the counts ``n`` per ``state`` and ``next_state``.

    Rows with a null ``next_state`` hold the initial counts. Each province is one row with a small
    array of states, so all steps run in a single expression instead of one join per month.
    """
    trajectory = F.aggregate(
        F.array_repeat(F.lit(0), months_ahead),
        F.array(F.col("states.start")).cast("array<array<double>>"),
        lambda acc, _: F.array_append(acc, _project_next_month(F.element_at(acc, -1))),
    )
    care_state = F.get("states", "state_no")["state"].alias("care_state")
    return (
        _build_markov_chains(transition_counts)
        .select("*", F.posexplode(trajectory).alias("months_ahead", "patients"))
        .select("*", F.posexplode("patients").alias("state_no", "expected_patients"))
        .select("provincia", "months_ahead", care_state, "expected_patients")
    )


def _build_markov_chains(transition_counts: DataFrame) -> DataFrame:
    """Collect each province's ``states`` with their initial counts and transition probabilities."""
    n = F.col("n")
    has_next_state = F.isnotnull("next_state")
    states = transition_counts.groupBy("provincia", "state").agg(
        F.sum(F.when(has_next_state, 0.0).otherwise(n)).alias("start"),
        F.sum(F.when(has_next_state, n)).alias("n_observed"),
        F.collect_list(F.when(has_next_state, F.struct("next_state", n))).alias(
            "moves"
        ),
    )
    observed_probs = F.transform_values(
        F.map_from_entries("moves"), lambda _, count: count / F.col("n_observed")
    )
    absorbing_probs = F.create_map("state", F.lit(1.0))
    probs = (
        F.when(F.isnotnull("n_observed"), observed_probs)
        .otherwise(absorbing_probs)
        .alias("chances")
    )
    return states.groupBy("provincia").agg(
        F.collect_list(F.struct("state", "start", probs)).alias("states")
    )


def _project_next_month(state_counts: Column) -> Column:
    """Apply one monthly transition to an array of patient counts ordered like ``states``."""

    def sum_inflows(target: Column) -> Column:
        def compute_flow(origin: Column, n: Column) -> Column:
            return n * F.coalesce(
                F.try_element_at(origin["chances"], target["state"]), F.lit(0.0)
            )

        flows = F.zip_with("states", state_counts, compute_flow)
        return F.aggregate(flows, F.lit(0.0), lambda total, flow: total + flow)

    return F.transform("states", sum_inflows)
