"""Patient event timelines for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns
from caretrail.operators.joins import append, lookup
from caretrail.operators.ranking import row_number_by_day
from caretrail.plans.retention.full_history import compute_full_history_outcomes
from caretrail.scratch import materialize
from caretrail.sources.snapshot import RawSnapshot, RowFilter, Snapshot
from caretrail.sources.tables import CONSULTS, PATIENT_KEY, PATIENTS, PICKUPS


def qc_patient_trace(
    spark: SparkSession, source: str, *, nids: Sequence[str] = ()
) -> DataFrame:
    """Return event timelines for ``nids``, defaulting to all NIDs found in multiple site files.

    A timeline contains the NID's patient records, pickups, consultations and retention outcomes
    from all site files, numbered in date order. Events with a null date sort first.
    """
    snapshot = RawSnapshot(spark, source)
    nid_filter = (
        _make_nid_filter(nids) if nids else _make_multi_file_nid_filter(snapshot)
    )
    events = materialize(_steps(snapshot.narrowed("nid", nid_filter)))
    tie_breakers = ["accessfilepath", "origin", "next_date"]
    return row_number_by_day(
        events, ["nid"], "event_date", tie_breakers, "step_no"
    ).select(
        "nid",
        "step_no",
        "accessfilepath",
        "origin",
        "event_date",
        "next_date",
        "detail",
    )


def _make_nid_filter(nids: Sequence[str]) -> RowFilter:
    return lambda df: df.filter(F.col("nid").isin(*nids))


def _make_multi_file_nid_filter(snapshot: Snapshot) -> RowFilter:
    # Materialize so Spark has size statistics and can broadcast the NIDs to avoid shuffling visits.
    multi_file_nids = materialize(
        snapshot.rows(PATIENTS)
        .groupBy("nid")
        .agg((F.min("accessfilepath") != F.max("accessfilepath")).alias("shared"))
        .filter("shared")
        .select("nid")
    )
    return lambda df: lookup(df, multi_file_nids, ["nid"], "left_semi")


def _steps(snapshot: Snapshot) -> DataFrame:
    def select_events(origin: str, df: DataFrame, **columns: str) -> DataFrame:
        return df.select(*PATIENT_KEY, *alias_columns(origin=F.lit(origin), **columns))

    patients, pickups, consults = map(snapshot.rows, [PATIENTS, PICKUPS, CONSULTS])
    cohort = compute_full_history_outcomes(snapshot)
    event_dfs = [
        select_events(
            "patient",
            patients,
            event_date="datainiciotarv",
            next_date="datasaidatarv",
            detail="codestado",
        ),
        select_events(
            "pickup", pickups, event_date="datatarv", next_date="dataproxima"
        ),
        select_events(
            "consult",
            consults,
            event_date="dataseguimento",
            next_date="dataproximaconsulta",
        ),
        select_events("cohort", cohort, event_date="outcome_date", detail="outcome"),
    ]
    return append(event_dfs).distinct()
