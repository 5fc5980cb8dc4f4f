"""Streaming jobs that maintain tables from two input streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.operators.visits import aggregate_visits, expand_visits, visit_log
from caretrail.periods import REPORT_DATE
from caretrail.plans.laboratory.followup import (
    build_followup_events,
    high_load_followups,
)
from caretrail.plans.status.rules import is_active, twenty_eight_day_rule, with_status
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import (
    CONSULTS,
    FACILITY_COLUMNS,
    FACILITY_KEY,
    LAB_RESULTS,
    PATIENT_KEY,
    PICKUPS,
)
from caretrail.streaming.runner import (
    MAX_FILES_PER_BATCH,
    History,
    upsert_aggregate,
    maintain_derived_table,
)


def stream_high_viral_load_followup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Match each high viral load to the next consultation, regardless of arrival order.

    A null ``followup_date`` means the patient was not seen within 90 days or has not been seen yet.
    """
    snapshot = Snapshot(spark, source)
    results, consults = (
        table.events(snapshot.stream(table, files_per_batch))
        for table in (LAB_RESULTS, CONSULTS)
    )
    return maintain_derived_table(
        build_followup_events(results, consults),
        History("followup_days", [*PATIENT_KEY, "day"]),
        Output(spark, output),
        "high_viral_load_followup",
        PATIENT_KEY,
        derive=high_load_followups,
    )


def stream_active_by_facility(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_date: date = REPORT_DATE,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain active patient counts per facility, accounting for late-arriving visits.

    The streaming state is one small row of last visits per patient. Counts are recomputed from that
    and the patient table, so each visit is read once and a status can change in either direction.
    """
    snapshot = Snapshot(spark, source)
    target = Output(spark, output)
    dates = [evaluation_date]
    pickups, consults = (
        table.events(snapshot.stream(table, files_per_batch))
        for table in (PICKUPS, CONSULTS)
    )
    visits_agg = aggregate_visits(visit_log(pickups, consults), dates)
    last_visits = upsert_aggregate(
        visits_agg, target, f"last_visits/{evaluation_date}", PATIENT_KEY
    )
    counts = (
        with_status(
            expand_visits(snapshot.patients, last_visits, dates), twenty_eight_day_rule
        )
        .groupBy(*FACILITY_KEY)
        .agg(
            F.count("*").alias("n_patients"), F.count_if(is_active()).alias("n_active")
        )
    )
    report = snapshot.with_facility(counts).select(
        "accessfilepath", *FACILITY_COLUMNS, "n_patients", "n_active"
    )
    return target.versioned(
        f"active_by_facility/{evaluation_date}", FACILITY_KEY
    ).replace(report)
