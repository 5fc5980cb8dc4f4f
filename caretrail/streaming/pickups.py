"""Streaming jobs that maintain tables from drug pickups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.functions.columns import alias_columns
from caretrail.functions.dates import days_between, to_utc_date
from caretrail.functions.labels import pickup_type
from caretrail.functions.text import read_date
from caretrail.operators.partitions import repartition_by_row_count
from caretrail.periods import REPORT_DATE
from caretrail.plans.attendance.punctuality import missed_appointments
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY, PICKUP_KEY, PICKUP_ORDER, PICKUPS
from caretrail.streaming.runner import (
    MAX_FILES_PER_BATCH,
    History,
    process_available_batches,
    upsert_aggregate,
    maintain_derived_table,
)

# A pickup entered more than this many days after its event date counts as a late entry.
LATE_ENTRY_DAYS = 30

_LATEST_PICKUP_COLUMNS = ["first_pickup", "last_pickup", "next_pickup", "last_regimen"]


def stream_latest_pickup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each patient's first and latest pickup, regardless of arrival order.

    Rows without a card number or a valid date are written to ``pickup_quarantine``.
    """
    target = Output(spark, output)
    raw_stream = Snapshot(spark, source).stream(PICKUPS, files_per_batch)
    last_pickup = F.max(F.struct(*PICKUP_ORDER, "codregime"))
    latest_pickups = (
        PICKUPS.events(raw_stream)
        .groupBy(*PATIENT_KEY)
        .agg(
            F.min("datatarv").alias("first_pickup"),
            last_pickup["datatarv"].alias("last_pickup"),
            last_pickup["dataproxima"].alias("next_pickup"),
            last_pickup["codregime"].alias("last_regimen"),
        )
        .select("accessfilepath", "nid", *_LATEST_PICKUP_COLUMNS)
    )
    reason = F.when(F.isnull("nid"), "no_nid").when(
        read_date("datatarv").isNull(), "no_date"
    )
    invalid_df = raw_stream.withColumn("reason", reason).filter(F.isnotnull("reason"))

    def write_quarantine(batch_df: DataFrame, batch_id: int) -> None:
        target.write(f"pickup_quarantine/batch={batch_id}", batch_df)

    result_df, _ = run_concurrently(
        spark,
        lambda: upsert_aggregate(latest_pickups, target, "latest_pickup", PATIENT_KEY),
        lambda: process_available_batches(
            invalid_df, target, "pickup_quarantine", write_quarantine
        ),
    )
    return result_df


def stream_dispensing_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain pickup counts by site, month and supply duration, deduplicating resent rows.

    ``n_late`` counts pickups entered more than 30 days after their event date. When duplicates
    conflict, the row with the earliest ``entered_at`` is used, regardless of arrival order.
    """
    raw_stream = Snapshot(spark, source).stream(PICKUPS, files_per_batch)
    entry_fields = alias_columns(
        entered_at="entered_at",
        month_start=F.trunc("datatarv", "month"),
        pickup_type=pickup_type("dias"),
        late=days_between("datatarv", to_utc_date("entered_at")) > LATE_ENTRY_DAYS,
    )

    def count_pickups(pickups: DataFrame) -> DataFrame:
        grouped = pickups.groupBy(
            "accessfilepath", "entry.month_start", "entry.pickup_type"
        )
        return grouped.agg(
            *alias_columns(n_pickups=F.count("*"), n_late=F.count_if("entry.late"))
        )

    return maintain_derived_table(
        PICKUPS.dated(raw_stream).select(
            *PICKUP_KEY, F.struct(*entry_fields).alias("entry")
        ),
        History("pickup_entries", PICKUP_KEY, pick=F.min),
        Output(spark, output),
        "dispensing_by_site",
        ["accessfilepath"],
        derive=count_pickups,
    )


def stream_missed_pickups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a patient tracing list of appointments missed by more than 28 days.

    Late-arriving rows can retract alerts. Each ``as_of`` date has its own list, since elapsed time
    also triggers alerts. All lists share one event history, so a new date reads only new files.
    """
    raw_stream = Snapshot(spark, source).stream(PICKUPS, files_per_batch)
    return maintain_derived_table(
        PICKUPS.events(raw_stream).select(*PATIENT_KEY, "datatarv", "dataproxima"),
        History("pickup_days", [*PATIENT_KEY, "datatarv"]),
        Output(spark, output),
        f"missed_pickups/{as_of}",
        PATIENT_KEY,
        derive=lambda pickups: missed_appointments(
            repartition_by_row_count(pickups, PATIENT_KEY), as_of
        ),
    )
