"""Data quality checks for missing, invalid or ambiguous dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import is_true
from caretrail.functions.text import is_blank
from caretrail.operators.joins import append, lookup
from caretrail.periods import SUMMARY_CUTOFF
from caretrail.plans.retention.full_history import (
    LATEST_DATE_COLUMNS,
    get_latest_visit_dates,
)
from caretrail.scratch import materialize
from caretrail.sources import tables
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import PATIENT_KEY, Table

AUDITED_TABLES = (tables.PATIENTS, tables.PICKUPS, tables.CONSULTS, tables.LAB_RESULTS)

# Sentinel value that the source system stores for a missing date.
PLACEHOLDER_DATE = date(1900, 1, 1)


def qc_next_before_visit(spark: SparkSession, source: str) -> DataFrame:
    """Find patients whose latest scheduled date precedes their latest actual visit.

    This indicates a mistyped or missing appointment, which can cause a patient in care to be
    reported as lost to follow-up.
    """
    snapshot = RawSnapshot(spark, source)
    error_flags = {
        "pickup_flaw": is_true(F.col("max_next_pickup") < F.col("max_pickup")),
        "consult_flaw": is_true(F.col("max_next_consult") < F.col("max_consult")),
    }
    return (
        get_latest_visit_dates(snapshot)
        .withColumns(error_flags)
        .filter(F.col("pickup_flaw") | F.col("consult_flaw"))
        .join(snapshot.patients, PATIENT_KEY)
        .select("accessfilepath", "nid", "hdd", *LATEST_DATE_COLUMNS, *error_flags)
    )


def last_day_pickups(
    spark: SparkSession, source: str, *, as_of: date = SUMMARY_CUTOFF
) -> DataFrame:
    """Return all pickups on each patient's latest pickup date, flagging conflicting rows.

    Other jobs select one of these rows with a tie-breaker. ``ambiguous`` is true where that choice
    affects the next appointment date or the regimen.
    """
    pickups = RawSnapshot(spark, source).pickups.filter(F.col("datatarv") < as_of)
    latest_dates = pickups.groupBy(*PATIENT_KEY).agg(
        F.max("datatarv").alias("datatarv")
    )
    # Unlike a window, a join can split a skewed key with many rows on its latest date.
    latest_pickups = materialize(
        lookup(pickups, latest_dates, [*PATIENT_KEY, "datatarv"], "left_semi")
        .select(
            "accessfilepath", "idtarv", "nid", "datatarv", "dataproxima", "codregime"
        )
        .distinct()
    )
    prescription = F.struct("dataproxima", "codregime")
    tie_stats = latest_pickups.groupBy(*PATIENT_KEY).agg(
        F.count("*").alias("n_tied"),
        (F.min(prescription) != F.max(prescription)).alias("ambiguous"),
    )
    return lookup(latest_pickups, tie_stats, PATIENT_KEY, "inner")


def date_field_audit(
    spark: SparkSession, source: str, *, last_plausible: date = date(2020, 12, 31)
) -> DataFrame:
    """Count missing, unparseable and implausible values in each main date column per site file.

    All raw rows are included, and each table is scanned once for all of its date columns.
    """
    snapshot = Snapshot(spark, source)

    def audit_table(table: Table) -> DataFrame:
        date_columns = [
            name
            for name, column_type in table.kinds.items()
            if column_type == tables.DATE
        ]
        profiles = F.array(
            *(_profile_date_column(name, last_plausible) for name in date_columns)
        )
        return (
            table.typed_beside_stored(snapshot.raw(table))
            .groupBy("accessfilepath")
            .agg(profiles.alias("findings"))
            .select(F.lit(table.name).alias("table_name"), F.inline("findings"))
        )

    return append(map(audit_table, AUDITED_TABLES))


def _profile_date_column(column: str, last_plausible: date) -> Column:
    """Build an aggregate struct of quality metrics for one date column in a site file."""
    parsed_date = F.col(column)
    is_missing = is_blank(F.col("stored")[column])
    return F.struct(
        F.lit(column).alias("column_name"),
        "accessfilepath",
        F.count_if(is_missing).alias("n_missing"),
        F.count_if(parsed_date.isNull() & ~is_missing).alias("n_unreadable"),
        F.count(parsed_date).alias("n_readable"),
        F.count_if(
            (parsed_date == PLACEHOLDER_DATE) | (parsed_date > last_plausible)
        ).alias("n_implausible"),
        F.min(parsed_date).alias("earliest"),
        F.max(parsed_date).alias("latest"),
    )
