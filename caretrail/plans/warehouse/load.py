"""Load a raw snapshot into typed tables and correct the dates used by downstream analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import map_concurrently, run_concurrently
from caretrail.functions.columns import is_true, alias_columns
from caretrail.functions.text import read_date
from caretrail.operators.joins import append, lookup
from caretrail.plans.status.rules import revised_start
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import (
    SET_ASIDE,
    FULLY_RETAINED_TABLES,
    Snapshot,
    loading_typed,
)
from caretrail.sources.tables import (
    CLINIC_TABLES,
    CONSULTS,
    PATIENT_KEY,
    PICKUPS,
    Table,
)

QUARANTINE_REASONS = ("no_nid", "no_patient", "no_date")

# Rows in these tables are unusable without a valid event date.
_VISIT_TABLES = (PICKUPS, CONSULTS)


def warehouse_typed_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Deduplicate and load the raw tables into the ``typed`` snapshot, and reconcile row counts.

    Rows missing a card number, matching patient or visit date go to ``quarantine/<table>`` with
    their raw values and a reason. Nothing is written if a table or column is missing.

    Once the load completes, patient-level jobs can use ``<output>/typed`` as their source. Setting
    ``buckets`` buckets the tables by patient key, which avoids most shuffles in those jobs.
    Each bucket is read by a single task, so omit it if the patient key is heavily skewed.
    """
    snapshot = Snapshot(spark, source)
    target = Output(spark, output)
    snapshot.require(CLINIC_TABLES)
    orphan_keys = materialize(_find_orphan_keys(snapshot))

    def load(table: Table) -> DataFrame:
        return _load_table(table, snapshot.raw(table), orphan_keys, target, buckets)

    with loading_typed(spark, target.path("typed")):
        audit_rows = append(map_concurrently(spark, load, CLINIC_TABLES))
        return target.write("load_account", _reconcile_row_counts(audit_rows))


def patient_dates_revised(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write start dates revised to the first pickup, and null out exit dates followed by a visit.

    Both dates are entered manually and are often missing or stale, whereas visits record actual
    activity.
    """
    revised_dates = compute_revised_dates(Snapshot(spark, source))
    return Output(spark, output).write("patient_dates_revised", revised_dates)


def compute_revised_dates(snapshot: Snapshot) -> DataFrame:
    """Return one row per patient with the original and revised start and exit dates."""
    visit_dates = (
        append([snapshot.pickups, snapshot.consults])
        .groupBy(*PATIENT_KEY)
        .agg(
            F.min("datatarv").alias("first_pickup"),
            F.max(F.coalesce("datatarv", "dataseguimento")).alias("last_visit"),
        )
    )
    exit_voided = is_true(F.col("last_visit") > F.col("datasaidatarv"))
    return snapshot.patients.join(visit_dates, PATIENT_KEY, "left").select(
        "accessfilepath",
        "nid",
        "datainiciotarv",
        "first_pickup",
        revised_start().alias("revised_start"),
        "datasaidatarv",
        "last_visit",
        F.when(~exit_voided, F.col("datasaidatarv")).alias("revised_exit"),
        exit_voided.alias("exit_voided"),
    )


def _find_orphan_keys(snapshot: Snapshot) -> DataFrame:
    """Return keys with no matching patient, usually few enough to broadcast and avoid a shuffle."""
    keys = append(
        snapshot.raw(table).select(*PATIENT_KEY)
        for table in CLINIC_TABLES
        if "nid" in table.kinds
    )
    orphan_keys = keys.distinct().join(snapshot.patients, PATIENT_KEY, "left_anti")
    return orphan_keys.withColumn("is_orphan", F.lit(True))


def _load_table(
    table: Table,
    raw_rows: DataFrame,
    orphan_keys: DataFrame,
    target: Output,
    buckets: int | None,
) -> DataFrame:
    """Write a table's typed and quarantined rows. Return an audit row per row read or written."""
    flagged_rows = _with_quarantine_reason(table, raw_rows, orphan_keys)
    valid_rows = flagged_rows.filter(F.isnull("reason"))
    invalid_rows = flagged_rows.filter(F.isnotnull("reason"))

    def write_typed() -> DataFrame:
        name = f"typed/{table.file_name}"
        typed_rows = table.typed(valid_rows.drop("reason").distinct())
        if buckets and "nid" in table.kinds:
            return target.write_buckets(name, typed_rows, PATIENT_KEY, buckets)
        return target.write(name, typed_rows)

    def write_quarantine() -> DataFrame:
        return target.write(f"quarantine/{table.name}", invalid_rows.distinct())

    loaded, quarantined = run_concurrently(target.spark, write_typed, write_quarantine)
    if table in FULLY_RETAINED_TABLES:
        typed_quarantined = table.typed(quarantined.drop("reason"))
        target.write(f"typed/{SET_ASIDE}/{table.file_name}", typed_quarantined)
    outcomes = (
        (raw_rows, F.lit("read")),
        (loaded, F.lit("loaded")),
        (quarantined, F.col("reason")),
    )
    name = F.lit(table.name)
    return append(
        rows.select(*alias_columns(table_name=name, fate=status))
        for rows, status in outcomes
    )


def _with_quarantine_reason(
    table: Table, raw_rows: DataFrame, orphan_keys: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the first failed validation, or null for valid rows."""
    if "nid" not in table.kinds:
        return raw_rows.withColumn("reason", F.lit(None).cast("string"))
    reason = F.when(F.isnull("nid"), "no_nid").when(F.col("is_orphan"), "no_patient")
    if table in _VISIT_TABLES:
        reason = reason.when(read_date(table.event_date).isNull(), "no_date")
    return lookup(raw_rows, orphan_keys, PATIENT_KEY).select(
        *table.columns, reason.alias("reason")
    )


def _reconcile_row_counts(audit_rows: DataFrame) -> DataFrame:
    status = F.col("fate")
    table_names = [table.name for table in CLINIC_TABLES]
    # Add a placeholder row per table so that empty tables appear in the reconciliation.
    all_tables = audit_rows.sparkSession.tvf.explode(F.lit(table_names)).toDF(
        "table_name"
    )
    return (
        append([all_tables, audit_rows])
        .groupBy("table_name")
        .agg(
            F.count_if(status == "read").alias("rows_in"),
            (F.count_if(status == "read") - F.count_if(status != "read")).alias(
                "surplus_copies"
            ),
            *(
                F.count_if(status == reason).alias(reason)
                for reason in QUARANTINE_REASONS
            ),
            F.count_if(status == "loaded").alias("rows_loaded"),
        )
    )
