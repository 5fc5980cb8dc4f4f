"""Checks for duplicate NIDs (card numbers) and patients registered under multiple NIDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import ExitCode
from caretrail.functions.columns import alias_columns
from caretrail.operators.joins import lookup
from caretrail.plans.retention.full_history import build_full_history_cohort
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import PATIENT_KEY, PATIENTS

_DEMOGRAPHIC_COLUMNS = ["datanasc", "sexo"]

# Maps each identity conflict type to the column it checks.
_CONFLICT_COLUMNS = {"birth_date": "datanasc", "sex": "sexo", "age": "idade"}


def qc_duplicate_nids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return retention rows that share an NID, distinguishing exact duplicates from conflicts.

    Exact duplicates differ only by site file. A deduplicated retention table is also written,
    keeping the row whose file path sorts first.
    """
    cohort = materialize(build_full_history_cohort(RawSnapshot(spark, source)))
    dedup_columns = [name for name in cohort.columns if name != "accessfilepath"]
    versions = cohort.groupBy(*dedup_columns).agg(
        F.min("accessfilepath").alias("accessfilepath")
    )
    deduplicated = Output(spark, output).write(
        "retention_deduplicated", versions.select(*cohort.columns)
    )

    duplicate_nids = (
        cohort.groupBy("nid")
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
        .join(deduplicated.groupBy("nid").agg(F.count("*").alias("n_versions")), "nid")
    )
    return (
        lookup(cohort, duplicate_nids, ["nid"], "inner")
        .join(
            deduplicated.select(*PATIENT_KEY, F.lit(True).alias("is_kept")),
            PATIENT_KEY,
            "left",
        )
        .select(
            "accessfilepath",
            "nid",
            "hdd",
            "designacao",
            "outcome",
            "n_records",
            "n_versions",
            F.isnull("is_kept").alias("redundant"),
        )
    )


def qc_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Find patients registered at multiple facilities and count their coded transfers.

    Records are matched on NID, birth date and sex. An uncoded transfer leaves a stale record that
    will be reported as lost to follow-up.
    """
    snapshot = Snapshot(spark, source)
    return (
        snapshot.with_facility(snapshot.patients)
        .groupBy("nid", *_DEMOGRAPHIC_COLUMNS)
        .agg(
            F.count_distinct("designacao").alias("n_facilities"),
            F.count("*").alias("n_records"),
            F.count_if(F.col("codestado") == ExitCode.TRANSFERRED).alias(
                "n_coded_transfers"
            ),
        )
        .filter(F.col("n_facilities") > 1)
    )


def qc_identity_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find NIDs with conflicting values for birth date, sex or age at enrolment.

    A conflict indicates a data entry error or two people sharing an NID. Each check groups by the
    other demographic columns and ignores nulls in the checked column.
    """
    checks = F.array(
        *(
            _build_conflict_check(conflict, column)
            for conflict, column in _CONFLICT_COLUMNS.items()
        )
    )
    return (
        Snapshot(spark, source)
        .rows(PATIENTS)
        .select("nid", F.inline(checks))
        .groupBy("conflict", "nid", *_DEMOGRAPHIC_COLUMNS)
        .agg(F.count_distinct("value").alias("n_values"))
        .filter(F.col("n_values") > 1)
    )


def qc_same_person_many_nids(spark: SparkSession, source: str) -> DataFrame:
    """Find NIDs that match on facility, start date, birth date, sex and last pickup date.

    These likely belong to one person, who is double-counted in every report. There is one row per
    group of matching NIDs, and nulls are treated as equal.
    """
    snapshot = Snapshot(spark, source)
    last_pickups = snapshot.pickups.groupBy(*PATIENT_KEY).agg(
        F.max("datatarv").alias("max_pickup")
    )
    return (
        snapshot.with_facility(
            snapshot.patients.join(last_pickups, PATIENT_KEY, "left")
        )
        .groupBy("designacao", "datainiciotarv", *_DEMOGRAPHIC_COLUMNS, "max_pickup")
        .agg(
            F.count_distinct("nid").alias("n_nids"),
            F.min("nid").alias("first_nid"),
            F.max("nid").alias("last_nid"),
        )
        .filter(F.col("n_nids") > 1)
    )


def _build_conflict_check(conflict: str, checked_col: str) -> Column:
    """Build a struct of the conflict type, checked ``value`` and other demographics to group by."""
    demographics = {
        name: F.lit(None) if name == checked_col else name
        for name in _DEMOGRAPHIC_COLUMNS
    }
    value = F.col(checked_col).cast("string")
    return F.struct(
        *alias_columns(conflict=F.lit(conflict), **demographics, value=value)
    )
