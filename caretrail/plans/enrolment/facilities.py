"""Facility reports of enrolled and eligible patients, reconciled across two vintages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.operators.checks import require_unique
from caretrail.operators.joins import (
    RIGHT_ONLY,
    append,
    lookup,
    merge,
    merge_by_position,
)
from caretrail.plans.eligibility.three_month import (
    ELIGIBLE,
    assess_three_month_eligibility,
)
from caretrail.plans.enrolment.patients import load_current_enrolments
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sinks.versioned import VersionedTable
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import LOCATION_COLUMNS

# The two extract vintages and their reporting dates.
OLD, NEW = "old", "new"
OLD_VINTAGE_DATE = date(2019, 3, 21)
NEW_VINTAGE_DATE = date(2019, 9, 21)

FACILITY_NAME_KEY = ["designacao", "distrito"]
_REPORT_KEY = ["vintage", *LOCATION_COLUMNS]
_COUNT_COLUMNS = ["enrol3mo", "enrol6mo"]


def enrolment_facility_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    imported: str | None = None,
) -> DataFrame:
    """Export the number of patients on multi-month dispensing per vintage and facility name.

    Facilities are identified by name only, so those that share a name are aggregated together.
    """
    totals = aggregate_facility_totals(
        load_current_enrolments(Snapshot(spark, source), imported)
    )
    return Output(spark, output).write_report(
        "enrolment_facility_totals", totals, _REPORT_KEY
    )


def enrolment_vintage_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    imported: str | None = None,
) -> DataFrame:
    """Write the old facility totals, then upsert the new ones, keeping the larger counts.

    Not every site sends a complete extract each time, so neither vintage is enough by itself.
    ``found_in`` records which vintages contain the facility.
    """
    totals = materialize(
        aggregate_facility_totals(
            load_current_enrolments(Snapshot(spark, source), imported)
        )
    )
    table = Output(spark, output).versioned("enrolment_by_facility", FACILITY_NAME_KEY)
    overwrite_with_vintage(table, _filter_by_vintage(totals, OLD))
    upsert_vintage(table, _filter_by_vintage(totals, NEW))
    return table.read()


def eligible_enrolled_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    imported: str | None = None,
    old_date: date = OLD_VINTAGE_DATE,
    new_date: date = NEW_VINTAGE_DATE,
) -> DataFrame:
    """Export eligible and enrolled patient counts per facility and vintage.

    ``merge_side`` is 1 for enrolment only, 2 for eligibility only and 3 for both. ``kept`` flags
    one row per facility, preferring the old vintage if both exist.
    """
    snapshot = Snapshot(spark, source)
    totals, eligible = run_concurrently(
        spark,
        lambda: materialize(
            aggregate_facility_totals(load_current_enrolments(snapshot, imported))
        ),
        lambda: materialize(count_eligible_patients(snapshot, old_date, new_date)),
    )
    report = join_totals_with_eligible(totals, eligible)
    return Output(spark, output).write_report(
        "eligible_enrolled_merge", report, _REPORT_KEY
    )


def eligible_enrolled_final(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    imported: str | None = None,
    old_date: date = OLD_VINTAGE_DATE,
    new_date: date = NEW_VINTAGE_DATE,
) -> DataFrame:
    """Export the final facility report: the maximum eligible and enrolled counts across vintages.

    Uses a full outer join on facility name and district, so unmatched facilities have null counts
    for the missing side. The reconciled eligible counts are written to ``eligible_by_facility``.
    """
    sink = Output(spark, output)

    def write_enrolment() -> DataFrame:
        return enrolment_vintage_upsert(spark, source, sink.folder, imported=imported)

    def write_eligible_counts() -> DataFrame:
        counts = materialize(
            count_eligible_patients(Snapshot(spark, source), old_date, new_date)
        )
        return sink.write("eligible_by_facility", reconcile_eligible_counts(counts))

    enrolment, eligible = run_concurrently(
        spark, write_enrolment, write_eligible_counts
    )
    merged = merge(
        enrolment,
        eligible.withColumnRenamed("provincia", "listed_in"),
        FACILITY_NAME_KEY,
    )
    is_eligibility_only = F.col("merge_side") == RIGHT_ONLY
    province = F.when(is_eligibility_only, F.col("listed_in")).otherwise(
        F.col("provincia")
    )
    report = merged.select(
        *FACILITY_NAME_KEY,
        province.alias("provincia"),
        "hdd",
        *_COUNT_COLUMNS,
        "n_eligible",
    )
    return sink.write_report(
        "eligible_enrolled_final", report.distinct(), LOCATION_COLUMNS
    )


def aggregate_facility_totals(patients: DataFrame) -> DataFrame:
    """Sum enrolment flags per vintage and facility name, keeping the location that sorts last."""
    totals = patients.groupBy("vintage", "designacao").agg(
        F.max(F.struct("provincia", "distrito", "hdd")).alias("place"),
        *(F.sum(flag).alias(flag) for flag in _COUNT_COLUMNS),
    )
    return totals.select("vintage", "designacao", "place.*", *_COUNT_COLUMNS)


def count_eligible_patients(
    snapshot: Snapshot, old_date: date, new_date: date
) -> DataFrame:
    """Count patients eligible for three-month dispensing per vintage and facility."""
    assessed = append(
        assess_three_month_eligibility(snapshot, as_of).withColumn(
            "vintage", F.lit(vintage)
        )
        for vintage, as_of in ((OLD, old_date), (NEW, new_date))
    )
    eligible = assessed.filter(F.col("eligibility") == ELIGIBLE)
    return eligible.groupBy(*_REPORT_KEY).agg(F.count("*").alias("n_eligible"))


def overwrite_with_vintage(table: VersionedTable, totals: DataFrame) -> None:
    """Overwrite the table with one vintage's totals."""
    table.replace(_to_storage_schema(totals))


def upsert_vintage(table: VersionedTable, totals: DataFrame) -> None:
    """Upsert a vintage's totals. Existing facilities keep their location and the larger counts."""
    existing = table.read().select(*FACILITY_NAME_KEY, F.struct("*").alias("known"))
    found_in = F.col("found_in")
    merged = lookup(
        _to_storage_schema(totals), existing, FACILITY_NAME_KEY, nulls_match=True
    ).select(
        *FACILITY_NAME_KEY,
        *(
            F.nvl2("known", f"known.{name}", name).alias(name)
            for name in ("provincia", "hdd")
        ),
        *(F.greatest(f"known.{name}", name).alias(name) for name in _COUNT_COLUMNS),
        F.when(F.col("known.found_in") != found_in, "both")
        .otherwise(found_in)
        .alias("found_in"),
    )
    table.upsert(merged)


def join_totals_with_eligible(totals: DataFrame, eligible: DataFrame) -> DataFrame:
    """Join enrolled and eligible counts one-to-one, raising on duplicate keys on either side."""
    run_concurrently(
        totals.sparkSession,
        lambda: require_unique(totals, _REPORT_KEY, "the list of enrolled totals"),
        lambda: require_unique(eligible, _REPORT_KEY, "the list of eligible counts"),
    )
    is_old = F.col("vintage") == OLD
    is_preferred = is_old | ~F.bool_or(is_old).over(
        Window.partitionBy(*LOCATION_COLUMNS)
    )
    return merge(totals, eligible, _REPORT_KEY).select(
        *_REPORT_KEY,
        "hdd",
        *_COUNT_COLUMNS,
        "n_eligible",
        "merge_side",
        is_preferred.alias("kept"),
    )


def reconcile_eligible_counts(counts: DataFrame) -> DataFrame:
    """Keep the larger count of the two vintages. Duplicate join keys pair up in province order."""
    old = _filter_by_vintage(counts, OLD)
    new = _filter_by_vintage(counts, NEW)
    return merge_by_position(old, new, FACILITY_NAME_KEY, ["provincia"]).select(
        *FACILITY_NAME_KEY,
        F.coalesce("left_row", "right_row")["provincia"].alias("provincia"),
        F.greatest("left_row.n_eligible", "right_row.n_eligible").alias("n_eligible"),
    )


def _filter_by_vintage(df: DataFrame, vintage: str) -> DataFrame:
    return df.filter(F.col("vintage") == vintage)


def _to_storage_schema(totals: DataFrame) -> DataFrame:
    found_in = F.col("vintage").alias("found_in")
    return totals.select(
        *FACILITY_NAME_KEY, "provincia", "hdd", *_COUNT_COLUMNS, found_in
    )
