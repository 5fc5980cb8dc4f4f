"""Dispensing volumes by location, multi-month dispensing uptake and patients served."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import bit_mask
from caretrail.functions.labels import pickup_type
from caretrail.operators.aggregates import aggregate_levels
from caretrail.operators.checks import require_same_count
from caretrail.periods import EVALUATION_START
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import PATIENT_KEY, PICKUPS

# Sketches of 2^14 registers have a standard error of 0.8%.
HLL_PRECISION = 14

_DISTRICT_KEY = ["provincia", "distrito"]
_GROUPING_SETS = {
    "site_year": ["accessfilepath", "pickup_year"],
    "site": ["accessfilepath"],
    "year": ["pickup_year"],
    "total": [],
}


def dispensing_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_date: date = EVALUATION_START,
) -> DataFrame:
    """Write counts of one-, three- and six-month pickups per district and month.

    The classified pickups are also written, partitioned by province. A site file that serves two
    districts is counted in both, because pickup records do not identify the facility.
    """
    sink = Output(spark, output)
    input_metrics = Observation()
    dispensings = get_district_dispensings(RawSnapshot(spark, source), first_date)
    observed = dispensings.observe(input_metrics, F.count("*").alias("n_rows"))
    written_pickups = sink.write_extracts(
        "classified_pickups", classified(observed), "provincia"
    )
    require_same_count(
        input_metrics.get["n_rows"], written_pickups.count(), "classifying pickups"
    )
    counts = _aggregate_monthly(
        written_pickups, F.count_distinct("nid").alias("n_nids")
    )
    return sink.write("dispensing_counts", counts)


def qc_dispensing_reconciliation(
    spark: SparkSession, source: str, *, first_date: date = EVALUATION_START
) -> DataFrame:
    """Reconcile each district's raw pickup row count with the dispensing report.

    ``date_share`` is the fraction of the count that would remain if the report counted distinct
    dates instead of pickups.
    """
    dispensings = classified(
        get_district_dispensings(RawSnapshot(spark, source), first_date)
    )
    report = _aggregate_monthly(dispensings, F.sum("stored_rows").alias("n_rows"))
    n_rows = F.sum("n_rows")
    n_pickups = F.sum("n_pickups")
    n_dates = F.sum("n_dates")
    return report.groupBy(*_DISTRICT_KEY).agg(
        n_rows.alias("raw_rows"),
        n_pickups.alias("reported_pickups"),
        n_dates.alias("reported_dates"),
        (n_rows - n_pickups).alias("merged_rows"),
        (n_dates / n_pickups).alias("date_share"),
    )


def approx_patients_served(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct NIDs served per site, per year and overall.

    One HyperLogLog sketch is written per site and year. Rollups are unions of those sketches.
    """
    pickups = RawSnapshot(spark, source).pickups
    sketches = pickups.groupBy(
        "accessfilepath", F.year("datatarv").alias("pickup_year")
    ).agg(
        # Hash the NID first because HLL sketches ignore empty strings.
        F.hll_sketch_agg(F.xxhash64("nid"), HLL_PRECISION).alias("sketch")
    )
    return estimate_patients_served(
        Output(spark, output).write("patients_served_sketches", sketches)
    )


def estimate_patients_served(sketches: DataFrame) -> DataFrame:
    """Estimate distinct NIDs for each grouping set from site-year sketches of one or more runs."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_nids")
    return aggregate_levels(sketches, "breakdown", _GROUPING_SETS, estimate)


def get_district_dispensings(snapshot: Snapshot, first_date: date) -> DataFrame:
    """Return each district's pickups, deduplicated by patient, date and days of supply."""
    districts = snapshot.facilities("accessfilepath", *_DISTRICT_KEY).filter(
        F.isnotnull("provincia")
    )
    return (
        snapshot.dated(PICKUPS)
        .filter(F.col("datatarv") >= first_date)
        .groupBy(*PATIENT_KEY, "datatarv", "dias")
        .agg(F.count("*").alias("stored_rows"))
        .join(districts.distinct(), "accessfilepath")
    )


def classified(dispensings: DataFrame) -> DataFrame:
    """Add pickup year, month and type (supply duration) columns."""
    return dispensings.withColumns(
        {
            "pickup_year": F.year("datatarv"),
            "pickup_month": F.month("datatarv"),
            "pickup_type": pickup_type("dias"),
        }
    )


def _aggregate_monthly(dispensings: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Track days of the month in an integer bitmask to avoid a second distinct aggregation.
    day_mask = F.bit_or(bit_mask(F.dayofmonth("datatarv")))
    return dispensings.groupBy(
        *_DISTRICT_KEY, "pickup_year", "pickup_month", "pickup_type"
    ).agg(
        F.count("*").alias("n_pickups"),
        F.bit_count(day_mask).cast("long").alias("n_dates"),
        *extra_aggs,
    )
