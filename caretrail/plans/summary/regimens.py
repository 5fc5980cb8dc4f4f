"""Patient counts by drug regimen."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns
from caretrail.operators.aggregates import aggregate_levels
from caretrail.operators.joins import append
from caretrail.periods import SUMMARY_CUTOFF, add_months
from caretrail.plans.summary.patients import (
    first_and_last_pickup,
    get_first_and_last_viral_loads,
    get_last_pickups,
    with_age,
)
from caretrail.sinks.output import Output, publish_view
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY

_PROFILE_COLUMNS = ["age_band", "age_group", "last_regimen", "recent_vl_class"]
_REPORT_LEVELS = {
    "district": ["provincia", "distrito", *_PROFILE_COLUMNS],
    "national": _PROFILE_COLUMNS,
}
_CHECK_LEVELS = {"province": ["provincia"], "total": []}


def last_regimen_by_year(
    spark: SparkSession, source: str, *, as_of: date = SUMMARY_CUTOFF
) -> DataFrame:
    """Publish patient counts by the year and regimen of their last pickup.

    The view shows regimen shifts over time. Patients with no pickup have a null year and regimen.
    """
    return publish_view(
        "last_regimen_by_year",
        count_patients_by_last_regimen(Snapshot(spark, source), as_of),
    )


def count_patients_by_last_regimen(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Count patients by the year and regimen of their last pickup before ``as_of``."""
    return (
        snapshot.patients.join(
            snapshot.shared(first_and_last_pickup, as_of), PATIENT_KEY, "left"
        )
        .groupBy(F.year("last_pickup").alias("pickup_year"), "last_regimen")
        .agg(F.count("*").alias("n_patients"))
    )


def regimen_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = SUMMARY_CUTOFF,
) -> DataFrame:
    """Write last quarter's district and national patient counts by regimen, age and suppression.

    A record duplicated across site files is counted once. ``n_patients`` excludes patients with a
    null regimen; ``n_nids`` includes them.
    """
    snapshot = Snapshot(spark, source)
    patients_in_quarter = (
        with_age(snapshot.patients, as_of)
        .join(_get_last_pickups_in_quarter(snapshot, as_of), PATIENT_KEY)
        .join(get_first_and_last_viral_loads(snapshot, as_of), PATIENT_KEY, "left")
    )
    dedup_key = F.struct("nid", "last_pickup", "recent_vl", "recent_vl_date")
    counts = aggregate_levels(
        snapshot.with_facility(patients_in_quarter).withColumn(
            "record", F.when(F.isnotnull("last_regimen"), dedup_key)
        ),
        "area_level",
        _REPORT_LEVELS,
        F.count_distinct("record").alias("n_patients"),
        F.count_distinct("nid").alias("n_nids"),
    )
    return Output(spark, output).write("regimen_counts", counts, "area_level")


def regimen_quality_counts(
    spark: SparkSession, source: str, *, as_of: date = SUMMARY_CUTOFF
) -> DataFrame:
    """Count cards, facilities and missing regimens per province and in total.

    These metrics show whether the input data is complete enough to publish the regimen report.
    """
    snapshot = Snapshot(spark, source)
    patients = snapshot.with_facility(
        snapshot.patients.join(
            _get_last_pickups_in_quarter(snapshot, as_of), PATIENT_KEY, "left"
        )
    )
    is_regimen_missing = F.isnotnull("last_pickup") & F.isnull("last_regimen")
    metrics = {
        "n_nids": F.count_distinct("nid"),
        "n_facilities": F.count_distinct("designacao"),
        "n_missing_regimen": F.count_distinct(F.when(is_regimen_missing, F.col("nid"))),
    }
    counts = aggregate_levels(
        patients, "area_level", _CHECK_LEVELS, *alias_columns(**metrics)
    )
    # Grouping sets return no rows for an empty snapshot, so add a zero total to make that visible.
    zero_totals = spark.range(1).select(
        *alias_columns(area_level=F.lit("total"), **dict.fromkeys(metrics, F.lit(0)))
    )
    return (
        append([counts, zero_totals])
        .groupBy("area_level", "provincia")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _get_last_pickups_in_quarter(snapshot: Snapshot, as_of: date) -> DataFrame:
    pickup_date = F.col("datatarv")
    quarter_pickups = snapshot.pickups.filter(
        (pickup_date >= add_months(as_of, -3)) & (pickup_date < as_of)
    )
    return get_last_pickups(quarter_pickups, as_of)
