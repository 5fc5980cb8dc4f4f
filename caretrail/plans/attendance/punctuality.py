"""Pickup delays and adherence, measured against the appointment set at the previous pickup."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from caretrail.functions.dates import days_between
from caretrail.operators.ranking import latest_rows
from caretrail.sources.snapshot import RawSnapshot
from caretrail.sources.tables import PATIENT_KEY, PICKUP_ORDER

# Maximum days past an appointment before a pickup is late, and before care is interrupted.
ON_TIME_DAYS = 5
GRACE_DAYS = 28

# Days of supply assumed when a pickup has no next appointment date.
DEFAULT_SUPPLY_DAYS = 30

# Number of recent appointments used to assess adherence, and the output labels.
ADHERENCE_APPOINTMENTS = 6
ADHERENT = "aderiu"
NOT_ADHERENT = "nao aderiu"

# The relative rank error of the approximate percentiles is at most 1 / accuracy.
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PERCENTILE_ACCURACY = 1000


def pickup_adherence(spark: SparkSession, source: str) -> DataFrame:
    """Classify adherence by whether each of the last six pickups was at most five days late.

    On-time pickup is the only proxy for adherence in the records, and six-month dispensing
    depends on it. Returns one row per patient key with a pickup.
    """
    return adherence(RawSnapshot(spark, source).pickups)


def approx_lateness_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of days late, per site file and year.

    Delay is measured from the appointment set at the previous pickup. High percentiles show where
    patients run out of drugs even though most are on time.
    """
    delays = pickup_delays(RawSnapshot(spark, source).pickups).filter(
        F.isnotnull("delay")
    )
    estimates = F.approx_percentile(
        "delay", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return delays.groupBy(
        "accessfilepath", F.year("datatarv").alias("pickup_year")
    ).agg(
        F.count("*").alias("n_delays"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def adherence(pickups: DataFrame) -> DataFrame:
    """Classify each patient key. Adherence requires six non-null delays, all on time."""
    return _classify_adherence(_recent_pickups(pickups, PATIENT_KEY))


def adherence_and_last_pickup(pickups: DataFrame, as_of: date) -> DataFrame:
    """Compute :func:`adherence` and, in the same pass, the last ``pickup`` by ``as_of`` or null."""
    flagged = pickups.withColumn("in_time", F.col("datatarv") <= as_of)
    last_pickup = F.max(
        F.when(F.col("in_time"), F.struct(*PICKUP_ORDER, "dias"))
    ).alias("pickup")
    return _classify_adherence(
        _recent_pickups(flagged, [*PATIENT_KEY, "in_time"]), last_pickup
    )


def pickup_days(pickups: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate pickups by patient key and date, keeping the latest ``dataproxima``.

    Use this before a window to bound the partition size: however many rows a key has, at most one
    remains per calendar day. ``extra_aggs`` are additional aggregates over each day's rows.
    """
    grouped = pickups.groupBy(*PATIENT_KEY, "datatarv")
    return grouped.agg(F.max("dataproxima").alias("dataproxima"), *extra_aggs)


def pickup_delays(pickups: DataFrame) -> DataFrame:
    """Return each day's last pickup, with its ``delay`` in days past the previous appointment."""
    daily_pickups = pickup_days(
        pickups, F.max_by("dias", F.struct("dataproxima", "idtarv")).alias("dias")
    )
    appointment = F.lag("dataproxima").over(_patient_pickup_window())
    return daily_pickups.withColumn("delay", days_between(appointment, "datatarv"))


def missed_appointments(pickups: DataFrame, as_of: date) -> DataFrame:
    """Return pickups whose next appointment was missed by more than 28 days."""
    appointments = pickup_days(pickups.filter(F.col("datatarv") <= as_of)).select(
        "accessfilepath",
        "nid",
        F.col("datatarv").alias("pickup_date"),
        F.coalesce("dataproxima", F.date_add("datatarv", DEFAULT_SUPPLY_DAYS)).alias(
            "due_date"
        ),
        F.lead("datatarv").over(_patient_pickup_window()).alias("return_date"),
    )
    absence_end = F.coalesce("return_date", F.lit(as_of))
    overdue = appointments.withColumn(
        "days_overdue", days_between("due_date", absence_end)
    )
    return overdue.filter(F.col("days_overdue") > GRACE_DAYS)


def _recent_pickups(pickups: DataFrame, keys: Sequence[str]) -> DataFrame:
    deduplicated = pickups.groupBy(*keys, *PICKUP_ORDER).agg(
        F.max("dias").alias("dias")
    )
    return latest_rows(deduplicated, keys, PICKUP_ORDER, ADHERENCE_APPOINTMENTS + 1)


def _classify_adherence(recent_pickups: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Match the sort order of the upstream ranking to avoid a second sort.
    newest_first = Window.partitionBy(*PATIENT_KEY).orderBy(*map(F.desc, PICKUP_ORDER))
    is_assessed = F.row_number().over(newest_first) <= ADHERENCE_APPOINTMENTS
    delay = days_between(F.lead("dataproxima").over(newest_first), "datatarv")
    n_delays = F.count("delay")
    n_on_time = F.count_if(F.col("delay") <= ON_TIME_DAYS)
    label = F.when(n_on_time == ADHERENCE_APPOINTMENTS, ADHERENT).when(
        n_delays > 0, NOT_ADHERENT
    )
    return (
        recent_pickups.withColumn("delay", F.when(is_assessed, delay))
        .groupBy("accessfilepath", "nid")
        .agg(
            n_delays.cast("int").alias("n_delays"),
            n_on_time.cast("int").alias("n_on_time"),
            label.alias("adherence"),
            *extra_aggs,
        )
    )


def _patient_pickup_window() -> WindowSpec:
    return Window.partitionBy(*PATIENT_KEY).orderBy("datatarv")
