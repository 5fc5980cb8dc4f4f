"""Turnaround times for laboratory results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.codes import LabTest
from caretrail.functions.dates import days_between, fiscal_year
from caretrail.operators.joins import lookup
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY

# Results that take longer are not available at the patient's next monthly visit.
MAX_TIMELY_DAYS = 28

_GROUP_COLUMNS = ["provincia", "fiscal_year"]


def viral_load_turnaround(spark: SparkSession, source: str) -> DataFrame:
    """Report viral load turnaround, in days from request to result, per province and fiscal year.

    Slow results delay action on high viral loads. Results whose request date is missing or after
    the result date are counted in ``n_results`` only. Percentiles are exact, computed with the
    nearest-rank method from a histogram of turnaround days.
    """
    snapshot = Snapshot(spark, source)
    bin_count = F.col("n")
    provinces = snapshot.with_facility(snapshot.patients).select(
        *PATIENT_KEY, "provincia"
    )
    turnaround_days = days_between("datapedido", "dataresultado")
    group_window = Window.partitionBy(*_GROUP_COLUMNS)
    histogram = (
        lookup(
            snapshot.results(LabTest.VIRAL_LOAD, repeats=False),
            provinces,
            PATIENT_KEY,
            "inner",
        )
        .withColumn("fiscal_year", fiscal_year("dataresultado"))
        .withColumn("days", F.when(turnaround_days >= 0, turnaround_days))
        .groupBy(*_GROUP_COLUMNS, "days")
        .agg(F.count("*").alias("n_results"), F.count("days").alias("n"))
        .withColumn("n_back", F.sum(bin_count).over(group_window.orderBy("days")))
        .withColumn("n_timed", F.sum(bin_count).over(group_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("n_back") >= percent * F.col("n_timed"), F.col("days"))
        )

    n_timely = F.sum(F.when(F.col("days") <= MAX_TIMELY_DAYS, bin_count).otherwise(0))
    return histogram.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("n_results").alias("n_results"),
        F.sum(bin_count).alias("n_timed"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.try_divide(n_timely, F.sum(bin_count)).alias("timely_rate"),
    )
