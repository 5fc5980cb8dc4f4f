"""Drug supply coverage: the proportion of days on which patients have drugs on hand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns
from caretrail.functions.dates import days_between
from caretrail.periods import REPORT_DATE
from caretrail.plans.attendance.punctuality import DEFAULT_SUPPLY_DAYS, pickup_days
from caretrail.plans.warehouse.load import compute_revised_dates
from caretrail.sources.snapshot import RawSnapshot
from caretrail.sources.tables import PATIENT_KEY

# No site dispenses more than six months and a week of drugs.
MAX_SUPPLY_DAYS = 187


def drug_supply_coverage(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the proportion of days covered and the longest supply gap per patient and year.

    A patient key is observed from its first pickup through ``as_of`` or an exit that no visit
    contradicts. Drugs left over from an early pickup are carried forward, but never fill an
    earlier gap. A missing or implausible supply defaults to 30 days.
    """
    snapshot = RawSnapshot(spark, source)
    exits = (
        compute_revised_dates(snapshot).select(*PATIENT_KEY, "revised_exit").dropna()
    )
    first_unobserved_day = F.date_add(F.least("revised_exit", F.lit(as_of)), 1)
    years = F.sequence(F.year("datatarv"), F.year(F.date_sub("until", 1)))

    def count_days_in_year(start_col: str) -> Column:
        year_start = F.make_date("calendar_year", F.lit(1), F.lit(1))
        start = F.greatest(start_col, year_start)
        end = F.least("until", F.add_months(year_start, 12))
        return F.greatest(days_between(start, end), F.lit(0))

    observed_days = F.sum(count_days_in_year("datatarv"))
    gap_days = count_days_in_year("runs_out")
    covered_days = observed_days - F.sum(gap_days)
    metrics = alias_columns(
        days_observed=observed_days.cast("int"),
        days_covered=covered_days.cast("int"),
        coverage=covered_days / observed_days,
        longest_gap=F.max(gap_days),
    )
    return (
        _stock_periods(snapshot.pickups.filter(F.col("datatarv") <= as_of))
        .join(exits, PATIENT_KEY, "left")
        .withColumn("until", F.least("next_pickup", first_unobserved_day))
        .withColumn("calendar_year", F.explode(years))
        .groupBy("accessfilepath", "nid", "calendar_year")
        .agg(*metrics)
    )


def is_plausible_supply() -> Column:
    """Return whether a pickup's days of supply are within the valid range."""
    return F.col("dias").between(1, MAX_SUPPLY_DAYS)


def _stock_periods(pickups: DataFrame) -> DataFrame:
    """Return each pickup day with its ``next_pickup`` and cumulative run-out date, ``runs_out``.

    Each pickup gives a lower bound for the run-out date: its own date plus all supplies from then
    on. The run-out date is the latest bound, so two running aggregates replace a day-by-day loop.
    """
    daily_pickups = pickup_days(
        pickups, F.max_by("dias", F.struct("dataproxima", "idtarv")).alias("dias")
    )
    supply = F.when(is_plausible_supply(), F.col("dias")).otherwise(DEFAULT_SUPPLY_DAYS)
    window = Window.partitionBy(*PATIENT_KEY).orderBy("datatarv")
    base_date = F.max(F.date_sub("datatarv", F.col("supplied") - supply)).over(window)
    return daily_pickups.withColumn(
        "supplied", F.sum(supply).over(window).cast("int")
    ).withColumns(
        {
            "runs_out": F.date_add(base_date, "supplied"),
            "next_pickup": F.lead("datatarv").over(window),
        }
    )
