"""Viral load suppression indicator and related extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.codes import LabTest
from caretrail.functions.dates import calendar_months, calendar_years
from caretrail.functions.labels import HIGH_VIRAL_LOAD, NOT_FAILED, failure_class
from caretrail.operators.aggregates import aggregate_levels
from caretrail.operators.joins import lookup
from caretrail.operators.ranking import latest_rows
from caretrail.operators.statistics import describe_counts
from caretrail.periods import REPORT_DATE, add_months
from caretrail.plans.status.current import current_status
from caretrail.plans.status.rules import is_active
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, PATIENT_KEY, RESULT_ORDER

# Calendar months on treatment before a viral load reliably reflects treatment response.
MIN_MONTHS_ON_TREATMENT = 3

_AREA_LEVELS = {
    "facility": ["provincia", "distrito", "hdd"],
    "district": ["provincia", "distrito"],
    "province": ["provincia"],
    "total": [],
}


def viral_load_suppression(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    creation_date: date = REPORT_DATE,
) -> DataFrame:
    """Write the suppression indicator: the latest viral load per NID, if from the past year.

    Only patients with at least three months of treatment are included. A viral load of 1000 or
    more is classified as ``FAILED``.
    """
    indicator = compute_suppression_indicator(Snapshot(spark, source), creation_date)
    return Output(spark, output).write("viral_load_suppression", indicator)


def viral_load_year_statuses(
    spark: SparkSession, source: str, *, year_end: date = date(2019, 6, 21)
) -> DataFrame:
    """Return the distinct viral load statuses of each patient on treatment in a reporting year.

    Unlike the suppression indicator, this uses all tests, so a patient with both a failed and a
    suppressed result has two rows.
    """
    snapshot = Snapshot(spark, source)
    results_in_year = get_numeric_viral_loads(snapshot).filter(
        _is_in_year_ending(year_end)
    )
    statuses = results_in_year.select(*PATIENT_KEY, _vl_status()).distinct()
    return _join_established_patients(statuses, snapshot, year_end).select(
        "accessfilepath", "nid", "vl_status", *FACILITY_COLUMNS, "sexo", "months_on_art"
    )


def viral_load_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a dashboard extract of viral load dates per NID, with test number and status.

    Results are combined across site files. A date with both a failed and a suppressed result has
    two rows with the same ``test_no``.
    """
    nid_window = Window.partitionBy("nid").orderBy("dataresultado")
    history = (
        get_numeric_viral_loads(Snapshot(spark, source))
        .select("nid", "dataresultado", _vl_status())
        .distinct()
        .withColumn("test_no", F.dense_rank().over(nid_window))
    )
    return Output(spark, output).write("viral_load_history", history)


def viral_load_cascade(
    spark: SparkSession, source: str, *, evaluation_date: date = REPORT_DATE
) -> DataFrame:
    """Count active, tested and suppressed patients, rolled up from facility to national level.

    ``suppression_rate`` is unreliable where ``coverage`` (the share tested in the past year) is
    low, so both are reported.
    """
    snapshot = Snapshot(spark, source)
    active = current_status(snapshot, evaluation_date).filter(is_active())
    tested = compute_suppression_indicator(snapshot, evaluation_date).select(
        *PATIENT_KEY, "vl_status"
    )
    counts = aggregate_levels(
        active.join(tested, PATIENT_KEY, "left"),
        "area_level",
        _AREA_LEVELS,
        F.count("*").alias("n_active"),
        F.count("vl_status").alias("n_tested"),
        F.count_if(F.col("vl_status") == NOT_FAILED).alias("n_suppressed"),
    )
    return counts.withColumns(
        {
            "coverage": F.col("n_tested") / F.col("n_active"),
            "suppression_rate": F.try_divide("n_suppressed", "n_tested"),
        }
    )


def suppressed_tests_statistics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return yearly statistics of suppressed test counts across sites and five-year age bands.

    The underlying counts per year, site and age band are also written as CSV.
    """
    cells = suppressed_test_cells(Snapshot(spark, source))
    written_cells = Output(spark, output).write_csv("suppressed_test_cells", cells)
    return describe_counts(written_cells, ["ano"], "x").withColumnRenamed(
        "n", "n_cells"
    )


def compute_suppression_indicator(snapshot: Snapshot, creation_date: date) -> DataFrame:
    """Return at most one row per NID, based on its latest numeric viral load across site files.

    The latest result is selected before the end-date filter, so an NID with a result after
    ``creation_date`` is excluded.
    """
    viral_loads = get_numeric_viral_loads(snapshot).filter(
        _is_since_year_before(creation_date)
    )
    latest = latest_rows(viral_loads, ["nid"], [*RESULT_ORDER, "accessfilepath"], 1)
    latest_in_period = latest.filter(F.col("dataresultado") <= creation_date)
    return _join_established_patients(latest_in_period, snapshot, creation_date).select(
        "nid",
        "accessfilepath",
        *FACILITY_COLUMNS,
        "sexo",
        "datainiciotarv",
        "months_on_art",
        "dataresultado",
        _vl_status(),
    )


def suppressed_test_cells(snapshot: Snapshot) -> DataFrame:
    """Count suppressed tests (``x``) per year (``ano``), site file and five-year age band."""
    viral_loads = snapshot.results(LabTest.VIRAL_LOAD, repeats=False).filter(
        F.isnotnull("resultado")
    )
    tests = lookup(
        viral_loads,
        snapshot.patients.select(*PATIENT_KEY, "datanasc"),
        PATIENT_KEY,
        "inner",
    )
    age_interval = F.floor(calendar_years("datanasc", "dataresultado") / 5).cast("int")
    grouped = tests.groupBy(
        F.year("dataresultado").alias("ano"),
        "accessfilepath",
        age_interval.alias("age_interval"),
    )
    return grouped.agg(F.count_if(F.col("resultado") < HIGH_VIRAL_LOAD).alias("x"))


def get_numeric_viral_loads(snapshot: Snapshot) -> DataFrame:
    """Return numeric viral loads for all NIDs. Negative values mean below the detection limit."""
    is_viral_load = F.col("codexame") == LabTest.VIRAL_LOAD
    return snapshot.card_results().filter(is_viral_load & F.isnotnull("resultado"))


def _vl_status() -> Column:
    return failure_class("resultado").alias("vl_status")


def _is_since_year_before(end_date: date) -> Column:
    return F.col("dataresultado") >= add_months(end_date, -12)


def _is_in_year_ending(end_date: date) -> Column:
    return _is_since_year_before(end_date) & (F.col("dataresultado") <= end_date)


def _join_established_patients(
    df: DataFrame, snapshot: Snapshot, as_of: date
) -> DataFrame:
    patients = snapshot.patients.withColumn(
        "months_on_art", calendar_months("datainiciotarv", as_of)
    )
    established = patients.filter(F.col("months_on_art") >= MIN_MONTHS_ON_TREATMENT)
    return snapshot.with_facility(established.join(df, PATIENT_KEY))
