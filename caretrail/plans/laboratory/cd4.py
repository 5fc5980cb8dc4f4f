"""Compare each card's first CD4 result with its second and last results.

Results are grouped by card across site files. Conflicting values on the same day are all reported,
since there is no way to tell which is correct. Duplicates are removed before results are paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import Cd4Unit, LabTest
from caretrail.functions.dates import calendar_months, days_between
from caretrail.functions.labels import cd4_severity
from caretrail.operators.joins import lookup
from caretrail.operators.products import full_join_as_structs
from caretrail.operators.ranking import earliest_rows_with_ties, latest_rows_with_ties
from caretrail.sources.snapshot import RawSnapshot
from caretrail.sources.tables import (
    FACILITY_COLUMNS,
    LAB_RESULTS,
    PATIENT_KEY,
    RESULT_ORDER,
)

_SERIES_KEY = ["nid", "codparametro"]


def cd4_first_last(spark: SparkSession, source: str) -> DataFrame:
    """Compare each card's first and last CD4 count and percentage. Null dates sort first.

    This measures immune recovery over the whole time in care.
    """
    rows = RawSnapshot(spark, source).rows(LAB_RESULTS)
    values = (
        rows.filter(F.isnotnull("nid") & _is_cd4())
        .select(*_SERIES_KEY, *RESULT_ORDER)
        .distinct()
    )
    first = earliest_rows_with_ties(values, _SERIES_KEY, "dataresultado").select(
        *_SERIES_KEY, *_build_result_columns("first")
    )
    last = latest_rows_with_ties(values, _SERIES_KEY, "dataresultado").select(
        *_SERIES_KEY, *_build_result_columns("last")
    )
    pairs = full_join_as_structs({"first": first, "last": last}, _SERIES_KEY)
    return pairs.select(*_SERIES_KEY, "first.*", "last.*").withColumns(
        {
            "month_diff": calendar_months("first_date", "last_date"),
            "day_diff": days_between("first_date", "last_date"),
        }
    )


def cd4_first_next(spark: SparkSession, source: str) -> DataFrame:
    """Compare each card's first and second dated CD4 result, and both with the treatment start.

    This measures the early response to treatment. The start date and facility come from the patient
    record in the same site file as the first result.
    """
    snapshot = RawSnapshot(spark, source)
    # The explicit null check lets both sides of the join below reuse one scan and one shuffle.
    results = snapshot.events(LAB_RESULTS).filter(
        _is_cd4() & F.isnotnull("codparametro")
    )
    values = results.select(*_SERIES_KEY, "accessfilepath", *RESULT_ORDER).distinct()
    earliest = earliest_rows_with_ties(values, _SERIES_KEY, "dataresultado", places=2)
    rank = F.col("place")
    first = earliest.filter(rank == 1).select(
        *_SERIES_KEY, "accessfilepath", *_build_result_columns("first")
    )
    second = (
        earliest.filter(rank == 2)
        .select(*_SERIES_KEY, *_build_result_columns("next"))
        .distinct()
    )
    patients = snapshot.patients.select(*PATIENT_KEY, "hdd", "datainiciotarv")
    first_with_facility = snapshot.with_facility(lookup(first, patients, PATIENT_KEY))
    pairs = full_join_as_structs(
        {"first": first_with_facility, "second": second}, _SERIES_KEY
    )
    return pairs.select(*_SERIES_KEY, "first.*", "second.*").select(
        *_SERIES_KEY,
        "accessfilepath",
        *FACILITY_COLUMNS,
        "datainiciotarv",
        "first_date",
        "first_result",
        "first_severity",
        "next_date",
        "next_result",
        "next_severity",
        days_between("first_date", "next_date").alias("days_first_next"),
        days_between("datainiciotarv", "first_date").alias("days_start_first"),
        days_between("datainiciotarv", "next_date").alias("days_start_next"),
    )


def _is_cd4() -> Column:
    has_known_unit = F.col("codparametro").isin(Cd4Unit.COUNT, Cd4Unit.PERCENTAGE)
    return (F.col("codexame") == LabTest.CD4) & has_known_unit


def _build_result_columns(prefix: str) -> list[Column]:
    """Return prefixed date, result and severity columns. Severity is defined for counts only."""
    severity = F.when(F.col("codparametro") == Cd4Unit.COUNT, cd4_severity("resultado"))
    return [
        F.col("dataresultado").alias(f"{prefix}_date"),
        F.col("resultado").alias(f"{prefix}_result"),
        severity.alias(f"{prefix}_severity"),
    ]
