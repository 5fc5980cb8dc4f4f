"""Pivot each card's test history into wide tables sized to the longest history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import Cd4Unit, LabTest
from caretrail.functions.labels import cd4_severity
from caretrail.operators.reshape import (
    collect_history,
    max_history_length,
    pivot_history,
)
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import RawSnapshot

_TEST_KEY = ["nid", "dataresultado"]


def viral_load_visit_matrices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write wide tables of viral load dates and values, and return the data in long format.

    Each table has one row per card and one column per test date, so histories are easy to review.
    If a day has multiple results, the maximum is used.
    """
    viral_loads = RawSnapshot(spark, source).viral_loads
    tests = viral_loads.groupBy(*_TEST_KEY).agg(F.max("resultado").alias("resultado"))
    field_by_table = {
        "viral_load_dates": "dataresultado",
        "viral_load_values": "resultado",
    }
    return _write_matrices(tests, field_by_table, Output(spark, output))


def cd4_visit_matrices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write wide tables of CD4 dates, counts and severities, and return the data in long format.

    For multiple results per card and day, the maximum count and alphabetically last label are used.
    """
    results = RawSnapshot(spark, source).results(LabTest.CD4)
    counts = results.filter(F.col("codparametro") == Cd4Unit.COUNT)
    tests = counts.groupBy(*_TEST_KEY).agg(
        F.max("resultado").alias("resultado"),
        F.max(cd4_severity("resultado")).alias("severity"),
    )
    field_by_table = {
        "cd4_dates": "dataresultado",
        "cd4_values": "resultado",
        "cd4_severities": "severity",
    }
    return _write_matrices(tests, field_by_table, Output(spark, output))


def _write_matrices(
    tests: DataFrame, field_by_table: Mapping[str, str], sink: Output
) -> DataFrame:
    """Write one wide table per field, reusing the result of a single shuffle."""
    histories = materialize(collect_history(tests, ["nid"], "dataresultado"))
    width = max_history_length(histories)
    sink.write_all(
        {
            name: pivot_history(histories, ["nid"], field, width, prefix="test_")
            for name, field in field_by_table.items()
        }
    )
    exploded = histories.select("nid", F.posexplode("history").alias("index", "test"))
    return exploded.select(
        "nid",
        (F.col("index") + 1).alias("test_no"),
        "test.*",
        F.lit(width).alias("matrix_width"),
    )
