"""Validate laboratory results and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import LabTest
from caretrail.functions.labels import IMPLAUSIBLE_VIRAL_LOAD
from caretrail.functions.text import is_blank
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import LAB_RESULTS

USABLE = "usable"


def lab_results_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write usable laboratory rows with typed columns and quarantine the rest in raw form.

    The input is deduplicated first. Returns row counts per test, parameter and verdict, computed
    from the two written tables.
    """
    deduplicated = Snapshot(spark, source).raw(LAB_RESULTS).distinct()
    validated = LAB_RESULTS.typed_beside_stored(deduplicated).withColumn(
        "verdict", _validation_status()
    )
    is_usable = F.col("verdict") == USABLE
    usable, quarantined = Output(spark, output).write_all(
        {
            "lab_results_usable": validated.filter(is_usable).select(
                *LAB_RESULTS.columns
            ),
            "lab_results_quarantine": validated.filter(~is_usable).select(
                "stored.*", "verdict"
            ),
        }
    )
    return (
        usable.withColumn("verdict", F.lit(USABLE))
        .unionByName(LAB_RESULTS.typed(quarantined))
        .groupBy("codexame", "codparametro", "verdict")
        .agg(F.count("*").alias("n_rows"))
    )


def _validation_status() -> Column:
    value = F.col("resultado")
    # PCR tests store their result in codparametro and have no numeric value.
    is_pcr = F.col("codexame") == LabTest.PCR
    is_viral_load = F.col("codexame") == LabTest.VIRAL_LOAD
    return (
        F.when(F.isnull("dataresultado"), "undated")
        .when(is_pcr & F.isnull("codparametro"), "no_value")
        .when(is_pcr, USABLE)
        .when(is_blank("stored.resultado"), "no_value")
        .when(value.isNull(), "not_numeric")
        .when(value < 0, "below_limit")
        .when(is_viral_load & (value >= IMPLAUSIBLE_VIRAL_LOAD), "implausible")
        .otherwise(USABLE)
    )
