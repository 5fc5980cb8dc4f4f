"""Prevalence of advanced disease at treatment initiation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import Cd4Unit, LabTest
from caretrail.functions.columns import is_true, alias_columns
from caretrail.functions.dates import days_between
from caretrail.functions.labels import SEVERE_CD4, is_advanced_stage
from caretrail.operators.joins import append, lookup
from caretrail.periods import FIRST_COHORT_DAY
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY


def advanced_disease_at_start(
    spark: SparkSession, source: str, *, days_before: int = 180, days_after: int = 30
) -> DataFrame:
    """Count patients who started treatment with advanced disease, per province and start year.

    Advanced disease is a CD4 count under 200 or clinical stage III or IV in the window around the
    start date. A persistently high rate indicates late diagnosis. The ``advanced_rate`` denominator
    is patients with either assessment; ``n_with_cd4`` shows how much it relies on staging alone.
    """
    snapshot = Snapshot(spark, source)
    cohort = snapshot.patients.filter(F.col("datainiciotarv") >= FIRST_COHORT_DAY)
    cd4_counts = snapshot.results(LabTest.CD4).filter(
        F.col("codparametro") == Cd4Unit.COUNT
    )
    cd4_columns = alias_columns(
        day="dataresultado", low_cd4=F.col("resultado") < SEVERE_CD4
    )
    stage_columns = alias_columns(
        day="dataseguimento", late_stage=is_advanced_stage("estadiooms")
    )
    assessments = append(
        df.select(*PATIENT_KEY, *columns).dropna()
        for df, columns in (
            (cd4_counts, cd4_columns),
            (snapshot.consults, stage_columns),
        )
    )

    def any_true(flag_col: str) -> Column:
        return F.bool_or(flag_col).alias(flag_col)

    baseline_flags = (
        lookup(
            assessments,
            cohort.select(*PATIENT_KEY, "datainiciotarv"),
            PATIENT_KEY,
            "inner",
        )
        .filter(days_between("datainiciotarv", "day").between(-days_before, days_after))
        .groupBy(*PATIENT_KEY)
        .agg(any_true("low_cd4"), any_true("late_stage"))
    )
    return (
        snapshot.with_facility(cohort.join(baseline_flags, PATIENT_KEY, "left"))
        .groupBy("provincia", F.year("datainiciotarv").alias("start_year"))
        .agg(
            F.count("*").alias("n_started"),
            F.count(F.coalesce("low_cd4", "late_stage")).alias("n_assessed"),
            F.count("low_cd4").alias("n_with_cd4"),
            F.count_if(is_true("low_cd4") | is_true("late_stage")).alias("n_advanced"),
        )
        .withColumn("advanced_rate", F.try_divide("n_advanced", "n_assessed"))
    )
