"""Patient-level extracts: treatment starts, time from diagnosis, and reasons for absence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns, recode
from caretrail.functions.dates import (
    calendar_months,
    calendar_years,
    days_between,
    fiscal_quarter,
    fiscal_year,
)
from caretrail.functions.labels import ABSENCE_REASONS
from caretrail.operators.joins import lookup
from caretrail.periods import EVALUATION_START
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, PATIENT_KEY, TRACINGS


def treatment_starts(
    spark: SparkSession, source: str, *, first_year: int = 2015
) -> DataFrame:
    """Return patients at known facilities who started treatment in or after ``first_year``.

    Aggregate the result by province and year to measure programme growth.
    """
    snapshot = Snapshot(spark, source)
    cohort = snapshot.patients.filter(F.year("datainiciotarv") >= first_year)
    return snapshot.with_facility(cohort, "inner").select(
        "accessfilepath",
        "nid",
        "provincia",
        F.year("datainiciotarv").alias("start_year"),
    )


def diagnosis_to_treatment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_date: date = EVALUATION_START,
) -> DataFrame:
    """Write each patient's days from diagnosis to treatment, partitioned by province.

    The extract shows whether treatment starts at diagnosis. Patients who have not started are
    included with a null ``days_to_start``.
    """
    snapshot = Snapshot(spark, source)
    diagnosed = snapshot.with_facility(snapshot.patients).filter(
        (F.col("datadiagnostico") >= first_date) & F.isnotnull("provincia")
    )
    treatment_delays = diagnosed.select(
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        "sexo",
        "idade",
        "datanasc",
        "datadiagnostico",
        "datainiciotarv",
        days_between("datadiagnostico", "datainiciotarv").alias("days_to_start"),
    )
    return Output(spark, output).write_extracts(
        "diagnosis_to_treatment", treatment_delays, "provincia"
    )


def lost_patient_reasons(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_fiscal_year: int = 2018,
    last_fiscal_year: int = 2019,
) -> DataFrame:
    """Write traced absences with an English reason label, quarter, age and time on treatment.

    There is one row per tracing record of a known patient whose absence began in the given fiscal
    years. Reasons that are not on the tracing form map to null.
    """
    snapshot = RawSnapshot(spark, source)
    absence_date_col = "datacomecoufaltar"
    in_period = fiscal_year(absence_date_col).between(
        first_fiscal_year, last_fiscal_year
    )
    absences = snapshot.events(TRACINGS).filter(in_period)
    enriched_absences = snapshot.with_facility(
        lookup(absences, snapshot.patients, PATIENT_KEY, "inner")
    )
    derived_columns = alias_columns(
        fiscal_quarter=fiscal_quarter(absence_date_col),
        age=calendar_years("datanasc", absence_date_col),
        months_on_art=calendar_months("datainiciotarv", absence_date_col),
        reason=recode("codmotivoabandono", ABSENCE_REASONS),
    )
    reasons = enriched_absences.select(
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        "sexo",
        absence_date_col,
        *derived_columns,
        "codreferencia",
    )
    return Output(spark, output).write("lost_patient_reasons", reasons)
