"""Patient summary views that combine demographics and current care status."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import FIRST_PICKUP_TYPE, LabTest
from caretrail.functions.columns import alias_columns
from caretrail.functions.date_pairs import pack_date_pair, first_date, second_date
from caretrail.functions.dates import calendar_years, days_between
from caretrail.functions.labels import age_group, summary_age_band, suppression_class
from caretrail.operators.joins import lookup
from caretrail.operators.products import full_join_as_structs
from caretrail.periods import SUMMARY_CUTOFF
from caretrail.sinks.output import Output, publish_view
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import (
    CONSULT_ORDER,
    FACILITY_COLUMNS,
    GROUP_KEY,
    GROUPS,
    INTAKE_FORMS,
    MEMBERSHIPS,
    PATIENT_KEY,
    PICKUP_ORDER,
    RESULT_ORDER,
)

_CLINICAL_COLUMNS = [
    *FACILITY_COLUMNS,
    "sexo",
    "datanasc",
    "current_age",
    "age_band",
    "codproveniencia",
    "dataabertura",
    "diagnosis_to_care",
    "datainiciotarv",
    "datasaidatarv",
    "codestado",
    "first_pickup",
    "first_regimen",
    "last_pickup",
    "next_pickup",
    "last_regimen",
    "time_on_art_days",
    "last_consult",
    "next_consult",
    "first_vl",
    "first_vl_date",
    "first_vl_class",
    "recent_vl",
    "recent_vl_date",
    "recent_vl_class",
]
_FORM_COLUMNS = ["gravida", "codestadocivil", "nrfilhos", "codnivel", "codprofissao"]
_SOCIAL_COLUMNS = [
    *_FORM_COLUMNS,
    "pcr",
    "pcr_date",
    "numgaac",
    "datainscricao",
    "datasaida",
    "motivo",
    "afinidade",
    "site_first_group",
]


def patient_summary(
    spark: SparkSession, source: str, *, as_of: date = SUMMARY_CUTOFF
) -> DataFrame:
    """Publish each patient's demographics, first and last pickup, consultation and viral loads.

    ``time_on_art_days`` is the first pickup date minus the last, so it is usually negative.
    """
    return publish_view(
        "patient_summary", clinical_summary(Snapshot(spark, source), as_of)
    )


def patient_summary_social(
    spark: SparkSession, source: str, *, as_of: date = SUMMARY_CUTOFF
) -> DataFrame:
    """Publish each patient's intake forms, latest PCR result and support group memberships.

    This view is separate from the clinical summary because it has a different grain: one row per
    patient, distinct form and distinct membership.
    """
    return publish_view(
        "patient_summary_social", social_summary(Snapshot(spark, source), as_of)
    )


def patient_summary_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = SUMMARY_CUTOFF,
    date_format: str = "MM/dd/yyyy",
) -> DataFrame:
    """Export the joined clinical and social summaries, with year columns, for spreadsheets."""
    snapshot = Snapshot(spark, source)
    sink = Output(spark, output)
    extra_columns = alias_columns(
        datadiagnostico="datadiagnostico",
        enrolment_age="idade",
        enrolment_months="meses",
        last_pickup_type="last_pickup_type",
        diagnosis_year=F.year("datadiagnostico"),
        enrolment_year=F.year("dataabertura"),
        start_year=F.year("datainiciotarv"),
        first_pickup_year=F.year("first_pickup"),
    )
    care_summary = _build_care_summary(
        snapshot, _get_first_and_last_pickups(snapshot, as_of), as_of
    )
    report = lookup(social_summary(snapshot, as_of), care_summary, PATIENT_KEY).select(
        "accessfilepath", "nid", *_CLINICAL_COLUMNS, *extra_columns, *_SOCIAL_COLUMNS
    )
    sort_columns = [*PATIENT_KEY, *_SOCIAL_COLUMNS]
    return sink.write_report(
        "patient_summary_export", report, sort_columns, date_format
    )


def clinical_summary(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return one summary row per patient, based on events before ``as_of``."""
    care_summary = _build_care_summary(
        snapshot, snapshot.shared(first_and_last_pickup, as_of), as_of
    )
    return care_summary.select("accessfilepath", "nid", *_CLINICAL_COLUMNS)


def with_age(patients: DataFrame, as_of: date) -> DataFrame:
    """Add ``age``, ``age_band`` and ``age_group``, using the age reached in the reporting year."""
    df = patients.withColumn(
        "age", calendar_years("datanasc", as_of - timedelta(days=1))
    )
    return df.withColumns(
        {"age_band": summary_age_band("age"), "age_group": age_group("age")}
    )


def get_last_pickups(pickups: DataFrame, as_of: date, *extra_aggs: Column) -> DataFrame:
    """Return each patient's last pickup before ``as_of``, plus ``extra_aggs`` over all pickups."""
    before_cutoff = F.col("datatarv") < as_of
    latest = F.max(F.when(before_cutoff, F.struct(*PICKUP_ORDER, "codregime")))
    return pickups.groupBy(*PATIENT_KEY).agg(
        latest["datatarv"].alias("last_pickup"),
        latest["dataproxima"].alias("next_pickup"),
        latest["codregime"].alias("last_regimen"),
        # Use a separate aggregate so the column is pruned in jobs that do not need it.
        F.max_by("tipotarv", F.when(before_cutoff, F.struct(*PICKUP_ORDER))).alias(
            "last_pickup_type"
        ),
        *extra_aggs,
    )


def first_and_last_pickup(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return each patient's initiation pickup and their last pickup before ``as_of``."""
    return _get_first_and_last_pickups(snapshot, as_of).drop("last_pickup_type")


def get_first_and_last_viral_loads(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return each patient's first and last viral load (value, date, class) before ``as_of``."""

    def build_result_columns(name: str, viral_load: Column) -> list[Column]:
        return [
            viral_load["resultado"].alias(name),
            viral_load["dataresultado"].alias(f"{name}_date"),
            suppression_class(viral_load["resultado"]).alias(f"{name}_class"),
        ]

    result = F.struct(*RESULT_ORDER)
    return (
        snapshot.viral_loads.filter(F.col("dataresultado") < as_of)
        .groupBy(*PATIENT_KEY)
        .agg(
            *build_result_columns("first_vl", F.min(result)),
            *build_result_columns("recent_vl", F.max(result)),
        )
    )


def social_summary(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return one row per patient, distinct intake form and distinct membership.

    Join inputs are deduplicated first so that duplicates do not fan out. Skewed keys (patients
    with very many forms or memberships) are spread across tasks.
    """
    forms = snapshot.rows(INTAKE_FORMS).select(*PATIENT_KEY, *_FORM_COLUMNS).distinct()
    groups = snapshot.rows(GROUPS)
    affinities = groups.select(*GROUP_KEY, "afinidade").distinct()
    memberships = lookup(snapshot.rows(MEMBERSHIPS).distinct(), affinities, GROUP_KEY)
    sites = groups.groupBy("accessfilepath").agg(
        F.min("datainicio").alias("site_first_group")
    )
    pcr_results = _get_last_pcr_results(snapshot, as_of)
    patients = snapshot.patients.select(*PATIENT_KEY).join(
        pcr_results, PATIENT_KEY, "left"
    )
    join_inputs = {
        "patient": lookup(patients, sites, ["accessfilepath"]),
        "form": forms.dropna(subset=PATIENT_KEY),
        "membership": memberships.dropna(subset=PATIENT_KEY),
    }
    joined = full_join_as_structs(join_inputs, PATIENT_KEY).filter(
        F.isnotnull("patient")
    )
    flattened = joined.select(*PATIENT_KEY, "patient.*", "form.*", "membership.*")
    return flattened.select("accessfilepath", "nid", *_SOCIAL_COLUMNS)


def _get_last_pcr_results(snapshot: Snapshot, as_of: date) -> DataFrame:
    latest = F.max(F.struct("dataresultado", "codparametro"))
    return (
        snapshot.results(LabTest.PCR)
        .filter(F.isnotnull("codparametro") & (F.col("dataresultado") < as_of))
        .groupBy(*PATIENT_KEY)
        .agg(
            latest["codparametro"].alias("pcr"),
            latest["dataresultado"].alias("pcr_date"),
        )
    )


def _get_last_consults(snapshot: Snapshot, as_of: date) -> DataFrame:
    latest = F.max(pack_date_pair(*CONSULT_ORDER))
    return (
        snapshot.consults.filter(F.col("dataseguimento") < as_of)
        .groupBy(*PATIENT_KEY)
        .agg(
            first_date(latest).alias("last_consult"),
            second_date(latest).alias("next_consult"),
        )
    )


def _get_first_and_last_pickups(snapshot: Snapshot, as_of: date) -> DataFrame:
    is_initiation = F.col("tipotarv") == FIRST_PICKUP_TYPE
    earliest = F.min(F.when(is_initiation, F.struct(*PICKUP_ORDER, "codregime")))
    first_pickup_aggs = alias_columns(
        first_pickup=earliest["datatarv"], first_regimen=earliest["codregime"]
    )
    return get_last_pickups(snapshot.pickups, as_of, *first_pickup_aggs)


def _build_care_summary(
    snapshot: Snapshot, pickup_summary: DataFrame, as_of: date
) -> DataFrame:
    patients = (
        with_age(snapshot.patients, as_of)
        .join(pickup_summary, PATIENT_KEY, "left")
        .join(_get_last_consults(snapshot, as_of), PATIENT_KEY, "left")
        .join(get_first_and_last_viral_loads(snapshot, as_of), PATIENT_KEY, "left")
    )
    return snapshot.with_facility(patients).withColumns(
        {
            "diagnosis_to_care": days_between("datadiagnostico", "dataabertura"),
            "time_on_art_days": days_between("last_pickup", "first_pickup"),
        }
    )
