"""Views of individual measurements, enriched with patient attributes.

The views keep every source row, so analysts also see duplicate, undated and orphaned records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import FIRST_PICKUP_TYPE, Cd4Unit, LabTest
from caretrail.functions.columns import case_when, alias_columns
from caretrail.operators.joins import append, lookup
from caretrail.operators.products import full_join_as_structs
from caretrail.operators.reshape import repeat_rows
from caretrail.sinks.output import publish_view
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import CONSULTS, LAB_RESULTS, PATIENT_KEY, VITAL_SIGNS

# The codes that sites use for haemoglobin and each vital sign.
HAEMOGLOBIN_CODES = ("HB", "HEMOGLOBINA", "HEMOGLOBÍNA")
VITAL_SIGN_CODES = {
    "weight": ("PESO", "PESO-CRIANÇA"),
    "height": (
        "ALTURA",
        "ESTATURA",
        "ALTURA (CM)",
        "ALTURA DA CRIANCA",
        "ALTURA-CRIANCA",
    ),
    "bmi": ("IMC",),
}

_VISIT_KEY = [*PATIENT_KEY, "visit_date"]
_MEASURES = ("alt", "bmi", "cd4")


def lab_measure_views(spark: SparkSession, source: str) -> DataFrame:
    """Publish one view per lab test and return all rows, tagged with their view name.

    The views are ``viral_load``, ``cd4_count``, ``cd4_percent``, ``haemoglobin``, ``alt`` and
    ``pcr``. They let analysts query a test without knowing the codes that sites use for it.
    """
    return _publish_views(lab_measures(RawSnapshot(spark, source)), lab_view_filters())


def vital_sign_views(spark: SparkSession, source: str) -> DataFrame:
    """Publish views of weight, height and body mass index, and return all their rows.

    The views are ``weight``, ``height`` and ``bmi``. Each covers the code variants that sites use
    for that vital sign.
    """
    return _publish_views(
        vital_signs(RawSnapshot(spark, source)), vital_sign_view_filters()
    )


def clinical_stage_view(spark: SparkSession, source: str) -> DataFrame:
    """Publish the clinical stage recorded at each consultation.

    The ``clinical_stage`` view has one row per consultation record, even if the stage is null.
    """
    return publish_view(
        "clinical_stage", get_clinical_stages(RawSnapshot(spark, source))
    )


def visit_measures(spark: SparkSession, source: str) -> DataFrame:
    """Publish liver enzyme, body mass index and CD4 count in wide format, by patient and date.

    Multiple readings on one date produce their Cartesian product. A reading with a null card
    number or date gets its own row.
    """
    return publish_view(
        "visit_measures", combine_measures_by_visit(RawSnapshot(spark, source))
    )


def lab_measures(snapshot: RawSnapshot) -> DataFrame:
    """Return the rows of all lab views, tagged with ``view_name``."""
    columns = ["codparametro", "dataresultado", "datapedido", "resultado"]
    return _build_view_rows(
        snapshot.rows(LAB_RESULTS), lab_view_filters(), columns, snapshot
    )


def vital_signs(snapshot: RawSnapshot) -> DataFrame:
    """Return the rows of all vital sign views, tagged with ``view_name``."""
    columns = ["dataobservacao", "valor"]
    return _build_view_rows(
        snapshot.rows(VITAL_SIGNS), vital_sign_view_filters(), columns, snapshot
    )


def get_clinical_stages(snapshot: RawSnapshot) -> DataFrame:
    """Return the clinical stage and patient attributes for each consultation record."""
    stages = snapshot.rows(CONSULTS).select(
        "accessfilepath", "nid", "dataseguimento", "estadiooms"
    )
    return with_patient_attributes(stages, snapshot)


def combine_measures_by_visit(snapshot: RawSnapshot) -> DataFrame:
    """Full join readings by visit, collapsing duplicates first and restoring them afterwards."""
    lab_filters = lab_view_filters()
    lab_results = snapshot.rows(LAB_RESULTS).withColumnRenamed(
        "dataresultado", "visit_date"
    )
    vitals = snapshot.rows(VITAL_SIGNS).withColumnRenamed(
        "dataobservacao", "visit_date"
    )
    lab_measure = F.when(lab_filters["alt"], "alt").when(
        lab_filters["cd4_count"], "cd4"
    )
    vital_measure = F.when(vital_sign_view_filters()["bmi"], "bmi")
    readings = append(
        [
            lab_results.select(
                *_VISIT_KEY, *alias_columns(measure=lab_measure, value="resultado")
            ),
            vitals.select(
                *_VISIT_KEY, *alias_columns(measure=vital_measure, value="valor")
            ),
        ]
    )
    has_null_key = F.isnull("nid") | F.isnull("visit_date")
    counts = (
        readings.filter(F.isnotnull("measure"))
        .groupBy(*readings.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("alone_as", F.when(has_null_key, F.col("measure")))
    )
    join_inputs = {
        name: counts.filter(F.col("measure") == name).drop("measure")
        for name in _MEASURES
    }
    joined = full_join_as_structs(join_inputs, [*_VISIT_KEY, "alone_as"]).select(
        "accessfilepath",
        "nid",
        "visit_date",
        *(F.col(f"{name}.value").alias(name) for name in join_inputs),
        prod(F.coalesce(f"{name}.copies", F.lit(1)) for name in join_inputs).alias(
            "copies"
        ),
    )
    return repeat_rows(joined, "copies")


def lab_view_filters() -> dict[str, Column]:
    """Return the filter condition for each lab view, keyed by view name."""
    test_code = F.col("codexame")
    parameter = F.col("codparametro")
    is_plain_haemoglobin = parameter.isNull() | (parameter == "HEMOGLOBINA")
    return {
        "viral_load": test_code == LabTest.VIRAL_LOAD,
        "cd4_count": (test_code == LabTest.CD4) & (parameter == Cd4Unit.COUNT),
        "cd4_percent": (test_code == LabTest.CD4) & (parameter == Cd4Unit.PERCENTAGE),
        "haemoglobin": test_code.isin(*HAEMOGLOBIN_CODES) & is_plain_haemoglobin,
        "alt": (test_code == LabTest.LIVER_ENZYME) & parameter.isNull(),
        "pcr": test_code == LabTest.PCR,
    }


def vital_sign_view_filters() -> dict[str, Column]:
    """Return the filter condition for each vital sign view, keyed by view name."""
    return {
        name: F.col("codobservacao").isin(*codes)
        for name, codes in VITAL_SIGN_CODES.items()
    }


def with_patient_attributes(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the patient's sex, birth date, enrolment age, treatment start and first pickup."""
    return lookup(df, snapshot.shared(_get_patient_attributes), PATIENT_KEY)


def _get_patient_attributes(snapshot: Snapshot) -> DataFrame:
    initiations = snapshot.pickups.filter(F.col("tipotarv") == FIRST_PICKUP_TYPE)
    first_pickups = initiations.groupBy(*PATIENT_KEY).agg(
        F.min("datatarv").alias("first_pickup")
    )
    age = F.col("idade").alias("enrolment_age")
    return snapshot.patients.join(first_pickups, PATIENT_KEY, "left").select(
        *PATIENT_KEY, "sexo", "datanasc", age, "datainiciotarv", "first_pickup"
    )


def _build_view_rows(
    df: DataFrame,
    view_filters: Mapping[str, Column],
    columns: list[str],
    snapshot: Snapshot,
) -> DataFrame:
    tagged = df.select(
        case_when((condition, name) for name, condition in view_filters.items()).alias(
            "view_name"
        ),
        "accessfilepath",
        "nid",
        *columns,
    )
    return with_patient_attributes(tagged.filter(F.isnotnull("view_name")), snapshot)


def _publish_views(df: DataFrame, view_names: Iterable[str]) -> DataFrame:
    for name in view_names:
        publish_view(name, df.filter(F.col("view_name") == name).drop("view_name"))
    return df
