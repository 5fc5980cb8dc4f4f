"""Eligibility for six-month dispensing: the criteria, the decision and the facility report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.codes import Cd4Unit, LabTest
from caretrail.functions.columns import any_of, is_true, alias_columns
from caretrail.functions.dates import calendar_months, calendar_years
from caretrail.functions.labels import HIGH_VIRAL_LOAD, is_advanced_stage
from caretrail.operators.joins import append
from caretrail.operators.ranking import latest_rows
from caretrail.periods import REPORT_DATE, add_months
from caretrail.plans.attendance.punctuality import ADHERENT, adherence_and_last_pickup
from caretrail.plans.status.current import current_status, compute_statuses
from caretrail.plans.status.rules import is_active
from caretrail.sinks.output import Output
from caretrail.sinks.runs import resumable_run
from caretrail.sources import tables
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import (
    FACILITY_COLUMNS,
    PATIENT_KEY,
    LOCATION_COLUMNS,
    RESULT_ORDER,
)

SOURCE_TABLES = (
    tables.PATIENTS,
    tables.FACILITIES,
    tables.PICKUPS,
    tables.CONSULTS,
    tables.LAB_RESULTS,
    tables.INTAKE_FORMS,
    tables.MEMBERSHIPS,
    tables.MEDICINES,
)

MIN_AGE = 15
MIN_MONTHS_ON_TREATMENT = 12
HIGH_CD4 = 350

# Labels as they appear in the published lists.
ELIGIBLE = "eligible"
NOT_ELIGIBLE = "not elegible"

_EXCLUSION_COLUMNS = [
    "on_isoniazid",
    "advanced_stage",
    "pregnant_or_feeding",
    "group_flag",
]
_CRITERIA_COLUMNS = [
    "accessfilepath",
    "nid",
    *FACILITY_COLUMNS,
    "age",
    "months_on_art",
    "adherence",
    *_EXCLUSION_COLUMNS,
    "suppressed",
    "cd4_last_high",
    "cd4_prior_high",
]


def six_month_criteria(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_date: date = REPORT_DATE,
) -> DataFrame:
    """Write the clinical criteria for six-month dispensing for each treated patient.

    The table holds the criteria without a decision, so a clinician can see why a patient is
    ineligible, and a rule change does not require rescanning the visits.
    """
    criteria = gather_criteria(Snapshot(spark, source), evaluation_date)
    return Output(spark, output).write("six_month_criteria", criteria)


def six_month_evidence(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_date: date = REPORT_DATE,
) -> DataFrame:
    """Write each treated patient's eligibility decisions with the supporting dates and values.

    This lets a clinician check a rejection against the patient's file. If a patient has several
    memberships or intake forms, one that excludes the patient takes precedence.
    """
    snapshot = Snapshot(spark, source)
    statuses = compute_statuses(snapshot, [evaluation_date])
    membership = F.struct(
        _has_group_membership(evaluation_date), "datainscricao", "datasaida"
    )
    form = F.struct(_is_pregnant_or_breastfeeding(), "gravida", "tipoaleitamento")
    supporting_records = append(
        [
            snapshot.rows(tables.MEMBERSHIPS).select(
                *PATIENT_KEY, membership.alias("membership")
            ),
            snapshot.rows(tables.INTAKE_FORMS).select(*PATIENT_KEY, form.alias("form")),
        ]
    )
    selected_records = supporting_records.groupBy(*PATIENT_KEY).agg(
        F.max("membership").alias("membership"), F.max("form").alias("form")
    )
    evidence = alias_columns(
        vl_date="viral_load.dataresultado",
        vl_value="viral_load.resultado",
        cd4_last_date="last_cd4.dataresultado",
        cd4_last_value="last_cd4.resultado",
        cd4_prior_date="prior_cd4.dataresultado",
        cd4_prior_value="prior_cd4.resultado",
        group_joined="membership.datainscricao",
        group_left="membership.datasaida",
        gravida="form.gravida",
        tipoaleitamento="form.tipoaleitamento",
        first_pickup="first_pickup",
        last_pickup="pickup.datatarv",
        next_pickup="pickup.dataproxima",
        last_supply="pickup.dias",
    )
    report = (
        _get_eligibility_criteria(snapshot, evaluation_date)
        .join(statuses.select(*PATIENT_KEY, "first_pickup", "status"), PATIENT_KEY)
        .join(selected_records, PATIENT_KEY, "left")
        .select(
            *_CRITERIA_COLUMNS,
            *evidence,
            "status",
            *_build_eligibility_columns(assessed=F.lit(True)),
        )
    )
    return Output(spark, output).write("six_month_evidence", report)


def six_month_eligibility(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    evaluation_date: date = REPORT_DATE,
) -> DataFrame:
    """Determine six-month dispensing eligibility under two rules and among active patients.

    Statuses, criteria and decisions are written in that order as versioned tables. An interrupted
    run resumes after the last completed table.
    """
    snapshot = Snapshot(spark, source)
    parameters = {
        "inputs": snapshot.fingerprint(SOURCE_TABLES),
        "date": evaluation_date,
    }
    with resumable_run(
        Output(spark, output), "six_month_eligibility", parameters
    ) as run:
        statuses = run.table(
            "six_month/status",
            PATIENT_KEY,
            lambda: current_status(snapshot, evaluation_date),
        )
        criteria = run.table(
            "six_month/criteria",
            PATIENT_KEY,
            lambda: gather_criteria(snapshot, evaluation_date),
        )
        return run.table(
            "six_month/eligibility",
            PATIENT_KEY,
            lambda: decide_six_month(statuses, criteria),
        )


def six_month_facility_counts(
    spark: SparkSession, source: str, *, evaluation_date: date = REPORT_DATE
) -> DataFrame:
    """Count active patients and those eligible for six-month dispensing per named facility.

    Only assessed patients are included. Facilities use the counts to order the larger supplies.
    """
    snapshot = Snapshot(spark, source)
    decisions = decide_six_month(
        current_status(snapshot, evaluation_date),
        gather_criteria(snapshot, evaluation_date),
    )
    is_eligible = F.col("rule_final") == ELIGIBLE
    return (
        decisions.filter(F.col("assessed") & F.isnotnull("designacao"))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.count_if(is_active()).alias("n_active"),
            F.count_if(~is_active()).alias("n_not_active"),
            F.count_if(is_eligible).alias("n_eligible"),
            F.count_if(~is_eligible).alias("n_not_eligible"),
        )
    )


def gather_criteria(snapshot: Snapshot, evaluation_date: date) -> DataFrame:
    """Return one row of criteria per patient with a pickup on or before ``evaluation_date``."""
    return _get_eligibility_criteria(snapshot, evaluation_date).select(
        *_CRITERIA_COLUMNS
    )


def decide_six_month(statuses: DataFrame, criteria: DataFrame) -> DataFrame:
    """Apply each eligibility rule to treated patients. For others, only ``rule_final`` is set."""
    is_treated = F.isnotnull("last_pickup")
    return statuses.join(criteria.drop(*FACILITY_COLUMNS), PATIENT_KEY, "left").select(
        "accessfilepath",
        "nid",
        *FACILITY_COLUMNS,
        "status",
        "outcome",
        is_treated.alias("assessed"),
        *_build_eligibility_columns(assessed=is_treated),
    )


def _build_eligibility_columns(assessed: Column) -> list[Column]:
    """Build the rule columns. In rule 1, two high CD4 results override any viral load. In rule 2,
    one is enough, but only if there is no viral load. The final rule is rule 2 for active patients.
    """
    is_stable = (
        (F.col("age") >= MIN_AGE)
        & (F.col("months_on_art") >= MIN_MONTHS_ON_TREATMENT)
        & (F.col("adherence") == ADHERENT)
        & ~any_of(map(F.col, _EXCLUSION_COLUMNS))
    )

    def classify(condition: Column) -> Column:
        return F.when(is_stable & condition, ELIGIBLE).otherwise(NOT_ELIGIBLE)

    last_high = F.col("cd4_last_high")
    prior_high = F.col("cd4_prior_high")
    rule_2_condition = F.coalesce("suppressed", last_high | prior_high)
    return alias_columns(
        rule_1=F.when(
            assessed, classify(F.col("suppressed") | (last_high & prior_high))
        ),
        rule_2=F.when(assessed, classify(rule_2_condition)),
        rule_final=classify(rule_2_condition & is_active()),
    )


def _get_eligibility_criteria(snapshot: Snapshot, evaluation_date: date) -> DataFrame:
    """Return treated patients with their criteria and supporting records. Joins are one-to-one."""
    attendance = adherence_and_last_pickup(snapshot.pickups, evaluation_date)
    treated_patients = (
        snapshot.patients.join(attendance.filter(F.isnotnull("pickup")), PATIENT_KEY)
        .join(_get_exclusion_flags(snapshot, evaluation_date), PATIENT_KEY, "left")
        .join(_get_latest_lab_results(snapshot, evaluation_date), PATIENT_KEY, "left")
    )
    return snapshot.with_facility(treated_patients).withColumns(
        {
            "age": calendar_years("datanasc", evaluation_date),
            "months_on_art": calendar_months("datainiciotarv", evaluation_date),
            **{flag: is_true(flag) for flag in _EXCLUSION_COLUMNS},
            "suppressed": F.col("viral_load.resultado") <= HIGH_VIRAL_LOAD,
            "cd4_last_high": F.col("last_cd4.resultado") >= HIGH_CD4,
            "cd4_prior_high": F.col("prior_cd4.resultado") >= HIGH_CD4,
        }
    )


def _is_pregnant_or_breastfeeding() -> Column:
    return is_true((F.col("gravida") == 1) | F.col("tipoaleitamento").startswith("M"))


def _has_group_membership(evaluation_date: date) -> Column:
    """Flag past as well as current members, to match the published lists."""
    return ~is_true(F.col("datasaida") > evaluation_date)


def _get_exclusion_flags(snapshot: Snapshot, evaluation_date: date) -> DataFrame:
    """Return one row of flags per patient key with any exclusion, using a single shuffle."""
    exclusions = {
        "on_isoniazid": snapshot.rows(tables.MEDICINES).filter(
            F.col("codtratamento").startswith("ISONIAZ")
            & (F.col("datatratamento") >= add_months(evaluation_date, -6))
        ),
        "advanced_stage": snapshot.all_rows(tables.CONSULTS).filter(
            is_advanced_stage("estadiooms")
        ),
        "pregnant_or_feeding": snapshot.rows(tables.INTAKE_FORMS).filter(
            _is_pregnant_or_breastfeeding()
        ),
        "group_flag": snapshot.rows(tables.MEMBERSHIPS).filter(
            _has_group_membership(evaluation_date)
        ),
    }
    flags = append(
        df.select(*PATIENT_KEY, F.lit(True).alias(flag))
        for flag, df in exclusions.items()
    )
    return flags.groupBy(*PATIENT_KEY).agg(
        *(F.bool_or(flag).alias(flag) for flag in exclusions)
    )


def _get_latest_lab_results(snapshot: Snapshot, before: date) -> DataFrame:
    """Return ``viral_load``, ``last_cd4`` and ``prior_cd4`` per patient key, in a single pass.

    A viral load is stale if the same card (``nid``) has a later test in another site file. To
    match the published lists, only CD4 results that are not recorded as counts are used.
    """
    test_code = F.col("codexame")
    result_date = F.col("dataresultado")
    is_viral_load = F.col("is_load")
    is_cd4 = (test_code == LabTest.CD4) & (F.col("codparametro") != Cd4Unit.COUNT)
    results = (
        snapshot.card_results(repeats=False)
        .withColumn("is_load", test_code == LabTest.VIRAL_LOAD)
        .filter((is_viral_load | is_cd4) & (result_date < before))
    )

    def get_latest_result(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct(*RESULT_ORDER)))

    result_aggs = alias_columns(
        viral_load=get_latest_result(
            is_viral_load & (result_date == F.col("card_tested"))
        ),
        last_cd4=get_latest_result(~is_viral_load),
        prior_cd4=get_latest_result(~is_viral_load & (F.col("recency") == 2)),
    )
    return (
        latest_rows(results, [*PATIENT_KEY, "is_load"], RESULT_ORDER, 2)
        .withColumn(
            "card_tested",
            F.max(F.when(is_viral_load, result_date)).over(Window.partitionBy("nid")),
        )
        .groupBy(*PATIENT_KEY)
        .agg(*result_aggs)
    )
