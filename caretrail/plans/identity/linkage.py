"""Deterministic record linkage and the resulting correction of loss-to-follow-up counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.codes import Outcome
from caretrail.concurrency import run_concurrently
from caretrail.operators.components import connected_components, link_to_smallest
from caretrail.operators.joins import lookup
from caretrail.periods import REPORT_DATE
from caretrail.plans.status.current import current_status
from caretrail.plans.status.rules import is_active
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY

_REGISTRATION_MATCH_COLUMNS = ["hdd", "datainiciotarv", "datanasc", "sexo"]


def person_linkage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the record-to-person mapping, resolving transfers and duplicate registrations.

    Records with the same birth date and sex are linked if they share the card number, or both the
    facility and the treatment start date. A person is identified by their smallest record key.
    """
    linked = link_patient_records(Snapshot(spark, source).patients)
    return Output(spark, output).write("person_linkage", linked)


def silent_transfer_correction(
    spark: SparkSession, source: str, *, evaluation_date: date = REPORT_DATE
) -> DataFrame:
    """Count, per province, patients lost to follow-up who are active or dead under another record.

    Patients often transfer without telling their site, which then reports them as lost. Record
    linkage shows how much of the reported loss is real.
    """
    snapshot = Snapshot(spark, source)
    statuses = current_status(snapshot, evaluation_date)
    persons, outcomes = run_concurrently(
        spark,
        lambda: with_person_id(snapshot.patients),
        lambda: materialize(
            statuses.select(*PATIENT_KEY, "provincia", "status", "outcome")
        ),
    )
    active, dead = F.col("active"), F.col("dead")

    def count_lost_records(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_lost")).otherwise(0))

    lost_persons = _summarize_lost_persons(outcomes.join(persons, PATIENT_KEY))
    return lost_persons.groupBy("provincia").agg(
        F.sum("n_lost").alias("n_lost"),
        count_lost_records(active).alias("active_elsewhere"),
        count_lost_records(dead & ~active).alias("dead_elsewhere"),
        count_lost_records(~dead & ~active).alias("still_lost"),
        F.count_if(~dead & ~active).alias("persons_still_lost"),
    )


def link_patient_records(patients: DataFrame) -> DataFrame:
    """Map each patient key to its person's smallest record key, record count and card count."""
    records = with_person_id(patients)
    min_key = F.min(F.struct("nid", "accessfilepath"))
    persons = records.groupBy("person").agg(
        min_key["nid"].alias("person_nid"),
        min_key["accessfilepath"].alias("person_file"),
        F.count("*").alias("n_records"),
        F.count_distinct("nid").alias("n_nids"),
    )
    return lookup(records, persons, ["person"], "inner").select(
        "accessfilepath", "nid", "person_nid", "person_file", "n_records", "n_nids"
    )


def with_person_id(patients: DataFrame) -> DataFrame:
    """Return each patient key with a ``person`` ID unique to its group of linked records.

    Records with the same card number, birth date and sex share a node, so only duplicate
    registrations become edges. This keeps the graph much smaller than the table.
    """
    disambiguator = F.when(
        F.isnull("datanasc") | F.isnull("sexo"), F.col("accessfilepath")
    )
    node = F.struct("nid", "datanasc", "sexo", disambiguator.alias("alone_in"))
    records = patients.withColumn("node", node)
    roots = connected_components(
        link_to_smallest(records, "node", _REGISTRATION_MATCH_COLUMNS)
    )
    person_id = F.coalesce("root", "node").alias("person")
    return lookup(records, roots, ["node"]).select(*PATIENT_KEY, person_id)


def _summarize_lost_persons(records: DataFrame) -> DataFrame:
    """Count lost records per person and province, flagging persons active or dead on any record."""
    outcome = F.col("outcome")
    person_window = Window.partitionBy("person")
    # Pre-aggregate so that each window partition has at most one row per province.
    per_province = records.groupBy("person", "provincia").agg(
        F.count_if(~is_active() & outcome.isin(Outcome.LOST, Outcome.ABANDONED)).alias(
            "n_lost"
        ),
        F.bool_or(is_active()).alias("active"),
        F.bool_or(outcome.eqNullSafe(Outcome.DEAD)).alias("dead"),
    )
    person_flags = {
        flag: F.bool_or(flag).over(person_window) for flag in ("active", "dead")
    }
    return per_province.withColumns(person_flags).filter(F.col("n_lost") > 0)
