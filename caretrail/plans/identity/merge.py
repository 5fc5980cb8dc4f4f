"""Merge linked records across cards and site files into one record and history per person."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.functions.columns import is_true, alias_columns
from caretrail.operators.checks import require_same_count
from caretrail.operators.partitions import repartition_by_row_count
from caretrail.periods import REPORT_DATE
from caretrail.plans.identity.linkage import link_patient_records
from caretrail.scratch import materialize, materialized
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import CONSULTS, PATIENT_KEY, PICKUPS, Table

# Patient keys with more stored visits than this are salted (by ``part``) to reduce task skew.
VISITS_PER_PART = 20_000

_PERSON_KEY = ["person_nid", "person_file"]
_PARTITION_KEY = [*PATIENT_KEY, "part"]

# Output columns of a visit. Deduplication keeps each day's maximum, ordered by these columns.
_PICKUP_COLUMNS = [
    "dataproxima",
    "accessfilepath",
    "idtarv",
    "nid",
    "hdd",
    "dias",
    "codregime",
]
_CONSULT_COLUMNS = ["dataproximaconsulta", "accessfilepath", "nid", "hdd", "estadiooms"]


def person_records_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Merge each person's records and visits, so that transfers and duplicate entries count once.

    One pickup and one consultation per person and day are written to ``person_pickups`` and
    ``person_consults`` with their source record key. ``persons`` has the facility of the latest
    pickup, the earliest start, and the latest exit unless a visit under any record follows it.
    """
    snapshot = Snapshot(spark, source)
    sink = Output(spark, output)
    linked_records = materialize(
        link_patient_records(snapshot.patients).join(snapshot.patients, PATIENT_KEY)
    )

    def merge_visits(table: Table, columns: Sequence[str], name: str) -> DataFrame:
        date_column = table.event_date
        observation = Observation()
        visits = _get_person_visits(snapshot, table, linked_records).filter(
            F.col(date_column) <= as_of
        )
        observed = (
            visits.select(*_PERSON_KEY, date_column, *columns, "part", "whole")
            .observe(observation, F.count("*").alias("n_pooled"))
            .withColumn("n_dropped", F.lit(0))
        )
        # Most persons have one unsalted record, so they are deduplicated without another shuffle.
        with materialized(
            one_per_day(observed, date_column, columns, [*_PARTITION_KEY, "whole"])
        ) as daily_visits:
            merged = one_per_day(
                daily_visits.filter(~F.col("whole")), date_column, columns
            )
            deduplicated = sink.write(
                name, merged.union(daily_visits.filter("whole").select(merged.columns))
            )
        n_accounted = deduplicated.agg(
            F.count("*") + F.zeroifnull(F.sum("n_dropped"))
        ).first()[0]
        # Spark may optimize the observation away if the plan turns out to be empty.
        n_input = observation.get["n_pooled"] if n_accounted else visits.count()
        require_same_count(n_input, n_accounted, f"merging {name}")
        return deduplicated

    pickups, consults = run_concurrently(
        spark,
        lambda: merge_visits(PICKUPS, _PICKUP_COLUMNS, "person_pickups"),
        lambda: merge_visits(CONSULTS, _CONSULT_COLUMNS, "person_consults"),
    )
    return sink.write(
        "persons", _merge_person_records(linked_records, pickups, consults, as_of)
    )


def one_per_day(
    visits: DataFrame, day: str, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate visits per person and day, keeping the maximum ordered by ``columns``.

    Dropped visits are added to ``n_dropped``. Visits that differ in the ``within`` columns are
    grouped separately, for a later call to merge.
    """
    sort_key = F.struct(*(name for name in columns if name not in within))
    daily_visits = visits.groupBy(*within, *_PERSON_KEY, day).agg(
        F.max(sort_key).alias("kept"),
        (F.sum("n_dropped") + F.count("*") - 1).alias("n_dropped"),
    )
    return daily_visits.select(*within, *_PERSON_KEY, day, "kept.*", "n_dropped")


def _get_person_visits(
    snapshot: Snapshot, table: Table, linked_records: DataFrame
) -> DataFrame:
    """Return distinct visits with their person key, salt (``part``) and ``whole`` flag.

    ``whole`` is true if the person has a single, unsalted record. One shuffle on the salted key is
    reused for deduplication, the join and any later grouping that includes that key.
    """
    n_parts = F.coalesce("n_parts", F.lit(1))
    part_counts = (
        snapshot.rows(table)
        .groupBy(*PATIENT_KEY)
        .agg(F.ceil(F.count("*") / VISITS_PER_PART).alias("n_parts"))
    )
    skewed_keys = F.broadcast(materialize(part_counts.filter(n_parts > 1)))

    def salt_and_repartition(raw_df: DataFrame) -> DataFrame:
        joined = raw_df.filter(F.isnotnull("nid")).join(
            skewed_keys, PATIENT_KEY, "left"
        )
        salt = F.pmod(F.xxhash64(*raw_df.columns), n_parts).alias("part")
        return repartition_by_row_count(
            joined.select(*raw_df.columns, salt), _PARTITION_KEY
        )

    salted_records = linked_records.join(skewed_keys, PATIENT_KEY, "left").select(
        *PATIENT_KEY,
        *_PERSON_KEY,
        "hdd",
        F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"),
        (F.col("n_records") * n_parts == 1).alias("whole"),
    )
    visits = snapshot.events(table, repeats=False, arrange=salt_and_repartition)
    return visits.join(salted_records.hint("shuffle_hash"), _PARTITION_KEY)


def _merge_person_records(
    linked_records: DataFrame, pickups: DataFrame, consults: DataFrame, as_of: date
) -> DataFrame:
    past_exit = F.when(
        F.col("datasaidatarv") <= as_of, F.struct("datasaidatarv", "codestado")
    )
    record_summary = linked_records.groupBy(*_PERSON_KEY).agg(
        F.count("*").alias("n_records"),
        F.min_by("hdd", F.struct(*PATIENT_KEY)).alias("first_hdd"),
        F.min("datainiciotarv").alias("datainiciotarv"),
        F.max(past_exit).alias("exit"),
    )
    previous_hdd = F.lag("hdd").over(
        Window.partitionBy(*_PERSON_KEY).orderBy("datatarv")
    )
    pickup_summary = (
        pickups.withColumn("moved", F.col("hdd") != previous_hdd)
        .groupBy(*_PERSON_KEY)
        .agg(
            F.count("*").alias("n_pickups"),
            F.count_if("moved").alias("n_moves"),
            F.min("datatarv").alias("first_pickup"),
            F.max(F.struct("datatarv", "hdd")).alias("pickup"),
        )
    )
    consult_summary = consults.groupBy(*_PERSON_KEY).agg(
        F.count("*").alias("n_consults"), F.max("dataseguimento").alias("last_consult")
    )
    last_visit = F.greatest("pickup.datatarv", "last_consult")
    effective_exit = F.when(
        ~is_true(last_visit > F.col("exit.datasaidatarv")), F.col("exit")
    )
    merged_columns = alias_columns(
        hdd=F.when(F.isnull("pickup"), F.col("first_hdd")).otherwise(
            F.col("pickup.hdd")
        ),
        revised_start=F.least("datainiciotarv", "first_pickup"),
        last_visit=last_visit,
        revised_exit=effective_exit["datasaidatarv"],
        codestado=effective_exit["codestado"],
        **{name: F.zeroifnull(name) for name in ("n_pickups", "n_consults", "n_moves")},
    )
    persons = record_summary.join(pickup_summary, _PERSON_KEY, "left").join(
        consult_summary, _PERSON_KEY, "left"
    )
    return persons.select(*_PERSON_KEY, "n_records", *merged_columns)
