"""Persist the summary views as tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import map_concurrently
from caretrail.functions.columns import alias_columns
from caretrail.operators.joins import append
from caretrail.periods import PREVIOUS_REPORT_DATE, SUMMARY_CUTOFF
from caretrail.plans.summary import measures
from caretrail.plans.summary.patients import clinical_summary, social_summary
from caretrail.plans.summary.regimens import count_patients_by_last_regimen
from caretrail.plans.summary.switches import regimen_cohort, build_regimen_comparisons
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sinks.runs import resumable_run
from caretrail.sinks.versioned import VersionedTable
from caretrail.sources.snapshot import RawSnapshot, CachingSnapshot
from caretrail.sources.tables import CLINIC_TABLES, MEDICINES, PATIENT_KEY, TRACINGS

_VIEWS_FOLDER = "summary_views"
_COUNT_COLUMNS = ["n_rows", "n_distinct_rows", "n_nids", "n_files"]
_SOURCE_TABLES = [
    table for table in CLINIC_TABLES if table not in (TRACINGS, MEDICINES)
]

# View builders keyed by view name. Views in a group share their input and are written sequentially.
_ViewBuilderGroup = dict[str, Callable[[], DataFrame]]


def summary_views_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = SUMMARY_CUTOFF,
    quarter_end: date = PREVIOUS_REPORT_DATE,
) -> DataFrame:
    """Write each of the sixteen summary views to its own table and return the manifest.

    The tables are versioned, so dashboards never see a partial write, and the manifest is written
    last. An interrupted run resumes with the unfinished views. ``quarter_end`` applies to the two
    regimen views. Use :func:`read_summary_view` to read a view without the source data.
    """
    snapshot = CachingSnapshot(spark, source)
    parameters = {
        "inputs": snapshot.fingerprint(_SOURCE_TABLES),
        "dates": [as_of, quarter_end],
    }
    with resumable_run(Output(spark, output), "summary_views_store", parameters) as run:

        def write_group(group: _ViewBuilderGroup) -> dict[str, DataFrame]:
            return {
                name: run.table(f"{_VIEWS_FOLDER}/{name}", [], builder)
                for name, builder in group.items()
            }

        written_groups = map_concurrently(
            spark, write_group, _get_view_builder_groups(snapshot, as_of, quarter_end)
        )
        views = {name: df for group in written_groups for name, df in group.items()}
        return run.table(
            f"{_VIEWS_FOLDER}/manifest", ["view_name"], lambda: _build_manifest(views)
        )


def read_summary_view(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest version of a view, or of the ``manifest``, from an output directory."""
    return VersionedTable.open(spark, f"{output}/{_VIEWS_FOLDER}/{name}").read()


def _get_view_builder_groups(
    snapshot: RawSnapshot, as_of: date, quarter_end: date
) -> list[_ViewBuilderGroup]:
    def split_by_view(
        builder: Callable[[RawSnapshot], DataFrame], view_names: list[str]
    ) -> _ViewBuilderGroup:
        get_materialized = cache(lambda: materialize(builder(snapshot)))

        def build_view(name: str) -> DataFrame:
            return get_materialized().filter(F.col("view_name") == name)

        return {name: partial(build_view, name) for name in view_names}

    get_cohort = partial(snapshot.shared, regimen_cohort, quarter_end)
    return [
        split_by_view(measures.lab_measures, list(measures.lab_view_filters())),
        split_by_view(measures.vital_signs, list(measures.vital_sign_view_filters())),
        {"patient_summary": lambda: clinical_summary(snapshot, as_of)},
        {"patient_summary_social": lambda: social_summary(snapshot, as_of)},
        {"clinical_stage_view": lambda: measures.get_clinical_stages(snapshot)},
        {"visit_measures": lambda: measures.combine_measures_by_visit(snapshot)},
        {
            "last_regimen_by_year": lambda: count_patients_by_last_regimen(
                snapshot, as_of
            )
        },
        {"regimen_switch": lambda: build_regimen_comparisons(snapshot, quarter_end)},
        {"regimen_cohort": lambda: get_cohort().drop("last_pickup")},
    ]


def _build_manifest(views: Mapping[str, DataFrame]) -> DataFrame:
    def compute_counts(name: str, df: DataFrame) -> DataFrame:
        distinct_count = df.distinct().agg(F.count("*").alias("n_distinct_rows"))
        if "nid" in df.columns:
            # Multiple distinct counts expand each row once per count, so pre-aggregate by patient.
            totals = (
                df.groupBy(*PATIENT_KEY)
                .count()
                .agg(
                    F.zeroifnull(F.sum("count")).alias("n_rows"),
                    F.count_distinct("nid").alias("n_nids"),
                    F.count_distinct("accessfilepath").alias("n_files"),
                )
            )
        else:
            totals = df.agg(F.count("*").alias("n_rows"))
        return append([distinct_count, totals]).withColumn("view_name", F.lit(name))

    counts = append(compute_counts(name, df) for name, df in views.items())
    return counts.groupBy("view_name").agg(
        *(F.max(name).alias(name) for name in _COUNT_COLUMNS)
    )
