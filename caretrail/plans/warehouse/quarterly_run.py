"""Build the main quarterly datasets from one snapshot in a single resumable run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.operators.joins import append
from caretrail.periods import REPORT_DATE, first_of_next_month
from caretrail.plans.eligibility.six_month import (
    SOURCE_TABLES,
    decide_six_month,
    gather_criteria,
)
from caretrail.plans.laboratory.viral_load import compute_suppression_indicator
from caretrail.plans.retention.cohorts import build_standard_cohorts
from caretrail.plans.status.current import current_status
from caretrail.plans.summary.patients import clinical_summary
from caretrail.sinks.output import Output
from caretrail.sinks.runs import Run, resumable_run
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY


def quarterly_datasets_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    report_date: date = REPORT_DATE,
    summary_as_of: date | None = None,
) -> DataFrame:
    """Write the seven main quarterly datasets under ``quarterly/`` and return their manifest.

    Each is a versioned table, committed only after it is fully written and passes a key uniqueness
    check. The manifest is written last. Restarting an interrupted run with the same arguments and
    unchanged sources builds only the unfinished datasets. ``summary_as_of`` defaults to the first
    day of the month after ``report_date``.
    """
    snapshot = Snapshot(spark, source)
    snapshot.require(SOURCE_TABLES)
    as_of = summary_as_of or first_of_next_month(report_date)
    parameters = {
        "inputs": snapshot.fingerprint(SOURCE_TABLES),
        "dates": [report_date, as_of],
    }
    with resumable_run(
        Output(spark, output), "quarterly_datasets_run", parameters
    ) as run:
        pipeline = _QuarterlyPipeline(run, snapshot, report_date, as_of)
        run_concurrently(
            spark,
            pipeline.status,
            pipeline.retention,
            pipeline.summary,
            pipeline.suppression,
        )
        return run.table(
            "quarterly/manifest", ["dataset_name"], lambda: manifest(pipeline.datasets)
        )


def manifest(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of counts per dataset, including empty datasets."""
    counts = [
        F.count("*").alias("n_rows"),
        F.count_distinct("nid").alias("n_nids"),
        F.count_distinct("accessfilepath").alias("n_files"),
        F.count_if(F.isnull("provincia")).alias("n_without_province"),
    ]
    return append(
        rows.agg(F.lit(name).alias("dataset_name"), *counts)
        for name, rows in datasets.items()
    )


@dataclass
class _QuarterlyPipeline:
    """Independent branches of the quarterly run. Datasets that share an input share a branch."""

    run: Run
    snapshot: Snapshot
    report_date: date
    summary_as_of: date
    datasets: dict[str, DataFrame] = field(default_factory=dict)

    def status(self) -> None:
        snapshot = self.snapshot
        report_date = self.report_date
        statuses = self._publish(
            "active_status", lambda: current_status(snapshot, report_date)
        )
        self._publish(
            "six_month_eligibility",
            lambda: decide_six_month(statuses, gather_criteria(snapshot, report_date)),
        )

    def retention(self) -> None:
        self._publish("retention_1m", lambda: self._cohorts[1])
        self._publish("retention_3m", lambda: self._cohorts[3])
        self._publish("retention_12m", lambda: self._cohorts[12])

    def summary(self) -> None:
        snapshot = self.snapshot
        as_of = self.summary_as_of
        self._publish("patient_summary", lambda: clinical_summary(snapshot, as_of))

    def suppression(self) -> None:
        snapshot = self.snapshot
        report_date = self.report_date
        self._publish(
            "viral_load_suppression",
            lambda: compute_suppression_indicator(snapshot, report_date),
            key=["nid"],
        )

    @cached_property
    def _cohorts(self) -> dict[int, DataFrame]:
        return build_standard_cohorts(self.snapshot, self.report_date)

    def _publish(
        self,
        name: str,
        build: Callable[[], DataFrame],
        key: Sequence[str] = PATIENT_KEY,
    ) -> DataFrame:
        self.datasets[name] = self.run.table(f"quarterly/{name}", key, build)
        return self.datasets[name]
