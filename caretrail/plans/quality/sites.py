"""Data quality checks per site file, facility and partner organisation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import is_true
from caretrail.functions.dates import month_starts
from caretrail.periods import EVALUATION_START, REPORT_DATE
from caretrail.plans.retention.full_history import build_full_history_cohort
from caretrail.sinks.output import EXTRACT_FOLDER, Output
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import (
    FACILITY_COLUMNS,
    FACILITY_KEY,
    PICKUPS,
    LOCATION_COLUMNS,
)

# Length of the facility ID prefix that identifies the partner organisation.
PARTNER_PREFIX_LENGTH = 3

# Number of most recent complete months averaged to get a site's baseline pickup count.
BASELINE_MONTHS = 6

_PARTNER_EXTRACTS_TABLE = "retention_by_partner"


def qc_partner_extracts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one retention extract per partner and return patient counts by partner and outcome.

    Each partner reviews the rows for its own sites. :func:`fetch_partner_rows` reads them back.
    """
    partner = F.upper(F.substring("hdd", 1, PARTNER_PREFIX_LENGTH))
    cohort = build_full_history_cohort(RawSnapshot(spark, source)).withColumn(
        "partner", partner
    )
    extracts = Output(spark, output).write_extracts(
        _PARTNER_EXTRACTS_TABLE, cohort, "partner"
    )
    return extracts.groupBy("partner", "outcome").agg(F.count("*").alias("n_patients"))


def fetch_partner_rows(spark: SparkSession, output: str, prefix: str) -> DataFrame:
    """Read the extract rows whose facility ID starts with ``prefix`` (case-insensitive).

    Partition pruning limits the scan to partners that can match.
    """
    upper_prefix = prefix.upper()
    extracts = Output(spark, output).read_extracts(_PARTNER_EXTRACTS_TABLE)
    partition_filter = F.col(EXTRACT_FOLDER).startswith(
        upper_prefix[:PARTNER_PREFIX_LENGTH]
    )
    return extracts.filter(
        partition_filter & F.upper("hdd").startswith(upper_prefix)
    ).drop(EXTRACT_FOLDER)


def qc_facility_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report where joining on facility ID alone would duplicate patients or assign wrong locations.

    Stale copies of site files have different attributes for some facilities. ``extra_rows`` is the
    number of rows that the join fan-out would add to a report.
    """
    snapshot = Snapshot(spark, source)
    listed_facilities = snapshot.facilities(*FACILITY_KEY).withColumn(
        "listed", F.lit(True)
    )
    counts_by_id = (
        snapshot.facilities(*FACILITY_COLUMNS)
        .groupBy("hdd")
        .agg(
            F.count("*").alias("n_id_matches"),
            F.count_distinct(F.struct(*LOCATION_COLUMNS)).alias("n_descriptions"),
        )
    )
    n_extra_descriptions = F.greatest(F.col("n_descriptions") - 1, F.lit(0))
    return (
        snapshot.patients.groupBy(*FACILITY_KEY)
        .agg(F.count("*").alias("n_patients"))
        .join(listed_facilities, FACILITY_KEY, "left")
        .join(counts_by_id, "hdd", "left")
        .fillna({"listed": False, "n_id_matches": 0, "n_descriptions": 0})
        .select(
            "accessfilepath",
            "hdd",
            "n_patients",
            "listed",
            "n_id_matches",
            "n_descriptions",
            (F.col("n_patients") * n_extra_descriptions).alias("extra_rows"),
        )
    )


def qc_unlisted_facilities(spark: SparkSession, source: str) -> DataFrame:
    """Return candidate locations for patients whose facility is missing from their site file.

    The facility ID is looked up across all site files. Each patient has one row per distinct
    match, or one row with null location columns if there is no match.
    """
    snapshot = Snapshot(spark, source)
    unmatched = snapshot.patients.join(
        snapshot.facilities(*FACILITY_KEY), FACILITY_KEY, "left_anti"
    )
    return snapshot.with_facility_by_id(unmatched).select(
        "accessfilepath", "nid", *FACILITY_COLUMNS
    )


def site_reporting_gaps(
    spark: SparkSession,
    source: str,
    *,
    first_date: date = EVALUATION_START,
    last_date: date = REPORT_DATE,
) -> DataFrame:
    """Count pickup rows per site file and calendar month, and flag likely reporting gaps.

    If a site stops entering data, all its patients appear lost to follow-up. A month is a gap if
    its row count is under half the baseline and, to allow for variation at small sites, more than
    three standard deviations below it. The baseline draws on the site's full history, excluding
    gaps and empty months, so an outage stays flagged for its whole duration, even if it began
    before ``first_date``.
    """

    def prepend_if_complete(complete_months: Column, month: Column) -> Column:
        is_gap = _is_reporting_gap(month["count"], _baseline_row_count(complete_months))
        return F.when(is_gap, complete_months).otherwise(
            F.array_prepend(complete_months, month)
        )

    empty_array = F.array().cast("array<struct<month_start: date, count: long>>")
    sites = (
        RawSnapshot(spark, source)
        .dated(PICKUPS)
        .groupBy("accessfilepath", F.trunc("datatarv", "month").alias("month_start"))
        .count()
        .groupBy("accessfilepath")
        .agg(
            F.sort_array(F.collect_list(F.struct("month_start", "count"))).alias(
                "months"
            )
        )
        .withColumn("complete", F.aggregate("months", empty_array, prepend_if_complete))
        .withColumn("counts", F.map_from_entries("months"))
    )
    current_month = F.col("month_start")
    prior_months = F.filter(
        "complete", lambda month: month["month_start"] < current_month
    )
    return (
        sites.withColumn("month_start", F.explode(month_starts(first_date, last_date)))
        .withColumn(
            "n_rows", F.coalesce(F.try_element_at("counts", current_month), F.lit(0))
        )
        .withColumn("usual_rows", _baseline_row_count(prior_months))
        .withColumn("is_gap", _is_reporting_gap(F.col("n_rows"), F.col("usual_rows")))
        .drop("months", "complete", "counts")
    )


def _baseline_row_count(months_desc: Column) -> Column:
    counts = F.slice(months_desc, 1, BASELINE_MONTHS)["count"]
    return F.try_divide(
        F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x), F.size(counts)
    )


def _is_reporting_gap(n_rows: Column, baseline: Column) -> Column:
    return is_true(n_rows < F.least(baseline / 2, baseline - 3 * F.sqrt(baseline)))
