"""Quarter-start and quarter-end status snapshots, per record and per card, and their totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import Outcome
from caretrail.functions.dates import calendar_months
from caretrail.functions.labels import ageing_band
from caretrail.operators.aggregates import aggregate_levels
from caretrail.operators.checks import require_no_violations
from caretrail.periods import FIRST_COHORT_DAY, add_months
from caretrail.plans.status.current import compute_statuses
from caretrail.plans.status.rules import RULES, is_active
from caretrail.scratch import cached
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import FACILITY_COLUMNS, PATIENT_KEY

# Each of these dates is compared with the date three months later.
QUARTER_STARTS = (date(2018, 12, 21), date(2019, 9, 21))

_GROUPING_SETS = {
    "sex_band_outcome": ["eval_date", "sexo", "age_band", "outcome"],
    "band_outcome": ["eval_date", "age_band", "outcome"],
    "sex": ["eval_date", "sexo"],
    "outcome": ["eval_date", "outcome"],
}
_CARD_COLUMNS = [
    "accessfilepath",
    "provincia",
    "designacao",
    "sexo",
    "age_band",
    "datainiciotarv",
    "outcome",
]


def active_status_quarterly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    quarter_starts: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Write every cohort patient's status and age band at the start and end of each quarter.

    Statuses use the draft 28-day rule and are the input to the ageing analysis.
    """
    statuses = compute_quarterly_statuses(Snapshot(spark, source), quarter_starts)
    return Output(spark, output).write("active_status_quarterly", statuses, "eval_date")


def quarter_status_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    quarter_starts: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Write the quarterly snapshots, then replace them with a version deduplicated by card number.

    Row counts before and after deduplication are written to ``quarter_status_counts``.
    """
    sink = Output(spark, output)
    table = sink.versioned("quarter_status", ["eval_date", *PATIENT_KEY])
    statuses = compute_quarterly_statuses(Snapshot(spark, source), quarter_starts)
    original = table.replace(statuses, partition_by="eval_date")
    deduplicated = table.replace(
        deduplicate_by_card(original), partition_by="eval_date"
    )
    counts_before = original.groupBy("eval_date").agg(F.count("*").alias("rows_before"))
    counts_after = deduplicated.groupBy("eval_date").agg(
        F.count("*").alias("rows_after")
    )
    sink.write(
        "quarter_status_counts", counts_before.join(counts_after, "eval_date", "full")
    )
    return deduplicated


def quarter_outcome_margins(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    quarter_starts: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Validate and write each quarter's counts by outcome, sex and age band.

    All four grouping sets count the same cards, so mismatched totals indicate dropped or
    duplicated rows. In that case the job fails without writing.
    """
    card_statuses = compute_quarterly_card_statuses(
        Snapshot(spark, source), quarter_starts
    )
    counts = aggregate_levels(
        card_statuses, "breakdown", _GROUPING_SETS, F.count("*").alias("n_patients")
    )
    columns = ["eval_date", "breakdown", "sexo", "age_band", "outcome", "n_patients"]
    with cached(counts.select(*columns)) as margins:
        require_equal_totals(margins)
        return Output(spark, output).write("quarter_outcome_margins", margins)


def active_by_province(
    spark: SparkSession, source: str, *, quarter_starts: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Count active card numbers and reporting facilities per province and quarter.

    A drop in both counts suggests missing site files rather than patient attrition.
    """
    card_statuses = compute_quarterly_card_statuses(
        Snapshot(spark, source), quarter_starts
    )
    return card_statuses.groupBy("eval_date", "provincia").agg(
        F.count_if(is_active("outcome")).alias("n_active"),
        F.count_distinct("designacao").alias("n_facilities"),
    )


def compute_quarterly_statuses(
    snapshot: Snapshot, quarter_starts: Sequence[date]
) -> DataFrame:
    """Return one status row per cohort patient at each quarter's start and end date.

    At quarter start, abandoned and suspended outcomes are reported as lost unless the patient has
    both a pickup and a consultation.
    """
    evaluation_dates = [
        *quarter_starts,
        *(add_months(start, 3) for start in quarter_starts),
    ]
    is_unconfirmed_exit = (
        F.col("eval_date").isin(*quarter_starts)
        & F.col("outcome").isin(Outcome.ABANDONED, Outcome.SUSPENDED)
        & (F.isnull("last_pickup") | F.isnull("last_consult"))
    )
    return (
        compute_statuses(snapshot, evaluation_dates, RULES["twenty_eight_day_draft"])
        .filter(F.col("datainiciotarv") >= FIRST_COHORT_DAY)
        .withColumn(
            "outcome",
            F.when(is_unconfirmed_exit, Outcome.LOST).otherwise(F.col("outcome")),
        )
        .withColumn("age", F.floor(calendar_months("datanasc", "eval_date") / 12))
        .withColumn("age_band", ageing_band("age"))
        .select(
            "eval_date",
            "accessfilepath",
            "nid",
            *FACILITY_COLUMNS,
            "sexo",
            "datainiciotarv",
            "age_band",
            "last_pickup",
            "status",
            "outcome",
        )
    )


def compute_quarterly_card_statuses(
    snapshot: Snapshot, quarter_starts: Sequence[date]
) -> DataFrame:
    """Return :func:`compute_quarterly_statuses` deduplicated by card number and date."""
    return deduplicate_by_card(compute_quarterly_statuses(snapshot, quarter_starts))


def record_sort_key() -> Column:
    """Return a key that sorts by last pickup descending (nulls last), then by site file path."""
    return F.struct(
        F.isnull("last_pickup"), -F.unix_date("last_pickup"), "accessfilepath"
    )


def deduplicate_by_card(statuses: DataFrame) -> DataFrame:
    """Keep the record with the lowest :func:`record_sort_key` for each card number and date."""
    sort_key = record_sort_key()
    # The sort key has no ties, so all columns come from one record, and unused ones are pruned.
    deduplicated = statuses.groupBy("nid", "eval_date").agg(
        *(F.min_by(name, sort_key).alias(name) for name in _CARD_COLUMNS),
        (F.count("*") - 1).alias("n_removed"),
    )
    return deduplicated.select("eval_date", "nid", *_CARD_COLUMNS, "n_removed")


def require_equal_totals(margins: DataFrame) -> None:
    """Raise unless each date has all grouping sets and their patient totals match."""
    totals_match = (F.min("total") == F.max("total")) & (
        F.count("*") == len(_GROUPING_SETS)
    )
    checks = (
        margins.groupBy("eval_date", "breakdown")
        .agg(F.sum("n_patients").alias("total"))
        .groupBy("eval_date")
        .agg(totals_match.alias("agree"))
    )
    require_no_violations(
        checks.filter(~F.col("agree")), "a quarter's breakdowns have different totals"
    )
