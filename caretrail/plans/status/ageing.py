"""Quarterly patient flows into and out of each age band.

Attrition per age band is overstated for children, because those who age into the next band leave
their band without leaving care. These flows separate ageing out from actual attrition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.codes import Outcome
from caretrail.functions.columns import is_true, alias_columns
from caretrail.periods import add_months
from caretrail.plans.status.quarterly import (
    QUARTER_STARTS,
    compute_quarterly_statuses,
    record_sort_key,
)
from caretrail.plans.status.rules import is_active
from caretrail.sources.snapshot import Snapshot


def age_band_flows(
    spark: SparkSession, source: str, *, quarter_starts: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Break down each age band's quarterly change into ageing, death, loss, transfer and entry.

    Cards active at the start of the quarter are counted by outflow type in their opening age band.
    Cards active at the end are counted by inflow type in their closing age band.
    """
    is_opening = F.col("side_no") == 0
    return (
        pair_quarter_snapshots(Snapshot(spark, source), quarter_starts)
        .select(
            "*", F.posexplode(F.array("opening", "closing")).alias("side_no", "side")
        )
        .filter(is_active("side.outcome"))
        .groupBy("start_date", "side.sexo", "side.age_band")
        .agg(
            *(
                F.count_if(is_opening & condition).alias(name)
                for name, condition in _outflow_conditions().items()
            ),
            *(
                F.count_if(~is_opening & condition).alias(name)
                for name, condition in _inflow_conditions().items()
            ),
        )
    )


def quarter_care_continuity(
    spark: SparkSession, source: str, *, quarter_starts: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Split each quarter's closing active count by whether the card was active at the start.

    Unlike the age band flows, these two counts always sum to the total, even when the age band or
    treatment start date is unknown, so they can be used to reconcile the flows.
    """
    return (
        pair_quarter_snapshots(Snapshot(spark, source), quarter_starts)
        .filter(is_active("closing.outcome"))
        .groupBy("start_date", "closing.sexo", "closing.age_band")
        .agg(
            F.count("*").alias("active_after"),
            F.count_if(_was_active()).alias("in_care_before"),
            F.count_if(~_was_active()).alias("not_in_care_before"),
        )
    )


def pair_quarter_snapshots(
    snapshot: Snapshot, quarter_starts: Sequence[date]
) -> DataFrame:
    """Return one row per quarter and card, with its ``opening`` and ``closing`` records.

    A single aggregation by card both deduplicates each date's records and pivots the dates.
    """
    card_record = F.struct("sexo", "age_band", "outcome", "datainiciotarv")

    def get_record_at(eval_date: date) -> Column:
        return F.min_by(
            card_record, F.when(F.col("eval_date") == eval_date, record_sort_key())
        )

    quarter_structs = (
        F.struct(
            *alias_columns(
                start_date=F.lit(start),
                opening=get_record_at(start),
                closing=get_record_at(add_months(start, 3)),
            )
        )
        for start in sorted(set(quarter_starts))
    )
    grouped_by_card = compute_quarterly_statuses(snapshot, quarter_starts).groupBy(
        "nid"
    )
    return grouped_by_card.agg(F.array(*quarter_structs).alias("quarters")).select(
        "nid", F.inline("quarters")
    )


def _outflow_conditions() -> dict[str, Column]:
    closing_outcome = F.col("closing.outcome")
    return {
        "active_before": F.lit(True),
        "aged_out": is_active("closing.outcome") & _has_changed_age_band(),
        "died": closing_outcome == Outcome.DEAD,
        "died_new_band": (closing_outcome == Outcome.DEAD) & _has_changed_age_band(),
        "lost": closing_outcome.isin(
            Outcome.LOST, Outcome.ABANDONED, Outcome.SUSPENDED
        ),
        "transferred": closing_outcome == Outcome.TRANSFERRED,
    }


def _inflow_conditions() -> dict[str, Column]:
    is_new_on_treatment = F.col("closing.datainiciotarv") > F.col("start_date")
    return {
        "active_after": F.lit(True),
        "stayed": _was_active() & ~_has_changed_age_band(),
        "aged_in": _was_active() & _has_changed_age_band(),
        "new_in_care": ~_was_active() & is_new_on_treatment,
        "returned": ~_was_active() & ~is_new_on_treatment,
    }


def _was_active() -> Column:
    return is_true(is_active("opening.outcome"))


def _has_changed_age_band() -> Column:
    """Check whether the age band changed during the quarter.

    Null if either band is unknown, so the card counts as neither stayed nor aged.
    """
    return F.col("opening.age_band") != F.col("closing.age_band")
