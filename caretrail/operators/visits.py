"""As-of joins: each patient's latest pickup and consultation on or before each cutoff date.

All dates are computed in one pass over the visits, without duplicating visits per date: each date
gets one conditional max, and patients are exploded by date only after the last join. The maxima
use map-side partial aggregation, so a patient key with very many visits does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.columns import any_of
from caretrail.functions.date_pairs import pack_date_pair, first_date, second_date
from caretrail.operators.joins import append, lookup
from caretrail.sources.tables import PATIENT_KEY


def visit_log(pickups: DataFrame, consults: DataFrame) -> DataFrame:
    """Union batch or streaming pickups and consultations into the schema the as-of joins expect."""
    visit_sources = (
        (pickups, True, "datatarv", "dataproxima"),
        (consults, False, "dataseguimento", "dataproximaconsulta"),
    )
    return append(
        df.select(
            *PATIENT_KEY,
            F.lit(is_pickup).alias("is_pickup"),
            F.col(date_col).alias("visit_date"),
            F.col(next_date_col).alias("next_date"),
        )
        for df, is_pickup, date_col, next_date_col in visit_sources
    )


def visits_as_of(
    patients: DataFrame, visits: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return one row per patient and ``eval_date``, with the visits known as of that date.

    Adds ``first_pickup``, ``last_pickup``, ``next_pickup``, ``last_consult`` and ``next_consult``,
    each null if there is no such visit.
    """
    return expand_visits(patients, aggregate_visits(visits, dates), dates)


def aggregate_visits(visits: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Aggregate visits to one fixed-size row per patient key (step 1 of :func:`visits_as_of`)."""
    return _aggregate_by_cutoff(visits, [F.lit(day) for day in dates])


def expand_visits(
    patients: DataFrame, aggregated: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Explode visits aggregated for the same ``dates`` (step 2 of :func:`visits_as_of`)."""
    return _expand_by_cutoff(
        patients, aggregated, F.lit(list(dates)), "eval_date"
    ).drop("slot")


def visits_by_deadline(
    patients: DataFrame,
    visits: DataFrame,
    deadlines: Sequence[Column],
    *,
    bucketed: bool = False,
) -> DataFrame:
    """Return one row per patient and ``outcome_date``, using patient-specific deadlines.

    Adds the columns of :func:`visits_as_of`, and the pickup with the latest next appointment as
    ``furthest_pickup`` and ``furthest_next_pickup``. Tables that are ``bucketed`` by patient are
    joined without a shuffle. Others are shuffled in a way that lets Spark split a skewed key.
    """
    deadline_cols = [f"deadline_{index}" for index in range(len(deadlines))]
    due_dates = patients.withColumns(dict(zip(deadline_cols, deadlines))).select(
        *PATIENT_KEY, *deadline_cols
    )
    cutoffs = [F.col(name) for name in deadline_cols]
    furthest = _max_as_of(
        cutoffs, F.col("is_pickup"), pack_date_pair("next_date", "visit_date")
    )
    if bucketed:
        # A union loses the bucketing of its inputs, so join each visit type separately.
        visits_by_type = (
            visits.filter(F.col("is_pickup") == is_pickup)
            for is_pickup in (True, False)
        )
        joined = append(df.join(due_dates, PATIENT_KEY) for df in visits_by_type)
    else:
        joined = lookup(visits, due_dates, PATIENT_KEY, "inner")
    within_deadline = joined.filter(
        any_of(F.col("visit_date") <= cutoff for cutoff in cutoffs)
    )
    aggregated = _aggregate_by_cutoff(
        within_deadline, cutoffs, furthest.alias("furthest")
    )
    expanded = _expand_by_cutoff(
        patients, aggregated, F.array(*deadlines), "outcome_date"
    )
    pickup = F.get("furthest", "slot")
    return expanded.withColumns(
        {
            "furthest_pickup": second_date(pickup),
            "furthest_next_pickup": first_date(pickup),
        }
    ).drop("slot", "furthest")


def _aggregate_by_cutoff(
    visits: DataFrame, cutoffs: Sequence[Column], *extra_aggs: Column
) -> DataFrame:
    is_pickup = F.col("is_pickup")
    visit = pack_date_pair("visit_date", "next_date")
    return visits.groupBy(*PATIENT_KEY).agg(
        F.min(F.when(is_pickup, F.col("visit_date"))).alias("first_pickup"),
        _max_as_of(cutoffs, is_pickup, visit).alias("pickups"),
        _max_as_of(cutoffs, ~is_pickup, visit).alias("consults"),
        *extra_aggs,
    )


def _max_as_of(cutoffs: Sequence[Column], condition: Column, value: Column) -> Column:
    """Aggregate the max ``value`` of matching visits on or before each cutoff into an array."""
    visit_date = F.col("visit_date")
    return F.array(
        *(
            F.max(F.when(condition & (visit_date <= cutoff), value))
            for cutoff in cutoffs
        )
    )


def _expand_by_cutoff(
    patients: DataFrame, aggregated: DataFrame, cutoffs: Column, name: str
) -> DataFrame:
    """Return one row per patient and cutoff, with the cutoff in ``name``, indexed by ``slot``."""
    exploded = patients.join(aggregated, PATIENT_KEY, "left").select(
        "*", F.posexplode(cutoffs).alias("slot", name)
    )
    first_pickup = F.col("first_pickup")
    pickup = F.get("pickups", "slot")
    consult = F.get("consults", "slot")
    return exploded.withColumns(
        {
            "first_pickup": F.when(first_pickup <= F.col(name), first_pickup),
            "last_pickup": first_date(pickup),
            "next_pickup": second_date(pickup),
            "last_consult": first_date(consult),
            "next_consult": second_date(consult),
        }
    ).drop("pickups", "consults")
