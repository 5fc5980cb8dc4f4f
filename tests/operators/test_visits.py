import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from caretrail.operators.visits import visit_log, visits_as_of, visits_by_deadline
from caretrail.sources.snapshot import Snapshot
from tests.support.compare import collect_sorted_rows

# Dates on both sides of the Unix epoch, where day offsets change sign, and at the range boundaries.
DAYS = [
    date(1900, 1, 1),
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(2019, 6, 21),
    date(2099, 12, 31),
]


def nulls_lowest(pair):
    return [day or date.min for day in pair]


def greatest_pair(pairs):
    return max(pairs, key=nulls_lowest, default=(None, None))


@pytest.fixture
def histories(warehouse):
    """Add random patients to the warehouse and return (start date, pickups, consults) by NID."""
    rng, histories_by_nid = random.Random(3), {}
    for nid in map(str, range(60)):
        start = rng.choice(DAYS)
        pickups, consults = (
            [
                (rng.choice(DAYS), rng.choice([*DAYS, None]))
                for _ in range(rng.randrange(6))
            ]
            for _ in range(2)
        )
        warehouse.patient(nid, start)
        for visit in pickups:
            warehouse.pickup(nid, *visit)
        for visit in consults:
            warehouse.consult(nid, *visit)
        histories_by_nid[nid] = start, pickups, consults
    return histories_by_nid


def test_visits_as_of_matches_brute_force(spark, warehouse, histories):
    snapshot = Snapshot(spark, warehouse.save())
    result = visits_as_of(
        snapshot.patients, visit_log(snapshot.pickups, snapshot.consults), DAYS
    )
    expected = {
        (
            nid,
            day,
            min((visit[0] for visit in pickups if visit[0] <= day), default=None),
            *greatest_pair(visit for visit in pickups if visit[0] <= day),
            *greatest_pair(visit for visit in consults if visit[0] <= day),
        )
        for nid, (_, pickups, consults) in histories.items()
        for day in DAYS
    }
    date_columns = [
        "first_pickup",
        "last_pickup",
        "next_pickup",
        "last_consult",
        "next_consult",
    ]
    assert (
        set(collect_sorted_rows(result, "nid", "eval_date", *date_columns)) == expected
    )


def test_visits_by_deadline_matches_brute_force(spark, warehouse, histories):
    snapshot = Snapshot(spark, warehouse.save())
    visits = visit_log(snapshot.pickups, snapshot.consults)
    deadlines = [F.date_sub("datainiciotarv", 1), F.col("datainiciotarv")]
    result = visits_by_deadline(snapshot.patients, visits, deadlines)
    expected = {
        (
            nid,
            day,
            *greatest_pair(visit for visit in pickups if visit[0] <= day),
            *greatest_pair(visit[::-1] for visit in pickups if visit[0] <= day),
        )
        for nid, (start, pickups, _) in histories.items()
        for day in (start - timedelta(1), start)
    }
    date_columns = [
        "last_pickup",
        "next_pickup",
        "furthest_next_pickup",
        "furthest_pickup",
    ]
    assert (
        set(collect_sorted_rows(result, "nid", "outcome_date", *date_columns))
        == expected
    )
