from datetime import date, timedelta

from caretrail.plans.attendance.coverage import drug_supply_coverage
from caretrail.plans.attendance.episodes import (
    care_episodes,
    care_interruptions,
    time_in_care_survival,
)
from caretrail.plans.attendance.punctuality import pickup_adherence
from tests.support.compare import collect_by_nid, collect_sorted_rows


def test_adherence_requires_six_known_delays_and_ignores_older_ones(spark, warehouse):
    def add_monthly_pickups(nid, n_pickups, unscheduled_index=None):
        for i in range(n_pickups):
            day = date(2019, 1, 1) + timedelta(30 * i)
            next_pickup = None if i == unscheduled_index else day + timedelta(25)
            warehouse.pickup(nid, day, next_pickup, copies=2)

    add_monthly_pickups("seven", 7)
    warehouse.pickup("seven", "2015-01-01", "2015-02-01")
    add_monthly_pickups("six", 6)
    add_monthly_pickups("one unknown", 7, unscheduled_index=3)
    add_monthly_pickups("one", 1)
    assert collect_by_nid(
        pickup_adherence(spark, warehouse.save()), "n_delays", "adherence"
    ) == {
        "seven": (6, "aderiu"),
        "six": (5, "nao aderiu"),
        "one unknown": (5, "nao aderiu"),
        "one": (0, None),
    }


def test_long_supply_extends_episode_past_later_short_supplies(spark, warehouse):
    warehouse.pickup("1", "2018-01-01", "2018-07-01")
    warehouse.pickup("1", "2018-02-01", "2018-02-08")
    warehouse.pickup("1", "2018-07-29", "2017-01-01")
    warehouse.pickup("1", "2018-09-26", "2019-11-23")
    episodes = care_episodes(spark, warehouse.save())
    assert collect_sorted_rows(
        episodes, "episode_end", "n_pickup_days", "interrupted"
    ) == [
        (date(2018, 9, 25), 3, True),
        (date(2019, 12, 21), 1, False),
    ]


def test_interruption_is_counted_in_quarter_of_first_uncovered_day(spark, warehouse):
    lapse_date = date(2018, 9, 21)
    for nid, gap_days in {"soon": 90, "later": 91, "never": None}.items():
        warehouse.pickup(nid, "2018-07-01", lapse_date - timedelta(29))
        if gap_days:
            warehouse.pickup(nid, lapse_date + timedelta(gap_days), "2020-01-01")
    assert collect_sorted_rows(care_interruptions(spark, warehouse.save())) == [
        (2019, 1, 3, 3, 1, 1, 1)
    ]


def test_ongoing_episode_is_censored(spark, warehouse):
    warehouse.pickup("lapsed", "2019-01-01", None)
    warehouse.pickup("running", "2019-10-01", "2019-11-23")
    curve = time_in_care_survival(spark, warehouse.save())
    assert collect_sorted_rows(curve, "duration_days", "survival") == [
        (58, 0.5),
        (81, 0.5),
    ]


def test_surplus_supply_carries_forward_without_backfilling_gaps(spark, warehouse):
    warehouse.pickup("stocked", "2018-12-01", dias=30, copies=2)
    warehouse.pickup("stocked", "2018-12-21", "2019-01-20", dias=188)
    warehouse.pickup("stocked", "2018-12-21", None, dias=90)
    warehouse.pickup("stocked", "2019-12-21", dias=187)
    warehouse.patient("left", datasaidatarv="2017-01-05")
    warehouse.pickup("left", "2016-11-01", dias=None)
    warehouse.patient("came back", datasaidatarv="2019-12-05")
    warehouse.pickup("came back", "2019-12-01", dias=1)
    warehouse.consult("came back", "2020-01-10")
    assert collect_sorted_rows(
        drug_supply_coverage(spark, warehouse.save()).drop("accessfilepath")
    ) == [
        ("came back", 2019, 21, 1, 1 / 21, 20),
        ("left", 2016, 61, 30, 30 / 61, 31),
        ("left", 2017, 5, 0, 0.0, 5),
        ("stocked", 2018, 31, 31, 1.0, 0),
        ("stocked", 2019, 355, 30, 30 / 355, 325),
    ]
