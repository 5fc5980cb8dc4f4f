from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from caretrail.operators.checks import CheckFailed
from caretrail.plans.retention.bulletin import bulletin_retention_labs
from caretrail.plans.retention.cohorts import (
    retention_1m,
    retention_3m,
    retention_12m,
    retention_12m_review,
    retention_rates_by_horizon,
)
from caretrail.plans.retention.full_history import retention_full_history
from caretrail.sinks.versioned import VersionedTable
from tests.support.compare import collect_by_nid, collect_sorted_rows

START_DATE = date(2017, 1, 10)
ONE_YEAR_AFTER_START = date(2018, 1, 10)


def add_new_patient(warehouse, nid, *later_pickups, **fields):
    warehouse.patient(nid, START_DATE, **fields)
    for day in (START_DATE, *later_pickups):
        warehouse.pickup(nid, day)


def test_twelve_month_outcomes(spark, warehouse, output):
    in_window = ONE_YEAR_AFTER_START - timedelta(89)
    before_window = ONE_YEAR_AFTER_START - timedelta(90)
    add_new_patient(warehouse, "seen", in_window)
    add_new_patient(warehouse, "seen too early", before_window)
    add_new_patient(warehouse, "seen too late", ONE_YEAR_AFTER_START + timedelta(1))
    add_new_patient(warehouse, "due")
    warehouse.pickup("due", before_window, ONE_YEAR_AFTER_START - timedelta(59))
    add_new_patient(
        warehouse, "died", in_window, datasaidatarv=in_window, codestado="Obitou"
    )
    add_new_patient(
        warehouse,
        "came back",
        in_window,
        datasaidatarv=before_window,
        codestado="ABANDONO",
    )
    add_new_patient(
        warehouse, "moved", datasaidatarv=in_window, codestado="TRANSFERIDO PARA"
    )
    add_new_patient(
        warehouse,
        "left on the day",
        in_window,
        datasaidatarv=ONE_YEAR_AFTER_START,
        codestado="OBITOU",
    )
    warehouse.patient("never treated", START_DATE)
    retention_12m(spark, warehouse.save(), output)
    assert collect_by_nid(spark.read.parquet(f"{output}/retention_12m"), "outcome") == {
        "seen": "Retained",
        "seen too early": "LTFU",
        "seen too late": "LTFU",
        "due": "Retained",
        "died": "Dead",
        "came back": "Retained",
        "moved": "Transferred Out",
        "left on the day": "LTFU",
    }


def test_months_and_creation_date_determine_evaluation_eligibility(spark, warehouse):
    for nid, start in (("due", "2018-12-31"), ("not yet", "2019-01-01")):
        warehouse.patient(nid, start)
        warehouse.pickup(nid, start)
    cohort_df = retention_12m(
        spark, warehouse.save(), months=2, creation_date=date(2019, 2, 28)
    )
    assert collect_by_nid(cohort_df, "status") == {
        "due": "Retained",
        "not yet": "Not Evaluated",
    }


def test_one_and_three_month_retention_window_boundaries(spark, warehouse):
    for offset_days in (0, 1, 33, 34, 58, 59, 120, 121):
        add_new_patient(
            warehouse, str(offset_days), START_DATE + timedelta(offset_days)
        )
    source = warehouse.save()
    for job, expected in (
        (retention_1m, [("1",), ("33",)]),
        (retention_3m, [("120",), ("59",)]),
    ):
        assert (
            collect_sorted_rows(job(spark, source).filter("status = 'Retained'"), "nid")
            == expected
        )


def test_full_history_misclassifies_patients_active_beyond_one_year_as_ltfu(
    spark, warehouse
):
    add_new_patient(warehouse, "left after a year", ONE_YEAR_AFTER_START)
    add_new_patient(warehouse, "still here", ONE_YEAR_AFTER_START, date(2019, 12, 1))
    add_new_patient(warehouse, "suspended", codestado="SUSPENDER TRATAMENTO")
    assert collect_by_nid(
        retention_full_history(spark, warehouse.save()), "outcome"
    ) == {
        "left after a year": "Retained",
        "still here": "LTFU",
        "suspended": None,
    }


def test_bulletin_joins_lab_results_and_partitions_by_horizon(spark, warehouse, output):
    add_new_patient(warehouse, "1", date(2017, 3, 1))
    warehouse.pickup("1", "2017-02-01", "2017-12-01")
    warehouse.result("1", "2017-07-10", "40")
    warehouse.result("1", "2017-07-11", "5000")
    warehouse.result("1", None, "210", codexame="CD4")
    warehouse.result("1", "2016-01-01", "100", codexame="CD4")
    enriched_df = bulletin_retention_labs(spark, warehouse.save(), output)
    assert collect_sorted_rows(
        enriched_df, "horizon_months", "outcome", "vl_value", "cd4_value"
    ) == [
        (6, "LTFU", 40.0, 210.0),
        (12, "Retained", 5000.0, 210.0),
        (18, "LTFU", 5000.0, 210.0),
    ]
    for table in ("bulletin_retention", "bulletin_retention_labs"):
        assert collect_by_nid(
            spark.read.parquet(f"{output}/{table}/horizon_months=12"), "outcome"
        ) == {"1": "Retained"}


def test_rates_exclude_patients_with_incomplete_follow_up(spark, warehouse):
    add_new_patient(warehouse, "in time", ONE_YEAR_AFTER_START - timedelta(89))
    add_new_patient(warehouse, "a day too early", ONE_YEAR_AFTER_START - timedelta(90))
    add_new_patient(
        warehouse, "died", hdd=None, datasaidatarv="2017-06-01", codestado="OBITOU"
    )
    source = warehouse.save()
    rates_df = retention_rates_by_horizon(
        spark, source, horizons=[12, 13], creation_date=ONE_YEAR_AFTER_START
    )
    assert collect_sorted_rows(rates_df) == [
        (12, None, 2017, 1, 0, 0, 0, 1, 0, 0.0),
        (12, "Norte", 2017, 2, 1, 1, 0, 0, 0, 0.5),
        (13, None, 2017, 1, 0, 0, 0, 0, 1, None),
        (13, "Norte", 2017, 2, 0, 0, 0, 0, 2, None),
    ]


def test_review_table_is_not_published_when_outcomes_are_inconsistent(
    spark, warehouse, output, monkeypatch
):
    add_new_patient(
        warehouse, "died", idade=999, datasaidatarv="2018-01-09", codestado="obitou"
    )
    add_new_patient(
        warehouse,
        "died on the day",
        datasaidatarv=ONE_YEAR_AFTER_START,
        codestado="obitou",
    )
    add_new_patient(warehouse, "undated", codestado="obitou")
    source = warehouse.save()
    original_store = VersionedTable._store
    retention_12m_review(spark, source, output)

    def store_with_null_exit_status(table, df, *args):
        return original_store(
            table, df.withColumn("codestado", F.lit(None).cast("string")), *args
        )

    monkeypatch.setattr(VersionedTable, "_store", store_with_null_exit_status)
    with pytest.raises(CheckFailed, match="does not follow"):
        retention_12m_review(spark, source, output)
    review_df = VersionedTable.open(spark, f"{output}/retention_12m_review").read()
    assert collect_by_nid(
        review_df, "initiation_age", "datasaidatarv", "codestado", "outcome"
    ) == {
        "died": (999, date(2018, 1, 9), "OBITOU", "Dead"),
        "died on the day": (None, ONE_YEAR_AFTER_START, "OBITOU", "LTFU"),
        "undated": (None, None, "OBITOU", "LTFU"),
    }
