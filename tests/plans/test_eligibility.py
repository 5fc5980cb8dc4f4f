from datetime import date, timedelta

import pytest

from caretrail.plans.eligibility import six_month
from caretrail.plans.eligibility.three_month import (
    three_month_eligibility,
    three_month_eligible_by_district,
)
from caretrail.plans.eligibility.uptake import three_month_uptake
from caretrail.sources.tables import INTAKE_FORMS, MEMBERSHIPS
from tests.support.compare import collect_by_nid, collect_sorted_rows
from tests.support.frames import Interrupted, interrupt


def add_regular_patient(warehouse, nid, days_late=5, viral_load=None, cd4=()):
    """Add a patient with seven monthly pickups ending in December 2019."""
    warehouse.patient(nid)
    for i in range(7):
        day = date(2019, 12, 1) - timedelta(i * (30 + days_late))
        warehouse.pickup(nid, day, day + timedelta(30))
    if viral_load:
        warehouse.result(nid, "2019-03-01", viral_load)
    for month, value in enumerate(cd4, start=1):
        day = date(2019, month, 1)
        warehouse.result(nid, day, value, codexame="CD4", codparametro="PERCENTUAL")


def test_six_month_eligibility_applies_both_rules(spark, warehouse):
    add_regular_patient(warehouse, "suppressed", viral_load="1000")
    add_regular_patient(warehouse, "late", days_late=6, viral_load="40")
    add_regular_patient(
        warehouse, "high load, good CD4", viral_load="1001", cd4=["350", "400"]
    )
    add_regular_patient(warehouse, "no load, one good CD4", cd4=["350", "349"])
    add_regular_patient(warehouse, "left a group", viral_load="40")
    warehouse.add(MEMBERSHIPS, nid="left a group", datasaida="2015-01-01")
    warehouse.patient("untreated")
    eligible, ineligible = "eligible", "not elegible"
    result = six_month.six_month_eligibility(spark, warehouse.save())
    assert collect_by_nid(result, "rule_1", "rule_2", "rule_final") == {
        "suppressed": (eligible, eligible, eligible),
        "late": (ineligible, ineligible, ineligible),
        "high load, good CD4": (eligible, ineligible, ineligible),
        "no load, one good CD4": (ineligible, eligible, eligible),
        "left a group": (ineligible, ineligible, ineligible),
        "untreated": (None, None, ineligible),
    }


def test_interrupted_six_month_run_resumes_from_completed_tables(
    spark, warehouse, output, monkeypatch
):
    add_regular_patient(warehouse, "1", viral_load="40")
    source = warehouse.save()
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(six_month, "decide_six_month", interrupt)
        six_month.six_month_eligibility(spark, source, output)
    monkeypatch.setattr(six_month, "current_status", interrupt)
    monkeypatch.setattr(six_month, "gather_criteria", interrupt)
    resumed = six_month.six_month_eligibility(spark, source, output)
    assert collect_by_nid(resumed, "rule_final") == {"1": "eligible"}


def test_three_month_eligibility_is_written_with_every_status_row(
    spark, warehouse, output
):
    add_regular_patient(warehouse, "suppressed", viral_load="999")
    add_regular_patient(warehouse, "borderline", viral_load="1000")
    add_regular_patient(warehouse, "mistyped load", viral_load="10000000")
    add_regular_patient(warehouse, "in a group", viral_load="40")
    warehouse.add(
        MEMBERSHIPS,
        nid="in a group",
        datainscricao="2018-01-01",
        datasaida="2019-09-21",
    )
    counts = three_month_eligible_by_district(spark, warehouse.save(), output)
    assert collect_sorted_rows(counts) == [("Norte", "Alto", 1)]
    stored = spark.read.parquet(f"{output}/status_with_three_month_eligibility")
    assert collect_by_nid(stored, "eligibility") == {
        "suppressed": "Elegible",
        "borderline": " Not Elegible",
        "mistyped load": None,
        "in a group": " Not Elegible",
    }


def test_uptake_compares_supply_with_eligibility_per_patient(spark, warehouse):
    patients = [("999", 83), ("999", 82), ("999", None), ("1000", 90), (None, 90)]
    for nid, (viral_load, supply_days) in enumerate(patients):
        warehouse.patient(str(nid))
        warehouse.pickup(str(nid), "2019-09-21", "2019-12-01", dias=supply_days)
        warehouse.result(str(nid), "2019-03-01", viral_load)
    warehouse.patient("unplaced", hdd=None)
    warehouse.pickup("unplaced", "2019-09-01", "2019-10-01")
    source = warehouse.save()
    assert three_month_eligibility(spark, source).count() == 4
    assert collect_sorted_rows(three_month_uptake(spark, source)) == [
        (None, None, 1, 0, 0, 0, 0, None),
        ("Norte", "Alto", 5, 3, 1, 1, 1, 1 / 3),
    ]


def test_pickup_by_evaluation_date_marks_patient_treated_despite_later_pickups(
    spark, warehouse
):
    for nid in ("early", "late"):
        add_regular_patient(warehouse, nid)
    warehouse.pickup("early", "2018-01-01")
    source = warehouse.save()
    criteria = six_month.six_month_criteria(
        spark, source, evaluation_date=date(2018, 1, 1)
    )
    assert collect_by_nid(criteria, "adherence") == {"early": "aderiu"}


def test_evidence_reports_records_that_cause_exclusion(spark, warehouse):
    add_regular_patient(
        warehouse, "1", viral_load="unreadable", cd4=["10", "350", "349"]
    )
    warehouse.add(
        MEMBERSHIPS, nid="1", datainscricao="2015-01-01", datasaida="2019-12-21"
    )
    warehouse.add(
        MEMBERSHIPS, nid="1", datainscricao="2019-01-01", datasaida="2019-12-22"
    )
    warehouse.add(INTAKE_FORMS, nid="1", tipoaleitamento="misto")
    warehouse.add(INTAKE_FORMS, nid="1", gravida=0, tipoaleitamento="artificial")
    row = six_month.six_month_evidence(spark, warehouse.save()).first()
    assert (row.vl_date, row.vl_value, row.suppressed) == (date(2019, 3, 1), None, None)
    assert (row.cd4_last_value, row.cd4_prior_value) == (349, 350)
    assert (row.group_joined, row.gravida, row.tipoaleitamento) == (
        date(2015, 1, 1),
        None,
        "MISTO",
    )


def test_eligibility_is_consistent_with_stored_evidence(spark, sample):
    rows = six_month.six_month_evidence(spark, sample).collect()
    for row in rows:
        pregnant_or_breastfeeding = row.gravida == 1 or (
            row.tipoaleitamento or ""
        ).startswith("M")
        excluded = (
            pregnant_or_breastfeeding
            or row.group_flag
            or row.on_isoniazid
            or row.advanced_stage
        )
        meets_age_and_art_duration = (row.age or 0) >= 15 and (
            row.months_on_art or 0
        ) >= 12
        meets_cd4_threshold = (
            max(row.cd4_last_value or 0, row.cd4_prior_value or 0) >= 350
        )
        meets_lab_criteria = (
            meets_cd4_threshold if row.vl_value is None else row.vl_value <= 1000
        )
        in_care = (row.adherence, row.status) == ("aderiu", "Active")
        assert (row.rule_final == "eligible") == (
            meets_age_and_art_duration
            and meets_lab_criteria
            and in_care
            and not excluded
        )
    assert {row.rule_final for row in rows} == {"eligible", "not elegible"}


def test_facility_counts_include_only_treated_patients_at_named_facilities(
    spark, warehouse
):
    add_regular_patient(warehouse, "eligible", viral_load="1000")
    add_regular_patient(warehouse, "high load", viral_load="1001")
    for nid, hdd in (("lapsed", "AAA001"), ("unplaced", None)):
        warehouse.patient(nid, hdd=hdd)
        warehouse.pickup(nid, "2019-10-01", "2019-11-22")
    warehouse.patient("untreated")
    counts = six_month.six_month_facility_counts(spark, warehouse.save())
    assert collect_sorted_rows(counts) == [("Norte", "Alto", "CS Um", 2, 1, 1, 2)]
