import math
from datetime import date, timedelta
from pathlib import Path

import pytest

from caretrail.definitions import build_dataset_sql
from caretrail.operators.checks import CheckFailed
from caretrail.plans.attendance.punctuality import approx_lateness_percentiles
from caretrail.plans.programme import dispensing
from caretrail.plans.programme.care_models import care_model_evaluation
from caretrail.plans.programme.late_presentation import advanced_disease_at_start
from caretrail.plans.programme.patient_lists import (
    diagnosis_to_treatment,
    lost_patient_reasons,
)
from caretrail.plans.programme.pcr_linkage import pcr_linkage_to_treatment
from caretrail.plans.programme.support_groups import (
    support_group_list,
    support_group_trend,
)
from caretrail.plans.programme.tracing import tracing_outcomes
from caretrail.sources.tables import GROUPS, MEMBERSHIPS, TRACINGS
from tests.support.compare import collect_by_nid, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward", "large"])
def source(request, awkward, samples):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def collect_by_site_and_year(name, source):
    rows = run_sql(build_dataset_sql(name), source).to_pylist()
    return {(site, year): value for site, year, value in map(dict.values, rows)}


def test_stored_sketches_estimate_patients_served_within_five_percent(
    spark, source, output
):
    estimates_df = dispensing.approx_patients_served(spark, source, output)
    exact = collect_by_site_and_year("exact_patients_served", source)
    actual = collect_sorted_rows(
        estimates_df, "accessfilepath", "pickup_year", "approx_nids"
    )
    assert {(site, year): n for site, year, n in actual} == pytest.approx(
        exact, rel=0.05, abs=2
    )

    sketches_df = spark.read.parquet(f"{output}/patients_served_sketches")
    merged_total_df = dispensing.estimate_patients_served(
        sketches_df.union(sketches_df)
    ).filter("breakdown = 'total'")
    assert merged_total_df.first().approx_nids == pytest.approx(
        exact[None, None], rel=0.05
    )


def test_lateness_percentile_rank_error_is_within_one_percent(spark, source):
    exact = collect_by_site_and_year("sorted_pickup_delays", source)
    actual = collect_sorted_rows(approx_lateness_percentiles(spark, source))
    assert len(actual) == len(exact)
    for site, year, n, *percentiles in actual:
        delays = exact[site, year]
        assert n == len(delays)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert value in delays[max(min_rank - 1, 0) : max_rank]


def test_dispensing_counts_pickups_and_distinct_dates(spark, warehouse):
    for nid, day in (("1", 1), ("1", 31), ("2", 31), (None, 31)):
        warehouse.pickup(nid, f"2019-01-{day:02d}", dias=30, copies=2)
    counts_df = dispensing.dispensing_counts(spark, warehouse.save())
    assert collect_sorted_rows(
        counts_df, "pickup_type", "n_pickups", "n_dates", "n_nids"
    ) == [("1M", 4, 2, 2)]


def test_report_is_not_written_when_classification_drops_rows(
    spark, awkward, output, monkeypatch
):
    classify = dispensing.classified
    monkeypatch.setattr(
        dispensing, "classified", lambda df: classify(df).filter("dias > 0")
    )
    with pytest.raises(CheckFailed, match="classifying"):
        dispensing.dispensing_counts(spark, awkward, output)
    assert not Path(output, "dispensing_counts").exists()


def test_support_group_list_is_partitioned_by_province(spark, warehouse, output):
    warehouse.facility("AAA002", provincia="Sul")
    warehouse.add(GROUPS, numgaac=1, hdd="AAA001", datainicio="2015-10-01")
    warehouse.add(GROUPS, numgaac=2, hdd="AAA002", datainicio="2015-10-01")
    warehouse.add(GROUPS, numgaac=3, hdd="AAA002", datainicio="2015-09-30")
    support_group_list(spark, warehouse.save(), output)
    south_df = spark.read.parquet(f"{output}/support_group_list/extract=Sul-*")
    assert collect_sorted_rows(south_df, "provincia", "numgaac") == [("Sul", 2)]


def test_support_group_uses_earliest_end_date_on_or_after_start(spark, warehouse):
    group_periods = [
        (1, "2015-10-31", "2015-10-31"),
        (2, "2015-10-01", None),
        (3, None, "2015-11-01"),
    ]
    group_periods += [(4, "2015-10-05", "2015-10-04"), (4, "2015-11-05", "2015-12-01")]
    for group_id, start, end in group_periods:
        date_fields = {"datainicio": start, "datadesintegracao": end}
        warehouse.add(GROUPS, copies=2, numgaac=group_id, hdd="AAA001", **date_fields)
    trend_df = support_group_trend(spark, warehouse.save(), last_date=date(2015, 12, 1))
    assert [row[2:] for row in collect_sorted_rows(trend_df)] == [
        (3, 1, 2),
        (0, 0, 2),
        (0, 1, 1),
    ]


def test_days_to_treatment_can_be_negative_or_null(spark, warehouse):
    warehouse.patient("started before", "2015-09-30", datadiagnostico="2015-10-01")
    warehouse.patient("waiting", None, datadiagnostico="2015-10-01")
    warehouse.patient("too early", datadiagnostico="2015-09-30")
    wait_times_df = diagnosis_to_treatment(spark, warehouse.save())
    assert collect_by_nid(wait_times_df, "days_to_start") == {
        "started before": -1,
        "waiting": None,
    }


def test_cases_are_compared_with_controls_in_same_stratum(spark, warehouse, output):
    def add_patient(nid, supply_days, retained, **fields):
        warehouse.patient(nid, **fields)
        warehouse.pickup(
            nid,
            "2018-12-21",
            "2020-01-01" if retained else "2019-02-01",
            dias=supply_days,
        )

    add_patient("case", 83, True, datadiagnostico="2017-01-10")
    add_patient("control", 35, True, datadiagnostico="2017-01-11")
    add_patient("lost control", 21, False)
    add_patient("neither", 36, False)
    add_patient("ageless case", 187, False, datanasc=None)
    add_patient("ageless control", 30, False, datanasc=None)
    add_patient("unmatched case", 90, True, datanasc="1988-12-31")
    warehouse.add(MEMBERSHIPS, nid="neither", datainscricao="2018-12-21", copies=2)
    warehouse.add(
        MEMBERSHIPS, nid="case", datainscricao="2018-01-01", datasaida="2018-12-21"
    )
    assert collect_sorted_rows(
        care_model_evaluation(spark, warehouse.save(), output)
    ) == [
        ("long_supply", "Norte", 3, 2, 0.5, 0.25),
        ("same_day_start", "Norte", 1, 0, None, None),
        ("support_group", "Norte", 1, 1, 0.0, 2 / 3),
    ]
    assert spark.read.parquet(f"{output}/care_model_patients").count() == 6 + 1 + 7


def test_absence_ends_at_first_pickup_after_absence_start(spark, warehouse):
    absence_start = date(2019, 9, 20)
    for days_absent in (0, 90, 91, 93):
        warehouse.patient(str(days_absent))
        warehouse.add(
            TRACINGS, nid=str(days_absent), datacomecoufaltar=absence_start, copies=2
        )
        warehouse.pickup(str(days_absent), absence_start + timedelta(days_absent))
    warehouse.patient("unplaced", hdd=None)
    for day in ("2019-09-22", "2019-09-23", None):
        warehouse.add(TRACINGS, nid="unplaced", datacomecoufaltar=day)
    assert collect_sorted_rows(tracing_outcomes(spark, warehouse.save())) == [
        (None, 2020, 1, 0, 0, 1, 0.0),
        ("Norte", 2019, 4, 1, 1, 2, 0.25),
    ]


def test_advanced_disease_uses_only_findings_in_baseline_window(spark, warehouse):
    start = date(2017, 1, 10)
    cd4_kwargs = {"codexame": "CD4", "codparametro": "ABSOLUTO"}
    for value, offset_days in {"199": -180, "200": 0, "50": -181, "<200": 0}.items():
        warehouse.patient(value, start)
        warehouse.result(value, start + timedelta(offset_days), value, **cd4_kwargs)
    for stage, offset_days in {"iii b": 30, "IV": 31, "II": 0, "": 0}.items():
        warehouse.patient(f"stage {stage}", start)
        warehouse.consult(
            f"stage {stage}", start + timedelta(offset_days), estadiooms=stage
        )
    warehouse.patient("unplaced", "2012-01-01", hdd=None)
    assert collect_sorted_rows(advanced_disease_at_start(spark, warehouse.save())) == [
        (None, 2012, 1, 0, 0, 0, None),
        ("Norte", 2017, 8, 4, 2, 2, 0.5),
    ]


def test_lost_patient_reasons_cover_two_fiscal_years(spark, warehouse):
    warehouse.patient("1", None)
    reasons_by_date = {
        "2017-09-20": "viajou",
        "2017-09-21": " viajou",
        "2018-12-21": "?",
        "2019-09-20": "",
    }
    for day, code in reasons_by_date.items():
        warehouse.add(TRACINGS, nid="1", datacomecoufaltar=day, codmotivoabandono=code)
    reasons_df = lost_patient_reasons(spark, warehouse.save())
    assert collect_sorted_rows(
        reasons_df, "fiscal_quarter", "age", "months_on_art", "reason"
    ) == [
        (1, 27, None, "Travel"),
        (2, 28, None, None),
        (4, 29, None, "No reason Specified"),
    ]


def test_reconciliation_counts_duplicates_removed_from_report(spark, warehouse):
    warehouse.pickup("1", "2015-10-01", dias=30, copies=3)
    for day in ("2015-09-30", "2015-10-01", None):
        warehouse.pickup("2", day, dias=30)
    reconciliation_df = dispensing.qc_dispensing_reconciliation(spark, warehouse.save())
    assert collect_sorted_rows(reconciliation_df) == [
        ("Norte", "Alto", 4, 2, 1, 2, 0.5)
    ]


def test_linkage_is_measured_from_first_positive_pcr_to_first_pickup(spark, warehouse):
    def add_pcr_result(nid, day, finding=" positivo"):
        warehouse.result(nid, day, None, codexame="PCR", codparametro=finding, copies=2)

    diagnosis_date = date(2018, 9, 20)
    for wait_days in (-1, 0, 30, 31, 900):
        warehouse.patient(str(wait_days))
        warehouse.pickup(str(wait_days), diagnosis_date + timedelta(wait_days))
        add_pcr_result(str(wait_days), "2018-01-01", "NEGATIVO")
        add_pcr_result(str(wait_days), diagnosis_date)
        add_pcr_result(str(wait_days), "2018-10-01")
    for nid, day in {
        "just in time": "2019-11-21",
        "recent": "2019-11-22",
        "undated": None,
    }.items():
        warehouse.patient(nid, hdd=None)
        warehouse.pickup(nid, "2019-01-01")
        add_pcr_result(nid, day)
    add_pcr_result("no patient", diagnosis_date)
    assert collect_sorted_rows(pcr_linkage_to_treatment(spark, warehouse.save())) == [
        (None, 2020, 1, 1, 0, 0, 0, None),
        ("Norte", 2018, 5, 1, 2, 1, 1, 0.5),
    ]
