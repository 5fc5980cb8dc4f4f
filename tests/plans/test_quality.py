from datetime import date
from pathlib import Path

from caretrail.periods import monthly_dates
from caretrail.plans.quality.dates import last_day_pickups, qc_next_before_visit
from caretrail.plans.quality.duplicates import (
    qc_duplicate_nids,
    qc_identity_conflicts,
    qc_same_person_many_nids,
    qc_transfers,
)
from caretrail.plans.quality.sites import (
    fetch_partner_rows,
    qc_facility_keys,
    qc_partner_extracts,
    qc_unlisted_facilities,
    site_reporting_gaps,
)
from caretrail.plans.quality.trace import qc_patient_trace
from tests.support.compare import collect_by_nid, collect_sorted_rows
from tests.support.warehouse import OTHER_SITE, SITE


def test_fetches_partner_rows_by_prefix(spark, warehouse, output):
    for nid, hdd in enumerate(["AAA001", "aaa002", "AAB001", "B", None]):
        warehouse.patient(str(nid), hdd=hdd)
    counts_df = qc_partner_extracts(spark, warehouse.save(), output)
    assert collect_sorted_rows(counts_df, "partner", "n_patients") == [
        (None, 1),
        ("AAA", 2),
        ("AAB", 1),
        ("B", 1),
    ]
    for prefix, nids in {"aaa": "01", "AA": "012", "AAA002": "1", "C": ""}.items():
        assert collect_sorted_rows(
            fetch_partner_rows(spark, output, prefix), "nid"
        ) == [(nid,) for nid in nids]


def test_retention_deduplication_drops_duplicates_and_keeps_conflicts(
    spark, warehouse, output
):
    warehouse.patient("alone", copies=2)
    for nid, other_site_sex in (("copy", "f"), ("conflict", "M")):
        warehouse.patient(nid, hdd=None)
        warehouse.patient(nid, hdd=None, sexo=other_site_sex, accessfilepath=OTHER_SITE)
    duplicates_df = qc_duplicate_nids(spark, warehouse.save(), output)
    assert collect_sorted_rows(duplicates_df, "nid", "n_versions", "redundant") == [
        ("conflict", 2, False),
        ("conflict", 2, False),
        ("copy", 1, False),
        ("copy", 1, True),
    ]
    deduplicated_df = spark.read.parquet(f"{output}/retention_deduplicated")
    assert collect_sorted_rows(deduplicated_df, "nid", "accessfilepath") == [
        ("alone", SITE),
        ("conflict", SITE),
        ("conflict", OTHER_SITE),
        ("copy", SITE),
    ]


def test_traces_requested_nid_across_all_source_files(spark, warehouse):
    warehouse.patient("o'1", "2017-01-10")
    warehouse.patient("other")
    warehouse.pickup("o'1", "2017-01-10", copies=2)
    warehouse.consult("o'1", "N/A", accessfilepath=OTHER_SITE)
    trace_df = qc_patient_trace(spark, warehouse.save(), nids=["o'1", "unknown"])
    assert collect_sorted_rows(trace_df, "step_no", "origin") == [
        (1, "consult"),
        (2, "patient"),
        (3, "pickup"),
        (4, "cohort"),
    ]


def test_empty_month_is_a_gap_only_at_high_volume_sites(spark, warehouse):
    for month in (1, 2, 4):
        warehouse.pickup("1", date(2019, month, 28), copies=40)
        warehouse.pickup(
            "1", date(2019, month, 28), copies=4, accessfilepath=OTHER_SITE
        )
    period = {"first_date": date(2019, 1, 31), "last_date": date(2019, 4, 1)}
    monthly_df = site_reporting_gaps(spark, warehouse.save(), **period)
    assert monthly_df.count() == 8
    assert collect_sorted_rows(monthly_df.filter("is_gap")) == [
        (SITE, date(2019, 3, 1), 0, 40.0, True)
    ]


def test_outage_is_a_gap_regardless_of_duration_or_start_date(spark, warehouse):
    for month_index, day in enumerate(monthly_dates(date(2018, 1, 5), 24)):
        if month_index < 12:
            warehouse.pickup("1", day, copies=100)
        elif month_index % 2:
            warehouse.pickup("1", day)
        if month_index < 3:
            warehouse.pickup("1", day, copies=50, accessfilepath=OTHER_SITE)
    warehouse.pickup("1", None, accessfilepath="never dated")
    monthly_df = site_reporting_gaps(
        spark, warehouse.save(), first_date=date(2019, 1, 1)
    )
    assert collect_sorted_rows(
        monthly_df, "accessfilepath", "usual_rows", "is_gap"
    ) == [
        *[(SITE, 100.0, True)] * 12,
        *[(OTHER_SITE, 50.0, True)] * 12,
    ]


def test_empty_and_null_partners_get_separate_partitions(spark, warehouse, output):
    warehouse.patient("empty", hdd="")
    warehouse.patient("missing", hdd=None)
    qc_partner_extracts(spark, warehouse.save(), output)
    partition_dirs = Path(output, "retention_by_partner").glob("extract=*")
    partition_nids = [
        collect_sorted_rows(spark.read.parquet(str(path)), "nid")
        for path in partition_dirs
    ]
    assert sorted(partition_nids) == [[("empty",)], [("missing",)]]


def test_tied_last_pickups_are_ambiguous_only_when_values_differ(spark, warehouse):
    warehouse.pickup("agree", "2019-12-31", codregime="tld", copies=2)
    warehouse.pickup("agree", "12/31/2019", codregime="TLD ")
    warehouse.pickup("agree", "2020-01-01")
    warehouse.pickup("differ", "2019-05-01", "2019-06-01")
    warehouse.pickup("differ", "2019-05-01", None)
    warehouse.pickup("differ", None)
    assert collect_sorted_rows(
        last_day_pickups(spark, warehouse.save()), "idtarv", "n_tied", "ambiguous"
    ) == [*[(1, 2, False), (2, 2, False), (4, 2, True), (5, 2, True)]]


def test_transfer_requires_two_named_facilities(spark, warehouse):
    warehouse.facility(accessfilepath=OTHER_SITE, designacao="CS Dois")
    warehouse.patient("moved", datanasc=None, codestado=" transferido para", copies=2)
    warehouse.patient("moved", datanasc="N/A", accessfilepath=OTHER_SITE)
    warehouse.patient("unlisted", datanasc=None)
    for nid in ("moved", "unlisted"):
        warehouse.patient(nid, datanasc=None, accessfilepath="no facilities")
    assert collect_sorted_rows(qc_transfers(spark, warehouse.save())) == [
        ("moved", None, "F", 2, 3, 1)
    ]


def test_same_day_or_null_next_appointment_is_not_flagged(spark, warehouse):
    for nid, due_date in {
        "before": "2019-04-30",
        "same day": "2019-05-01",
        "none": None,
    }.items():
        warehouse.patient(nid)
        warehouse.pickup(nid, "2019-05-01", due_date)
    warehouse.patient("undated row")
    warehouse.consult("undated row", "2019-05-01")
    warehouse.consult("undated row", None, "2019-01-01")
    assert collect_by_nid(
        qc_next_before_visit(spark, warehouse.save()), "pickup_flaw", "consult_flaw"
    ) == {
        "before": (True, False),
        "undated row": (False, True),
    }


def test_identity_conflict_requires_two_distinct_non_null_values(spark, warehouse):
    other_site_overrides = {
        "birth": {"datanasc": "1990-05-06"},
        "sex": {"sexo": "M"},
        "age": {"idade": 27},
        "spelling": {"datanasc": "05/05/1990", "sexo": "f ", "idade": 26},
        "unknown": {"datanasc": None},
    }
    for nid, fields in other_site_overrides.items():
        warehouse.patient(nid, idade=26)
        warehouse.patient(nid, accessfilepath=OTHER_SITE, **fields)
    assert collect_sorted_rows(qc_identity_conflicts(spark, warehouse.save())) == [
        ("age", "age", date(1990, 5, 5), "F", 2),
        ("birth_date", "birth", None, "F", 2),
        ("sex", "sex", date(1990, 5, 5), None, 2),
    ]


def test_same_person_check_matches_equal_or_null_last_pickup_dates(spark, warehouse):
    last_pickups = {
        "10": "2019-05-01",
        "9": "05/01/2019",
        "8": "2019-05-02",
        "a": None,
        "B": "N/A",
    }
    for nid, day in last_pickups.items():
        warehouse.patient(nid)
        warehouse.pickup(nid, day)
    groups_df = qc_same_person_many_nids(spark, warehouse.save())
    assert collect_sorted_rows(
        groups_df, "max_pickup", "n_nids", "first_nid", "last_nid"
    ) == [
        (None, 2, "B", "a"),
        (date(2019, 5, 1), 2, "10", "9"),
    ]


def test_reports_facilities_listed_only_in_other_source_files(spark, warehouse):
    warehouse.facility(accessfilepath="a copy")
    warehouse.facility(accessfilepath="an old copy", designacao=None)
    warehouse.patient("listed")
    warehouse.patient("elsewhere", accessfilepath=OTHER_SITE)
    warehouse.patient("no id", hdd=None)
    source = warehouse.save()
    assert collect_sorted_rows(
        qc_unlisted_facilities(spark, source), "nid", "provincia", "designacao"
    ) == [
        ("elsewhere", "Norte", None),
        ("elsewhere", "Norte", "CS Um"),
        ("no id", None, None),
    ]
    assert collect_sorted_rows(qc_facility_keys(spark, source)) == [
        (SITE, None, 1, False, 0, 0, 0),
        (SITE, "AAA001", 1, True, 3, 2, 1),
        (OTHER_SITE, "AAA001", 1, False, 3, 2, 1),
    ]
