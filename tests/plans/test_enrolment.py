from datetime import date

import pytest

from caretrail.operators.checks import CheckFailed
from caretrail.plans.enrolment import facilities
from caretrail.plans.enrolment.patients import (
    enrolment_patients,
    enrolment_rejected_lines,
    import_enrolment_files,
)
from caretrail.sinks.versioned import VersionedTable
from tests.support.compare import collect_by_nid, collect_sorted_rows
from tests.support.frames import make_df

LOCATION_SCHEMA = "vintage string, designacao string, distrito string, provincia string"
TOTALS_SCHEMA = f"{LOCATION_SCHEMA}, hdd string, enrol3mo bigint, enrol6mo bigint"
ELIGIBLE_SCHEMA = f"{LOCATION_SCHEMA}, n_eligible bigint"


def test_files_with_different_headers_are_unioned_and_cleaned(spark, tmp_path, output):
    # Synthetic extracts; the last line of the first is intentionally malformed.
    files = {
        "old": (
            "nid,provincia,maxofdatatarv\n"
            '01,Valmeria,5-Mar-19\n01,Valméria,05-Mar-19 0\n\n"2,x,\n'
        ),
        "new": "﻿Distrito,NID\r\nBralanda,02\r\nBralanda,\r\n",
    }
    for vintage, text in files.items():
        partition_dir = tmp_path / "inbox" / f"vintage={vintage}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "site.txt").write_bytes(text.encode())
    result = import_enrolment_files(spark, str(tmp_path / "inbox"), output)
    assert collect_by_nid(result, "vintage", "provincia", "maxofdatatarv") == {
        "01": ("old", "Valméria", date(2019, 3, 5)),
        "02": ("new", "Valméria", None),
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/enrolment_rows/vintage=new"), "nid"
    ) == [("02",)]
    quarantine = spark.read.parquet(f"{output}/enrolment_quarantine")
    assert collect_sorted_rows(quarantine, "file_name", "line_no", "problem") == [
        ("old/site.txt", 5, "malformed")
    ]


def test_final_report_includes_imported_files(spark, warehouse, tmp_path, output):
    warehouse.patient("1")
    warehouse.result("1", "2019-01-01", "40")
    # Synthetic extracts; the second patient switches to three-month pickups in the new vintage.
    for vintage, next_pickup in (("old", "5-Apr-19"), ("new", "5-Jun-19")):
        partition_dir = tmp_path / "inbox" / f"vintage={vintage}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "site.txt").write_text(
            "nid,provincia,distrito,designacao,maxofdatatarv,maxofdataproxima\n"
            "1,Norte,Alto,CS Um,5-Mar-19,5-Jun-19\n"
            f"2,Norte,Alto,CS Um,5-Mar-19,{next_pickup}\n"
        )
    import_dir = str(tmp_path / "imported")
    import_enrolment_files(spark, str(tmp_path / "inbox"), import_dir)
    report = facilities.eligible_enrolled_final(
        spark, warehouse.save(), output, imported=import_dir
    )
    assert collect_sorted_rows(report, "designacao", "enrol3mo", "n_eligible") == [
        ("CS Um", 2, 1)
    ]


def test_upsert_vintage_is_idempotent(spark, output):
    old = [("old", None, "D", None, "H1", 5, 1), ("old", "gone", "D", "P", "H2", 1, 1)]
    new = [("new", None, "D", "P", "H9", 2, 3), ("new", "added", None, "P", "H3", 4, 4)]
    table = VersionedTable(spark, output, facilities.FACILITY_NAME_KEY)
    facilities.overwrite_with_vintage(table, make_df(spark, TOTALS_SCHEMA, old))
    for _ in range(2):
        facilities.upsert_vintage(table, make_df(spark, TOTALS_SCHEMA, new))
        assert collect_sorted_rows(table.read()) == [
            (None, "D", None, "H1", 5, 3, "both"),
            ("added", None, "P", "H3", 4, 4, "new"),
            ("gone", "D", "P", "H2", 1, 1, "old"),
        ]


def test_one_to_one_join_rejects_duplicate_keys(spark):
    duplicates = make_df(
        spark, ELIGIBLE_SCHEMA, [("old", "A", None, "P", 1), ("old", "A", None, "P", 2)]
    )
    with pytest.raises(CheckFailed, match="eligible counts"):
        facilities.join_totals_with_eligible(
            make_df(spark, TOTALS_SCHEMA, []), duplicates
        )


def test_same_name_facilities_across_provinces_are_reconciled_by_position(spark):
    old = [("old", "A", "D", None, 5), ("old", "A", "D", "Q", 1)]
    new = [
        ("new", "A", "D", province, n) for province, n in (("P", 2), ("Q", 3), ("R", 4))
    ]
    reconciled = facilities.reconcile_eligible_counts(
        make_df(spark, ELIGIBLE_SCHEMA, old + new)
    )
    assert collect_sorted_rows(reconciled, "provincia", "n_eligible") == [
        (None, 5),
        ("Q", 3),
        ("Q", 4),
    ]


def test_patient_deduplication_keeps_row_with_both_latest_dates(spark, warehouse):
    # Synthetic extract; the last line is intentionally malformed.
    warehouse.extract(
        "site.txt",
        "new",
        "nid,maxofdatatarv,maxofdataproxima,maxofdataseguimento,maxofdataproximaconsulta",
        "in,1-Jan-19,19-Mar-19,1-Jan-19,17-Jul-19",
        "in,1-Dec-18,,1-Dec-18,",
        "out,1-Jan-19,18-Mar-19,1-Jan-19,18-Jul-19",
        "split,2-Jan-19,,1-Jan-19,",
        "split,1-Jan-19,,2-Jan-19,",
        "undated,,,,",
        '"open,,,,',
    )
    source = warehouse.save()
    assert collect_by_nid(
        enrolment_patients(spark, source), "enrol3mo", "enrol6mo"
    ) == {
        "in": (1, 1),
        "out": (0, 0),
        "undated": (0, 0),
    }
    totals = facilities.enrolment_facility_totals(spark, source)
    assert collect_sorted_rows(totals, "enrol3mo", "enrol6mo") == [(1, 1)]
    assert collect_sorted_rows(enrolment_rejected_lines(spark, source), "line_no") == [
        (8,)
    ]


def test_keeps_facilities_present_in_only_one_source_or_vintage(spark, warehouse):
    # Synthetic extracts; every line is a three-month pickup.
    header = "nid,provincia,distrito,designacao,maxofdatatarv,maxofdataproxima"
    pickup_date = "1-Jan-19"
    locations_by_vintage = {
        "old": ["Norte,Alto,CS Um"],
        "new": ["Norte,Alto,CS Um"] * 2 + ["Norte,,"],
    }
    for vintage, locations in locations_by_vintage.items():
        lines = (
            f"{nid},{location},{pickup_date},1-Apr-19"
            for nid, location in enumerate(locations)
        )
        warehouse.extract(f"{vintage}.txt", vintage, header, *lines)
    warehouse.patient("1")
    warehouse.result("1", "2019-03-21", "40")
    source = warehouse.save()
    totals = facilities.enrolment_vintage_upsert(spark, source)
    assert collect_sorted_rows(totals, "designacao", "enrol3mo", "found_in") == [
        (None, 1, "new"),
        ("CS Um", 2, "both"),
    ]
    merged = facilities.eligible_enrolled_merge(spark, source)
    assert collect_sorted_rows(
        merged, "vintage", "designacao", "n_eligible", "merge_side", "kept"
    ) == [
        ("new", None, None, 1, True),
        ("new", "CS Um", 1, 3, False),
        ("old", "CS Um", None, 1, True),
    ]
