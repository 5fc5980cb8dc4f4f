from datetime import date, datetime, timedelta, timezone

import pytest

from caretrail.sources import snapshot as snapshots
from caretrail.sources.snapshot import Snapshot, SourceError
from caretrail.sources.tables import FACILITIES, PATIENTS, PICKUPS
from tests.support.compare import collect_by_nid, collect_sorted_rows
from tests.support.frames import make_df
from tests.support.warehouse import OTHER_SITE


def test_require_reports_all_missing_tables_and_columns(spark, tmp_path):
    make_df(spark, "HdD string", [("x",)]).write.parquet(
        str(tmp_path / "t_hdd.parquet")
    )
    with pytest.raises(
        SourceError, match=r"t_hdd lacks provincia, .*t_tarv is missing"
    ):
        Snapshot(spark, str(tmp_path)).require([FACILITIES, PICKUPS])


def test_facility_join_requires_matching_source_file(spark, warehouse):
    warehouse.patient("listed", copies=3)
    warehouse.patient("other file", accessfilepath=OTHER_SITE)
    warehouse.patient("no id", hdd=None)
    snapshot = Snapshot(spark, warehouse.save())
    provinces = collect_by_nid(snapshot.with_facility(snapshot.patients), "provincia")
    assert provinces == {"listed": "Norte", "other file": None, "no id": None}


def test_facility_join_on_id_only_fans_out_patient_rows(spark, warehouse):
    warehouse.facility(accessfilepath=OTHER_SITE, designacao="CS Antigo")
    warehouse.patient("1")
    snapshot = Snapshot(spark, warehouse.save())
    facility_names = collect_sorted_rows(
        snapshot.with_facility_by_id(snapshot.patients), "designacao"
    )
    assert facility_names == [("CS Antigo",), ("CS Um",)]


def test_large_facility_table_has_no_broadcast_hint(
    spark, warehouse, monkeypatch, capsys
):
    snapshot = Snapshot(spark, warehouse.save())
    snapshot.facilities("hdd").explain(extended=True)
    assert "broadcast" in capsys.readouterr().out
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_BYTES", 10)
    snapshot.facilities("hdd").explain(extended=True)
    assert "broadcast" not in capsys.readouterr().out


def test_entered_before_excludes_rows_at_or_after_utc_midnight(spark, warehouse):
    warehouse.patient("1")
    warehouse.pickup("migrated", "2019-01-01")
    midnight = datetime(2019, 10, 1, tzinfo=timezone.utc)
    warehouse.pickup("before", "2019-01-01", entered_at=midnight - timedelta(hours=1))
    warehouse.pickup("after", "2019-01-01", entered_at=midnight)
    earlier_snapshot = Snapshot(spark, warehouse.save()).entered_before(
        date(2019, 10, 1)
    )
    assert collect_sorted_rows(earlier_snapshot.pickups, "nid") == [
        ("before",),
        ("migrated",),
    ]
    assert earlier_snapshot.raw(PATIENTS).count() == 1
