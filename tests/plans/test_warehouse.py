from datetime import date
from pathlib import Path

import pytest
from caretrail.filesystem import Folder
from caretrail.plans.warehouse import deliveries, quarterly_run
from caretrail.plans.warehouse.load import patient_dates_revised, warehouse_typed_load
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot, SourceError
from caretrail.sources.tables import PATIENT_KEY, PICKUP_KEY, PICKUPS
from tests.support.compare import collect_by_nid, collect_sorted_rows
from tests.support.frames import Interrupted, interrupt
from tests.support.warehouse import OTHER_SITE, WarehouseBuilder


@pytest.mark.parametrize(
    "job", [warehouse_typed_load, quarterly_run.quarterly_datasets_run]
)
def test_incomplete_snapshot_fails_before_writing_output(spark, tmp_path, output, job):
    with pytest.raises(SourceError):
        job(spark, str(tmp_path), output)
    assert not Path(output).exists()


def test_typed_load_casts_valid_rows_and_quarantines_invalid_rows(
    spark, warehouse, output
):
    warehouse.patient("1")
    warehouse.consult("1", "2019-01-31", copies=2)
    warehouse.consult("1", "01/31/2019")
    for nid in ("1", "stranger", None):
        warehouse.consult(nid, "31/01/2019")
    source = warehouse.save()
    original_contents = {
        file: file.read_bytes() for file in Path(source).rglob("part-*")
    }
    load_summary_df = warehouse_typed_load(spark, source, output)
    assert ("t_seguimento", 6, 1, 1, 1, 1, 2) in collect_sorted_rows(load_summary_df)
    typed_df = spark.read.parquet(f"{output}/typed/t_seguimento.parquet")
    assert collect_sorted_rows(typed_df, "dataseguimento") == [(date(2019, 1, 31),)] * 2
    quarantine_df = spark.read.parquet(f"{output}/quarantine/t_seguimento")
    assert collect_by_nid(quarantine_df, "dataseguimento", "reason") == {
        None: ("31/01/2019", "no_nid"),
        "stranger": ("31/01/2019", "no_patient"),
        "1": ("31/01/2019", "no_date"),
    }
    assert original_contents == {
        file: file.read_bytes() for file in Path(source).rglob("part-*")
    }


def test_resumed_quarterly_run_builds_only_missing_datasets(
    spark, warehouse, output, monkeypatch
):
    warehouse.patient("1")
    warehouse.pickup("1", "2017-01-10")
    source = warehouse.save()
    target = Output(spark, output)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(quarterly_run, "clinical_summary", interrupt)
        quarterly_run.quarterly_datasets_run(spark, source, output)
    assert target.versioned("quarterly/active_status", PATIENT_KEY).exists()
    assert not target.versioned("quarterly/patient_summary", PATIENT_KEY).exists()
    assert not target.versioned("quarterly/manifest", ["dataset_name"]).exists()

    manifest_df = quarterly_run.quarterly_datasets_run(spark, source, output)
    row_counts = dict(collect_sorted_rows(manifest_df, "dataset_name", "n_rows"))
    assert row_counts.pop("viral_load_suppression") == 0
    assert list(row_counts.values()) == [1] * 6
    commit_counts = [
        len(list(table_dir.glob("commits/0*")))
        for table_dir in Path(output, "quarterly").iterdir()
    ]
    assert commit_counts == [1] * 8


def write_pickup_batch(landing_dir, number, *pickups):
    builder = WarehouseBuilder(landing_dir / str(number))
    for fields in pickups:
        builder.pickup("1", "2019-01-01", **fields)
    return builder.save()


def test_interrupted_merge_resumes_from_next_batch(
    spark, tmp_path, output, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    columns = ("idtarv", "dias", "first_delivery", "last_delivery")
    table = Output(spark, output).versioned("pickups", PICKUP_KEY)
    first_batch = write_pickup_batch(
        landing_dir,
        2,
        {"idtarv": 1, "dias": 30, "copies": 2},
        {"idtarv": 2, "dias": 30},
    )
    deliveries.merge_pickup_deliveries(spark, str(landing_dir), output)

    write_pickup_batch(
        landing_dir,
        10,
        {"idtarv": 2, "dias": 28},
        {"idtarv": 1, "accessfilepath": OTHER_SITE},
    )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Folder, "create_json", interrupt)
        deliveries.merge_pickup_deliveries(spark, str(landing_dir), output)
    assert collect_sorted_rows(table.read(), *columns) == [(1, 30, 2, 2), (2, 30, 2, 2)]
    assert deliveries.get_merged_delivery_numbers(table) == [2]

    expected_rows = [(1, None, 10, 10), (1, 30, 2, 2), (2, 28, 2, 10)]
    resumed_df = deliveries.merge_pickup_deliveries(spark, str(landing_dir), output)
    assert collect_sorted_rows(resumed_df, *columns) == expected_rows
    deliveries.merge_delivery(table, 2, Snapshot(spark, first_batch).raw(PICKUPS))
    assert collect_sorted_rows(table.read(), *columns) == expected_rows
    assert deliveries.get_merged_delivery_numbers(table) == [2, 10]


def test_merge_rejects_out_of_order_batch(spark, tmp_path, output):
    landing_dir = tmp_path / "inbox"
    write_pickup_batch(landing_dir, 2, {"idtarv": 1, "dias": 28})
    deliveries.merge_pickup_deliveries(spark, str(landing_dir), output)
    write_pickup_batch(landing_dir, 1, {"idtarv": 1, "dias": 30})
    with pytest.raises(SourceError, match="would undo the later delivery 2"):
        deliveries.merge_pickup_deliveries(spark, str(landing_dir), output)
    assert collect_sorted_rows(
        Output(spark, output).versioned("pickups", PICKUP_KEY).read(), "dias"
    ) == [(28,)]


def test_exit_is_voided_only_by_visit_after_exit_date(spark, warehouse):
    for nid, pickup_date in (
        ("on the day", "2018-05-01"),
        ("a day later", "2018-05-02"),
    ):
        warehouse.patient(nid, None, datasaidatarv="2018-05-01")
        warehouse.pickup(nid, pickup_date)
    warehouse.patient("unknown", None)
    revised_df = patient_dates_revised(spark, warehouse.save())
    assert collect_by_nid(
        revised_df, "revised_start", "revised_exit", "exit_voided"
    ) == {
        "on the day": (date(2018, 5, 1), date(2018, 5, 1), False),
        "a day later": (date(2018, 5, 2), None, True),
        "unknown": (None, None, False),
    }
