import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caretrail.definitions import build_dataset_sql
from caretrail.operators import partitions
from caretrail.sinks.versioned import VersionedTable
from caretrail.sources.snapshot import SourceError
from caretrail.sources.tables import ALL_TABLES, CONSULTS, LAB_RESULTS, PICKUPS
from caretrail.streaming import care, pickups, runner
from tests.support.compare import (
    assert_matches_sql,
    collect_by_nid,
    collect_sorted_rows,
)
from tests.support.frames import get_executed_plan, interrupt, count_rows_per_task

JOBS = [
    pickups.stream_latest_pickup,
    pickups.stream_dispensing_counts,
    pickups.stream_missed_pickups,
    care.stream_high_viral_load_followup,
    care.stream_active_by_facility,
]
NUM_BATCHES = 3


def copy_batch_to_inbox(source, inbox, part):
    """Copy one random share of each event table, and with the first share all other tables."""
    for table in ALL_TABLES:
        rows = pq.read_table(Path(source, table.file_name))
        if table in (PICKUPS, CONSULTS, LAB_RESULTS):
            shuffled = random.Random(7).sample(range(len(rows)), len(rows))
            rows = rows.take(shuffled[part::NUM_BATCHES])
        elif part > 0:
            continue
        folder = inbox / table.file_name
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, folder / f"{part}.parquet")
    return str(inbox)


@pytest.mark.parametrize("job", JOBS)
def test_order_batches_and_a_replay_change_nothing(
    spark, awkward, tmp_path, monkeypatch, job
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    upsert = VersionedTable.upsert
    job(spark, copy_batch_to_inbox(awkward, inbox, 0), output)

    def stop_before_the_stream_commits(*args, **kwargs):
        upsert(*args, **kwargs)
        interrupt()

    copy_batch_to_inbox(awkward, inbox, 1)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "upsert", stop_before_the_stream_commits)
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job(
                spark, copy_batch_to_inbox(awkward, inbox, 2), output, files_per_batch=1
            )

    final = job(spark, str(inbox), output, files_per_batch=1)
    assert_matches_sql(final, build_dataset_sql(job.__name__), awkward)


def test_late_rows_amend_and_withdraw_alerts(spark, warehouse, output):
    def alerts():
        return collect_by_nid(
            pickups.stream_missed_pickups(spark, warehouse.save(), output),
            "return_date",
        )

    for nid in ("away", "came late", "came in time"):
        warehouse.pickup(nid, "2019-09-01", "2019-10-01")
    assert alerts() == {"away": None, "came late": None, "came in time": None}
    warehouse.pickup("came late", "2019-10-30", "2020-01-30")
    warehouse.pickup("came in time", "2019-10-29", "2020-01-29")
    assert alerts() == {"away": None, "came late": date(2019, 10, 30)}


def test_a_row_resent_in_a_later_run_counts_once(spark, warehouse, output):
    def counts():
        table = pickups.stream_dispensing_counts(spark, warehouse.save(), output)
        return collect_sorted_rows(table, "month_start", "n_pickups")

    warehouse.pickup("1", "2019-01-05", idtarv=1, copies=500)
    assert counts() == [(date(2019, 1, 1), 1)]
    warehouse.pickup("1", "2019-01-05", idtarv=1)
    assert counts() == [(date(2019, 1, 1), 1)]
    warehouse.pickup("1", "2019-01-05", idtarv=1)
    warehouse.pickup("1", "2019-01-05", idtarv=2)
    assert counts() == [(date(2019, 1, 1), 2)]


def test_unusable_pickups_are_set_aside_once(spark, warehouse, output):
    warehouse.pickup(None, "2019-01-01")
    warehouse.pickup("1", "2019-02-30")
    source = warehouse.save()
    for _ in range(2):
        assert pickups.stream_latest_pickup(spark, source, output).isEmpty()
    quarantine = spark.read.parquet(f"{output}/pickup_quarantine")
    assert collect_by_nid(quarantine, "datatarv", "reason") == {
        None: ("2019-01-01", "no_nid"),
        "1": ("2019-02-30", "no_date"),
    }


@pytest.mark.parametrize(
    "job", [pickups.stream_dispensing_counts, pickups.stream_missed_pickups]
)
def test_a_folder_without_files_gives_an_empty_table(spark, tmp_path, output, job):
    (tmp_path / "t_tarv.parquet").mkdir()
    assert job(spark, str(tmp_path), output).isEmpty()


def test_a_mistyped_source_is_not_taken_for_an_idle_one(spark, tmp_path, output):
    with pytest.raises(SourceError, match="t_tarv is missing"):
        pickups.stream_latest_pickup(spark, str(tmp_path), output)


def test_a_resend_with_a_later_entry_time_counts_once(spark, warehouse, output):
    in_time = datetime(2019, 1, 6)
    late = datetime(2019, 6, 1)
    for first, second in ((in_time, late), (late, in_time)):
        warehouse.pickup("1", "2019-01-05", idtarv=1, entered_at=first)
        warehouse.pickup("1", "2019-01-05", idtarv=2, entered_at=second)
        counts = pickups.stream_dispensing_counts(spark, warehouse.save(), output)
    assert collect_sorted_rows(counts, "n_pickups", "n_late") == [(2, 0)]


def test_a_batch_of_one_site_reads_only_that_sites_history(
    spark, warehouse, output, monkeypatch
):
    sites = ["north", "south", "east", "west"]
    read = VersionedTable.read
    sites_read = []

    def recording(table, keys=None):
        rows = read(table, keys)
        if keys is not None:
            files = [file.removeprefix("file://") for file in rows.inputFiles()]
            sites_read.append(set(pq.read_table(files)["accessfilepath"].to_pylist()))
        return rows

    for site in sites:
        warehouse.pickup("1", "2017-01-01", accessfilepath=site)
    pickups.stream_missed_pickups(spark, warehouse.save(), output)
    for batch in range(20):
        day = date(2018, 1 + batch // 2, 1)
        warehouse.pickup("1", day, accessfilepath=sites[batch % 2], copies=3)
        source = warehouse.save()
    monkeypatch.setattr(VersionedTable, "read", recording)
    alerts = pickups.stream_missed_pickups(spark, source, output, files_per_batch=1)

    assert sorted(map(tuple, sites_read)) == [("north",)] * 20 + [("south",)] * 20
    assert_matches_sql(alerts, build_dataset_sql("stream_missed_pickups"), source)
    history = VersionedTable.open(spark, f"{output}/_history/pickup_days").read()
    assert (history.count(), len(history.inputFiles())) == (24, 6)


def test_lists_for_other_dates_reuse_the_history(spark, warehouse, output):
    def alerts(as_of):
        listed = pickups.stream_missed_pickups(
            spark, warehouse.save(), output, as_of=as_of
        )
        return collect_by_nid(listed, "days_overdue")

    warehouse.pickup("1", "2019-09-01", "2019-10-01")
    assert alerts(date(2019, 10, 29)) == {}
    # Corrupted on purpose: a job that read this file again would fail.
    (warehouse.folder / PICKUPS.file_name / "part-0.parquet").write_text(
        "no longer Parquet"
    )
    warehouse.pickup("2", "2019-08-01", "2019-09-01")
    assert alerts(date(2019, 10, 30)) == {"1": 29, "2": 59}
    assert alerts(date(2019, 10, 29)) == {"2": 58}


def test_a_large_batch_is_condensed_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    events = spark.range(4000, numPartitions=1).selectExpr("id DIV 2 AS key", "id")
    counts = count_rows_per_task(runner.History("pairs", ["key"]).condense(events))
    assert sum(counts) == 2000
    assert max(counts) <= 100


def test_alerts_are_derived_in_small_tasks_after_one_shuffle(
    spark, warehouse, output, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    missed, derived = pickups.missed_appointments, []

    def recording(*args):
        derived.append(missed(*args))
        return derived[-1]

    monkeypatch.setattr(pickups, "missed_appointments", recording)
    for number in range(2000):
        warehouse.pickup(str(number), "2019-01-01")
    assert (
        pickups.stream_missed_pickups(spark, warehouse.save(), output).count() == 2000
    )
    (alerts,) = derived
    assert max(count_rows_per_task(alerts)) <= 100
    assert get_executed_plan(alerts).count("Exchange hashpartitioning") == 1


def test_state_is_kept_off_the_heap_in_any_session(spark, warehouse, output):
    session = spark.newSession()
    assert session.conf.get(runner.STATE_STORE_PROVIDER_KEY, None) is None
    warehouse.pickup("1", "2019-01-01")
    pickups.stream_latest_pickup(session, warehouse.save(), output)
    assert (
        runner.ROCKSDB_STATE_STORE_PROVIDER
        in Path(output, "_checkpoints/latest_pickup/offsets/0").read_text()
    )
