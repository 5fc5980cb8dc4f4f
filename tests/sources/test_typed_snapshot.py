"""Test that the typed load's output is a valid snapshot and is cheaper to read than raw tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from caretrail.catalog import discover_jobs
from caretrail.definitions import build_dataset_sql, has_definition
from caretrail.periods import REPORT_DATE
from caretrail.plans.attendance.episodes import care_episodes
from caretrail.plans.laboratory.viral_load import viral_load_suppression
from caretrail.plans.programme.patient_lists import lost_patient_reasons
from caretrail.plans.quality.dates import date_field_audit
from caretrail.plans.retention.cohorts import build_long_term_cohort, retention_12m
from caretrail.plans.status.current import active_status
from caretrail.plans.status.history import status_visit_history
from caretrail.plans.summary.measures import clinical_stage_view
from caretrail.plans.summary.patients import patient_summary
from caretrail.plans.summary.switches import regimen_switch
from caretrail.plans.warehouse.load import warehouse_typed_load
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot, SourceError
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.frames import Interrupted, get_executed_plan, interrupt

JOBS = {name: job for name, job in discover_jobs().items() if has_definition(name)}


@pytest.fixture(scope="module")
def typed(spark, awkward, tmp_path_factory):
    output = tmp_path_factory.mktemp("plain")
    warehouse_typed_load(spark, awkward, str(output))
    return str(output / "typed")


@pytest.fixture(scope="module")
def bucketed(spark, awkward, tmp_path_factory):
    output = tmp_path_factory.mktemp("bucketed") / "d'água 50%"
    warehouse_typed_load(spark, awkward, str(output), buckets=4)
    return str(output / "typed")


@pytest.mark.parametrize("layout", ["typed", "bucketed"])
@pytest.mark.parametrize(
    "job", [active_status, retention_12m, status_visit_history, patient_summary]
)
def test_patient_jobs_match_on_typed_and_raw_snapshots(
    request, cluster, awkward, job, layout
):
    result_df = job(cluster, request.getfixturevalue(layout))
    assert assert_matches_sql(result_df, build_dataset_sql(job.__name__), awkward) > 0


def test_date_filters_are_pushed_down(cluster, typed):
    plan = get_executed_plan(regimen_switch(cluster, typed))
    assert "GreaterThanOrEqual(datatarv,2019-06-20)" in plan
    assert "RLIKE" not in plan


def test_bucketed_tables_are_grouped_and_joined_without_a_shuffle(cluster, bucketed):
    for job in (patient_summary, status_visit_history, regimen_switch):
        assert "Exchange hashpartitioning" not in get_executed_plan(
            job(cluster, bucketed)
        )
    assert [
        table for table in cluster.catalog.listTables() if not table.isTemporary
    ] == []


def test_bucketed_cohort_aggregates_visits_before_shuffle(cluster, bucketed):
    plan = get_executed_plan(
        build_long_term_cohort(Snapshot(cluster, bucketed), [12], REPORT_DATE)
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    (visit_shuffle_input,) = (
        node for node in shuffle_inputs if "datainiciotarv" not in node
    )
    assert "partial_max" in visit_shuffle_input


def test_bucketing_is_applied_despite_skewed_patient_key(spark, warehouse, output):
    for nid in map(str, range(12)):
        warehouse.patient(nid)
        warehouse.pickup("0", "2019-01-01")
    warehouse_typed_load(spark, warehouse.save(), output, buckets=4)
    assert len(list(Path(output, "typed").glob("*/_buckets.json"))) == 9
    snapshot = Snapshot(spark, f"{output}/typed")
    assert (snapshot.patients.count(), snapshot.pickups.count()) == (12, 12)


def test_interrupted_reload_blocks_reads_until_rerun(
    spark, warehouse, output, monkeypatch
):
    for nid in ("moved", "stayed"):
        warehouse.patient(nid)
        warehouse.result(nid, "2019-05-01", "40")
    warehouse_typed_load(spark, warehouse.save(), output)
    warehouse.result(
        "moved", "2019-06-01", "40", accessfilepath="a file without this patient"
    )
    source = warehouse.save()
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Output, "write", interrupt)
        warehouse_typed_load(spark, source, output)
    with pytest.raises(SourceError, match="last load was stopped"):
        viral_load_suppression(spark, f"{output}/typed")
    warehouse_typed_load(spark, source, output)
    assert collect_sorted_rows(
        viral_load_suppression(spark, f"{output}/typed"), "nid"
    ) == [("stayed",)]


@pytest.mark.parametrize(
    "job", [date_field_audit, clinical_stage_view, care_episodes, lost_patient_reasons]
)
def test_jobs_requiring_raw_text_duplicates_or_orphans_reject_typed_tables(
    spark, typed, job
):
    with pytest.raises(SourceError, match="reads the raw tables"):
        job(spark, typed)


@pytest.fixture(scope="module")
def typed_runs(request, spark, awkward, bucketed):
    """Run the selected jobs concurrently, since one job on small data leaves most cores idle."""

    def assert_job_matches_sql(name):
        return assert_matches_sql(
            JOBS[name](spark, bucketed), build_dataset_sql(name), awkward
        )

    selected_tests = [
        item for item in request.session.items if "typed_runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.callspec.id: pool.submit(assert_job_matches_sql, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)
