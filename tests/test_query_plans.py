"""Check that physical plans remain scalable when no table is small enough to broadcast."""

import re

import pytest

from caretrail.operators.joins import lookup
from caretrail.periods import REPORT_DATE
from caretrail.plans.attendance.punctuality import pickup_adherence
from caretrail.plans.eligibility.six_month import gather_criteria
from caretrail.plans.laboratory.cd4 import cd4_first_last, cd4_first_next
from caretrail.plans.retention.cohorts import build_long_term_cohort
from caretrail.plans.status.ageing import age_band_flows
from caretrail.plans.status.monthly import MONTHLY_DATES, monthly_statuses
from caretrail.plans.summary.measures import clinical_stage_view, visit_measures
from caretrail.plans.summary.patients import patient_summary_social
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import INTAKE_FORMS, MEMBERSHIPS
from tests.support.frames import get_executed_plan, count_rows_per_task


def test_monthly_statuses_use_one_pruned_scan_and_two_shuffles(cluster, sample):
    plan = get_executed_plan(monthly_statuses(Snapshot(cluster, sample), MONTHLY_DATES))
    assert plan.count("Exchange hashpartitioning") == 2
    (read_schema,) = re.findall(r"t_tarv.*ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema
        == "nid:string,accessfilepath:string,datatarv:string,dataproxima:string"
    )
    assert "SortAggregate" not in "".join(
        line for line in plan.splitlines() if "max(" in line
    )


def test_filters_do_not_reparse_dates(cluster, sample):
    pickups_df = Snapshot(cluster, sample).pickups.select("datatarv")
    plan = get_executed_plan(
        pickups_df.filter("datatarv BETWEEN '2019-01-01' AND '2019-02-01'")
    )
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1


def test_latest_pickups_are_limited_before_shuffle(cluster, sample):
    plan = get_executed_plan(pickup_adherence(cluster, sample))
    assert re.search(r"WindowGroupLimit .* 7, Partial", plan)


def test_lookup_on_aggregated_table_uses_skew_join(cluster):
    ids_df = cluster.range(0, 30_000, numPartitions=6)
    skewed_df = ids_df.selectExpr("IF(id % 50 = 0, id, 0) AS key", "id")
    lookup_df = cluster.range(600).selectExpr("id * 50 AS key").groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert "skew=true" in get_executed_plan(lookup(skewed_df, lookup_df, ["key"]))


def test_patient_with_many_visits_triggers_skew_join(cluster, warehouse):
    for i in range(40):
        warehouse.patient(str(i))
        warehouse.pickup(str(i), "2017-01-10")
        warehouse.consult(str(i), "2017-01-10")
    for _ in range(4):
        for i in range(5000):
            warehouse.consult("0", f"{2008 + i % 11}-0{1 + i % 9}-1{i % 10}")
        source = warehouse.save()
    cohort_df = build_long_term_cohort(Snapshot(cluster, source), [12], REPORT_DATE)
    assert "skew=true" in get_executed_plan(cohort_df)
    assert "skew=true" in get_executed_plan(clinical_stage_view(cluster, source))


def test_patient_with_many_memberships_triggers_skew_join(cluster, warehouse):
    for i in range(40):
        warehouse.patient(str(i))
    for part_number in range(4):
        for i in range(5000):
            warehouse.add(MEMBERSHIPS, nid="0", numgaac=i, motivo=str(part_number))
        source = warehouse.save()
    plan = get_executed_plan(patient_summary_social(cluster, source))
    assert re.search(r"skew=true\) \[coalesce\(nid", plan)


def test_six_month_criteria_scan_each_large_table_once(cluster, sample):
    plan = get_executed_plan(gather_criteria(Snapshot(cluster, sample), REPORT_DATE))
    for table in ("t_tarv", "t_resultadoslaboratorio", "t_seguimento"):
        assert len(re.findall(rf"FileScan.*/{table}\.parquet", plan)) == 1


def test_age_band_flows_use_four_shuffles(cluster, sample):
    assert (
        get_executed_plan(age_band_flows(cluster, sample)).count(
            "Exchange hashpartitioning"
        )
        == 4
    )


@pytest.mark.parametrize(
    ("job", "second_day", "second_test"),
    [
        (cd4_first_last, "2019-02-01", {"codexame": "CD4", "codparametro": "ABSOLUTO"}),
        (cd4_first_next, "2019-02-01", {"codexame": "CD4", "codparametro": "ABSOLUTO"}),
        (visit_measures, "2019-01-01", {"codexame": "ALT"}),
    ],
)
def test_lab_result_join_fanout_is_spread_across_tasks(
    cluster, warehouse, job, second_day, second_test
):
    warehouse.patient("1")
    for value in map(str, range(1000)):
        warehouse.result(
            "1", "2019-01-01", value, codexame="CD4", codparametro="ABSOLUTO"
        )
        warehouse.result("1", second_day, value, **second_test)
    rows_per_task = count_rows_per_task(job(cluster, warehouse.save()))
    assert sum(rows_per_task) == 1_000_000
    assert max(rows_per_task) < 250_000


def test_intake_form_membership_join_fanout_is_spread_across_tasks(cluster, warehouse):
    warehouse.patient("1")
    for i in range(1000):
        warehouse.add(INTAKE_FORMS, nid="1", nrfilhos=i)
        warehouse.add(MEMBERSHIPS, nid="1", numgaac=i)
    rows_per_task = count_rows_per_task(
        patient_summary_social(cluster, warehouse.save())
    )
    assert sum(rows_per_task) == 1_000_000
    assert max(rows_per_task) < 250_000
