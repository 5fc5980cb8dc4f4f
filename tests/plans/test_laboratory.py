from datetime import date, timedelta

from caretrail.plans.laboratory.cd4 import cd4_first_last, cd4_first_next
from caretrail.plans.laboratory.failure import virological_failure
from caretrail.plans.laboratory.matrices import (
    cd4_visit_matrices,
    viral_load_visit_matrices,
)
from caretrail.plans.laboratory.turnaround import viral_load_turnaround
from caretrail.plans.laboratory.validation import lab_results_validation
from caretrail.plans.laboratory.viral_load import (
    suppressed_tests_statistics,
    viral_load_cascade,
    viral_load_history,
    viral_load_suppression,
    viral_load_year_statuses,
)
from tests.support.compare import collect_by_nid, collect_sorted_rows
from tests.support.warehouse import OTHER_SITE


def test_suppression_excludes_nid_with_later_result_at_any_site(spark, warehouse):
    for nid in ("plain", "tested later", "tested elsewhere", "unreadable later"):
        warehouse.patient(nid)
        warehouse.result(nid, "2019-06-01", "-200")
    warehouse.result("tested later", "2019-12-22", "40")
    warehouse.result("tested elsewhere", "2019-07-01", "40", accessfilepath=OTHER_SITE)
    warehouse.result("unreadable later", "2019-07-01", "<40")
    assert collect_by_nid(
        viral_load_suppression(spark, warehouse.save()), "vl_status"
    ) == {
        "plain": "NOT FAILED",
        "unreadable later": "NOT FAILED",
    }


def test_virological_failure_requires_six_continuous_months_on_one_regimen(
    spark, warehouse
):
    regimens_in_march = {
        "steady": ["A", None],
        "switched": ["B"],
        "switched and back": ["B", "A"],
    }
    for nid, regimens in regimens_in_march.items():
        warehouse.pickup(nid, "2018-01-31", codregime="a")
        for regimen in regimens:
            warehouse.pickup(nid, "2018-03-01", codregime=regimen)
        warehouse.result(nid, "2018-07-31", "1001")
        warehouse.result(nid, "2018-10-31", "9000")
    failures_df = virological_failure(spark, warehouse.save())
    assert collect_by_nid(failures_df, "codregime", "regimen_start") == {
        "steady": ("A", date(2018, 1, 31))
    }


def test_null_cd4_date_sorts_first_and_duplicates_do_not_fan_out(spark, warehouse):
    cd4_kwargs = {"codexame": "CD4", "codparametro": "Absoluto", "copies": 500}
    warehouse.result("1", None, "150", **cd4_kwargs)
    warehouse.result("1", "2019-01-01", "400", **cd4_kwargs)
    warehouse.result("1", "01/01/2019", "600", **cd4_kwargs)
    first_last_df = cd4_first_last(spark, warehouse.save())
    assert collect_sorted_rows(
        first_last_df, "first_result", "last_result", "day_diff"
    ) == [
        (150.0, 400.0, None),
        (150.0, 600.0, None),
    ]


def test_viral_load_matrix_width_matches_longest_history(spark, warehouse, output):
    days = [date(2010, 1, 1) + timedelta(i) for i in range(250)]
    for i, day in enumerate(days):
        warehouse.result("long", day, str(i))
    warehouse.result("short", days[9], "9")
    warehouse.result("short", days[9], "10")
    cells_df = viral_load_visit_matrices(spark, warehouse.save(), output)
    assert collect_sorted_rows(cells_df, "matrix_width") == [(250,)] * 251
    dates_df, values_df = (
        spark.read.parquet(f"{output}/viral_load_{suffix}")
        for suffix in ("dates", "values")
    )
    assert collect_sorted_rows(dates_df) == [
        ("long", *days),
        ("short", days[9], *[None] * 249),
    ]
    assert collect_sorted_rows(values_df) == [
        ("long", *range(250)),
        ("short", 10, *[None] * 249),
    ]


def test_daily_cd4_value_and_severity_are_aggregated_independently(
    spark, warehouse, output
):
    for cells in ("100", "600"):
        warehouse.result(
            "1", "2019-01-01", cells, codexame="CD4", codparametro="ABSOLUTO"
        )
    cd4_visit_matrices(spark, warehouse.save(), output)
    matrix_dfs = (
        spark.read.parquet(f"{output}/cd4_{suffix}")
        for suffix in ("dates", "values", "severities")
    )
    cells = [df.first().test_1 for df in matrix_dfs]
    assert cells == [date(2019, 1, 1), 600, "SEVERE IMMUNOSUPPRESION"]


def test_invalid_results_are_quarantined_with_raw_values(spark, warehouse, output):
    warehouse.result("1", "06/01/2019", " 40 ", copies=2)
    warehouse.result("2", "06/01/2019", "<40")
    warehouse.result("3", "N/A", "40")
    lab_results_validation(spark, warehouse.save(), output)
    valid_df = spark.read.parquet(f"{output}/lab_results_usable")
    assert collect_by_nid(valid_df, "dataresultado", "resultado") == {
        "1": (date(2019, 6, 1), 40.0)
    }
    quarantine_df = spark.read.parquet(f"{output}/lab_results_quarantine")
    assert collect_by_nid(quarantine_df, "dataresultado", "resultado", "verdict") == {
        "2": ("06/01/2019", "<40", "not_numeric"),
        "3": ("N/A", "40", "undated"),
    }


def test_next_cd4_result_comes_from_second_distinct_date(spark, warehouse):
    cd4_kwargs = {"codexame": "CD4", "codparametro": "ABSOLUTO"}
    warehouse.patient("1", "2017-01-10")
    dates_by_value = {
        "1": None,
        "199": "2017-01-09",
        "x": "2017-01-09",
        "9": "2018-01-01",
    }
    for value, day in dates_by_value.items():
        warehouse.result("1", day, value, **cd4_kwargs)
    warehouse.result(
        "1", "2017-02-01", "200", accessfilepath=OTHER_SITE, copies=2, **cd4_kwargs
    )
    warehouse.result("no patient", "2017-02-01", "500", **cd4_kwargs)
    columns = [
        "nid",
        "first_result",
        "next_result",
        "days_first_next",
        "days_start_first",
        "hdd",
    ]
    assert collect_sorted_rows(cd4_first_next(spark, warehouse.save()), *columns) == [
        ("1", None, 200.0, 23, -1, "AAA001"),
        ("1", 199.0, 200.0, 23, -1, "AAA001"),
        ("no patient", 500.0, None, None, None, None),
    ]


def test_cascade_counts_active_patients_at_every_rollup_level(spark, warehouse):
    for nid, hdd in {
        "999": "AAA001",
        "1000": "AAA001",
        "<200": None,
        "40": "AAA001",
    }.items():
        warehouse.patient(nid, hdd=hdd)
        warehouse.pickup(
            nid, "2019-10-01", "2019-11-22" if nid == "40" else "2019-11-23"
        )
        warehouse.result(nid, "2019-06-01", nid)
    cascade_df = viral_load_cascade(spark, warehouse.save())
    assert collect_sorted_rows(cascade_df.drop("distrito", "hdd")) == [
        *(
            (level, *counts)
            for level in ("district", "facility", "province")
            for counts in ((None, 1, 0, 0, 0.0, None), ("Norte", 2, 2, 1, 1.0, 0.5))
        ),
        ("total", None, 3, 2, 1, 2 / 3, 0.5),
    ]


def test_conflicting_same_day_viral_loads_keep_both_statuses(spark, warehouse):
    warehouse.patient("1")
    dates_by_value = {
        "5": "2018-06-20",
        "999": "2018-06-21",
        "1000": "2018-06-21",
        "?": "2019-01-01",
    }
    for value, day in dates_by_value.items():
        warehouse.result("1", day, value, copies=2)
    source = warehouse.save()
    assert collect_sorted_rows(
        viral_load_history(spark, source), "test_no", "vl_status"
    ) == [*[(1, "NOT FAILED"), (2, "FAILED"), (2, "NOT FAILED")]]
    year_statuses_df = viral_load_year_statuses(spark, source)
    assert collect_sorted_rows(year_statuses_df, "vl_status") == [
        ("FAILED",),
        ("NOT FAILED",),
    ]
    assert collect_sorted_rows(
        suppressed_tests_statistics(spark, source), "ano", "n_cells"
    ) == [(2018, 1)]


def test_turnaround_excludes_null_request_dates_and_negative_durations(
    spark, warehouse
):
    result_date = date(2019, 9, 21)
    warehouse.patient("1")
    for days in (-1, 0, 28, 29, 100):
        warehouse.result(
            "1", result_date, "40", datapedido=result_date - timedelta(days), copies=2
        )
    warehouse.result("1", "2019-09-20", "40")
    assert collect_sorted_rows(viral_load_turnaround(spark, warehouse.save())) == [
        ("Norte", 2019, 1, 0, None, None, None),
        ("Norte", 2020, 5, 4, 28, 100, 0.5),
    ]
