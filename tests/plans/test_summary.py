from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from caretrail.definitions import build_dataset_sql, has_definition
from caretrail.plans.summary import measures, store
from caretrail.plans.summary.patients import patient_summary, patient_summary_export
from caretrail.plans.summary.regimens import (
    last_regimen_by_year,
    regimen_counts,
    regimen_quality_counts,
)
from caretrail.plans.summary.switches import regimen_prior_pickups, regimen_switch
from caretrail.sources.tables import MEMBERSHIPS
from tests.support.compare import (
    assert_matches_sql,
    collect_by_nid,
    collect_sorted_rows,
)
from tests.support.frames import Interrupted, interrupt
from tests.support.warehouse import OTHER_SITE


def test_patient_summary_rerun_replaces_view(spark, warehouse):
    warehouse.patient("1", datanasc="1969-07-01")
    warehouse.pickup("1", "2018-01-01", tipotarv="Inicia")
    warehouse.pickup("1", "2019-01-01")
    source = warehouse.save()
    columns = ("time_on_art_days", "age_band")
    patient_summary(spark, source)
    assert collect_by_nid(spark.table("patient_summary"), *columns) == {
        "1": (-365, None)
    }
    patient_summary(spark, source, as_of=date(2019, 1, 1))
    assert collect_by_nid(spark.table("patient_summary"), *columns) == {
        "1": (0, "45-49")
    }


def test_registers_one_view_per_measure(spark, samples):
    source = str(samples / "sf0.001")
    counts_by_view = Counter(
        collect_sorted_rows(measures.lab_measure_views(spark, source), "view_name")
    )
    counts_by_view += Counter(
        collect_sorted_rows(measures.vital_sign_views(spark, source), "view_name")
    )
    for name in (*measures.lab_view_filters(), *measures.vital_sign_view_filters()):
        assert spark.table(name).count() == counts_by_view[(name,)]


def test_visit_measures_join_on_date_without_matching_null_dates(spark, warehouse):
    for result_date in ("2019-01-01", None):
        warehouse.result("1", result_date, "30", codexame="ALT", copies=2)
        warehouse.result(
            "1", result_date, "500", codexame="CD4", codparametro="ABSOLUTO", copies=3
        )
    measures_df = measures.visit_measures(spark, warehouse.save())
    assert Counter(collect_sorted_rows(measures_df, "alt", "cd4")) == {
        (30, 500): 6,
        (30, None): 2,
        (None, 500): 3,
    }


def test_regimen_switch_requires_two_distinct_non_null_regimens(spark, warehouse):
    histories = {
        "case": ["a", "A "],
        "gap": ["A", None, "B"],
        "real": ["A", "B", "B"],
        "one": ["A"],
    }
    for nid, regimens in histories.items():
        warehouse.patient(nid)
        warehouse.pickup(nid, "2019-06-20", codregime="C")
        for month, regimen in enumerate(regimens, start=2):
            warehouse.pickup(nid, date(2019, month, 1), codregime=regimen, copies=2)
    source = warehouse.save()
    regimen_switch(spark, source)
    assert collect_by_nid(spark.table("regimen_switch"), "comparison") == {
        "case": "same_regime",
        "gap": "same_regime",
        "real": "changed_regime",
    }
    regimen_prior_pickups(spark, source)
    assert collect_by_nid(
        spark.table("regimen_cohort"), "last_regimen"
    ) == dict.fromkeys(histories, "C")


def test_regimen_counts_deduplicate_by_nid_and_count_null_regimen_as_zero(
    spark, warehouse
):
    pickup_dates = {"first": "2019-10-01", "last": "2019-12-31"}
    pickup_dates |= {"early": "2019-09-30", "late": "2020-01-01"}
    for nid, pickup_date in pickup_dates.items():
        warehouse.patient(nid)
        warehouse.pickup(nid, pickup_date, codregime="tld")
    warehouse.patient("first", accessfilepath=OTHER_SITE)
    warehouse.pickup("first", "2019-10-01", codregime="TLD", accessfilepath=OTHER_SITE)
    warehouse.patient("unknown", datanasc=None)
    warehouse.pickup("unknown", "2019-11-01")
    source = warehouse.save()
    assert collect_sorted_rows(
        regimen_counts(spark, source).drop("distrito", "recent_vl_class")
    ) == [
        ("district", None, "25-29", "Adults", "TLD", 1, 1),
        ("district", "Norte", None, "Adults", None, 0, 1),
        ("district", "Norte", "25-29", "Adults", "TLD", 2, 2),
        ("national", None, None, "Adults", None, 0, 1),
        ("national", None, "25-29", "Adults", "TLD", 2, 2),
    ]
    assert collect_sorted_rows(last_regimen_by_year(spark, source)) == [
        *[(None, None, 1), (2019, None, 1), (2019, "TLD", 4)]
    ]
    totals_df = regimen_quality_counts(spark, source).filter("area_level = 'total'")
    assert [row[2:] for row in collect_sorted_rows(totals_df)] == [(5, 1, 1)]


def test_export_has_one_row_per_membership_and_formats_csv_dates(
    spark, warehouse, output
):
    warehouse.patient("member", "2016-12-31", datadiagnostico="2016-01-02")
    warehouse.patient("unknown", None)
    for group in (1, 2):
        warehouse.add(MEMBERSHIPS, nid="member", numgaac=group, copies=2)
    summary_df = patient_summary_export(spark, warehouse.save(), output)
    assert collect_sorted_rows(summary_df, "nid", "numgaac", "start_year") == [
        *[("member", 1, 2016), ("member", 2, 2016), ("unknown", None, None)]
    ]
    exported_df = spark.read.csv(f"{output}/patient_summary_export_csv", header=True)
    assert collect_sorted_rows(exported_df, "datadiagnostico") == [
        (None,),
        ("01/02/2016",),
        ("01/02/2016",),
    ]


def test_view_store_resumes_and_persists_across_sessions(
    spark, awkward, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(store, "social_summary", interrupt)
        store.summary_views_store(spark, awkward, output)
    for name in ("patient_summary_social", "manifest"):
        with pytest.raises(FileNotFoundError):
            store.read_summary_view(spark, output, name)

    monkeypatch.setattr(store, "clinical_summary", interrupt)
    manifest_df = store.summary_views_store(spark, awkward, output)
    new_session = spark.newSession()
    assert (
        assert_matches_sql(
            manifest_df, build_dataset_sql("summary_views_store"), awkward
        )
        == 16
    )
    for name in filter(
        has_definition, dict(collect_sorted_rows(manifest_df, "view_name", "n_rows"))
    ):
        assert_matches_sql(
            store.read_summary_view(new_session, output, name),
            build_dataset_sql(name),
            awkward,
        )
    alt_sql = f"SELECT * FROM ({build_dataset_sql('lab_measure_views')}) WHERE view_name = 'alt'"
    assert_matches_sql(
        store.read_summary_view(new_session, output, "alt"), alt_sql, awkward
    )


def test_view_store_reuses_intermediate_results(spark, awkward, output, monkeypatch):
    original_write = DataFrameWriter.parquet
    scanned_tables = []

    def write_spy(writer, *args, **kwargs):
        scanned_tables.extend({file.split("/")[-2] for file in writer._df.inputFiles()})
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    store.summary_views_store(spark, awkward, output)
    assert (
        scanned_tables.count("t_paciente.parquet"),
        scanned_tables.count("t_tarv.parquet"),
    ) == (1, 4)
