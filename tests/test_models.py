from datetime import date

import numpy as np
import pytest

from caretrail.definitions import build_dataset_sql
from caretrail.models.demand import drug_demand_forecast
from caretrail.models.dropout import dropout_examples, dropout_risk_model
from caretrail.models.segments import SHARE_COUNT_COLUMNS, attendance_clusters
from caretrail.models.viral_load import high_viral_load_model, viral_load_examples
from caretrail.periods import add_months, monthly_dates
from caretrail.sources.snapshot import Snapshot
from tests.support.compare import (
    assert_matches_sql,
    collect_by_nid,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def assert_auc_meets_minimum_and_matches_report(
    scores_df, label_col, min_auc, report_df
):
    labels, risks = np.array(collect_sorted_rows(scores_df, label_col, "risk")).T
    auc = (np.sign(risks[labels == 1, None] - risks[labels == 0]).mean() + 1) / 2
    assert auc >= min_auc
    assert risks.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert report_df.first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_dropout_model_generalises_to_later_quarter(spark, large, output):
    scores_df = dropout_risk_model(spark, large, output)
    report_df = spark.read.parquet(f"{output}/dropout_model_quality")
    assert_auc_meets_minimum_and_matches_report(scores_df, "dropped", 0.65, report_df)


def test_viral_load_model_generalises_to_held_out_patients(spark, large, output):
    scores_df = high_viral_load_model(spark, large, output).filter(
        "held_out AND high_load IS NOT NULL"
    )
    report_df = spark.read.parquet(f"{output}/high_viral_load_model_quality")
    assert_auc_meets_minimum_and_matches_report(scores_df, "high_load", 0.6, report_df)


@pytest.mark.parametrize(
    ("job", "labels"),
    [
        (dropout_risk_model, "dropout_labels"),
        (high_viral_load_model, "high_viral_load_labels"),
    ],
)
def test_every_patient_has_correct_label_and_valid_risk_score(
    spark, awkward, job, labels
):
    scores_df = job(spark, awkward)
    assert (
        assert_matches_sql(scores_df.drop("risk"), build_dataset_sql(labels), awkward)
        > 0
    )
    assert all(0 < risk < 1 for (risk,) in collect_sorted_rows(scores_df, "risk"))


@pytest.mark.parametrize("job", [dropout_risk_model, high_viral_load_model])
def test_empty_snapshot_returns_no_scores(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_risk_defaults_to_one_half_without_training_examples(spark, warehouse):
    warehouse.patient("9", datanasc=None, sexo=None)
    warehouse.pickup("9", "2018-01-01")
    scores_df = high_viral_load_model(spark, warehouse.save())
    assert collect_by_nid(scores_df, "risk") == {"9": pytest.approx(0.5)}


def test_features_do_not_leak_future_visits_or_exits(spark, warehouse):
    warehouse.patient("plain")
    warehouse.patient("eventful", datasaidatarv="2019-02-01", codestado="OBITOU")
    for nid in ("plain", "eventful"):
        warehouse.pickup(nid, "2018-10-01", "2018-11-01")
        warehouse.pickup(nid, "2018-12-01", "2019-01-01")
    warehouse.pickup("eventful", "2019-01-01", "2019-07-01", dias=180)
    warehouse.consult("eventful", "2019-01-01", "2019-07-01")
    snapshot = Snapshot(spark, warehouse.save())
    dropout_examples_df = dropout_examples(snapshot, [date(2018, 12, 21)])
    for examples_df in (dropout_examples_df, viral_load_examples(snapshot, 2019)):
        features_by_nid = collect_by_nid(examples_df, "features")
        assert features_by_nid["eventful"] == features_by_nid["plain"]


@pytest.mark.parametrize("snapshot", ["awkward", "sample"])
def test_segments_are_compact_and_match_saved_centroids(
    request, spark, output, snapshot
):
    source = request.getfixturevalue(snapshot)
    patients_df = attendance_clusters(spark, source, output)
    assert_matches_sql(
        patients_df.drop("segment"), build_dataset_sql("attendance_shares"), source
    )

    rows = np.array(collect_sorted_rows(patients_df, "segment", *SHARE_COUNT_COLUMNS))
    segments = rows[:, 0].astype(int)
    points = rows[:, 1:]
    centroids = np.array(
        collect_sorted_rows(spark.read.parquet(f"{output}/attendance_segment_centres"))
    )[:, 1:]
    assert len(centroids) <= 4
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).all()

    def sum_squared_errors(cluster_points):
        return ((cluster_points - cluster_points.mean(axis=0)) ** 2).sum()

    assert (
        sum(sum_squared_errors(points[segments == k]) for k in set(segments))
        <= sum_squared_errors(points) / 2
    )


@pytest.mark.parametrize("patients", [0, 3])
def test_too_few_distinct_points_yield_fewer_segments(spark, warehouse, patients):
    for nid in range(patients):
        for month in range(1, 8):
            warehouse.pickup(str(nid), date(2019, month, 1))
    assert (
        collect_sorted_rows(attendance_clusters(spark, warehouse.save()), "segment")
        == [(0,)] * patients
    )


def test_demand_forecast_beats_last_month_baseline(spark, large, output):
    forecast_df = drug_demand_forecast(spark, large, output)
    assert_matches_sql(
        forecast_df.drop("forecast_days"), build_dataset_sql("dispensed_days"), large
    )
    actual, predicted = np.array(
        collect_sorted_rows(forecast_df, "actual_days", "forecast_days")
    ).T
    metrics = spark.read.parquet(f"{output}/demand_forecast_error").first()
    assert metrics.forecast_error == pytest.approx(
        np.abs(predicted - actual).sum() / actual.sum()
    )
    assert metrics.forecast_error < min(0.2, metrics.last_month_error)


@pytest.mark.parametrize("snapshot", ["awkward", "empty"])
def test_forecast_is_finite_for_sparse_series(request, spark, snapshot):
    source = request.getfixturevalue(snapshot)
    forecast_df = drug_demand_forecast(spark, source)
    assert_matches_sql(
        forecast_df.drop("forecast_days"), build_dataset_sql("dispensed_days"), source
    )
    assert all(
        0 <= days < np.inf
        for (days,) in collect_sorted_rows(forecast_df, "forecast_days")
    )


def test_forecast_does_not_leak_data_from_forecast_period(spark, warehouse):
    warehouse.patient("1", datasaidatarv="2019-09-20", codestado="OBITOU")
    for day in monthly_dates(date(2018, 1, 3), 21):
        warehouse.pickup(
            "1", day, add_months(day, 1), dias=30, codregime="OLD", copies=2
        )
    warehouse.pickup("1", "2019-10-01", "2020-04-01", dias=180, codregime="OLD")
    warehouse.pickup("1", "2019-11-01", dias=30, codregime="NEW")
    forecast_rows = collect_sorted_rows(drug_demand_forecast(spark, warehouse.save()))
    assert [row[3] for row in forecast_rows] == [180, 0, 0]
    assert [row[4] for row in forecast_rows] == pytest.approx([30] * 3)
