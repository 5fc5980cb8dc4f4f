from datetime import date, timedelta

import pytest

from caretrail.operators.checks import CheckFailed
from caretrail.periods import REPORT_DATE
from caretrail.plans.status import ageing, monthly, movements, quarterly
from caretrail.plans.status.activity import (
    MEASURES,
    activity_matrices,
    activity_matrix_combined,
)
from caretrail.plans.status.current import (
    active_status,
    status_restatement,
    status_rule_comparison,
)
from caretrail.plans.status.history import monthly_snapshot_detail
from caretrail.plans.status.projection import outcome_projection, project_states
from tests.support.compare import collect_by_nid, collect_sorted_rows
from tests.support.frames import Interrupted, make_df
from tests.support.warehouse import OTHER_SITE, WarehouseBuilder

JANUARY, FEBRUARY, MARCH = (date(2019, month, 21) for month in (1, 2, 3))


def days_ago(days):
    return REPORT_DATE - timedelta(days)


def test_active_status_applies_28_day_rule(spark, warehouse):
    def add_treated_patient(nid, days_overdue, **patient_fields):
        warehouse.patient(nid, **patient_fields)
        warehouse.pickup(nid, days_ago(60), days_ago(days_overdue))

    add_treated_patient("in grace", 28)
    add_treated_patient("overdue", 29)
    add_treated_patient("no start", 0, start=None, dataabertura="2017-01-01")
    add_treated_patient("died", 0, datasaidatarv=days_ago(60), codestado="OBITOU")
    add_treated_patient(
        "seen after exit", 0, datasaidatarv=days_ago(50), codestado="ABANDONO"
    )
    warehouse.consult("seen after exit", days_ago(49))
    add_treated_patient("unknown code", 0, datasaidatarv=days_ago(1), codestado="OBITO")
    warehouse.patient("no drugs")
    warehouse.consult("no drugs", days_ago(1), days_ago(-30))
    assert collect_by_nid(
        active_status(spark, warehouse.save()), "status", "outcome"
    ) == {
        "in grace": ("Active", "Active"),
        "overdue": ("Not Active", "LTFU"),
        "no start": ("Active", "Active"),
        "died": ("Not Active", "Dead"),
        "seen after exit": ("Active", "LTFU"),
        "unknown code": ("Not Active", None),
        "no drugs": ("Not Active", "LTFU"),
    }


def test_monthly_rerun_overwrites_only_requested_month(spark, warehouse, output):
    warehouse.patient("1")
    run = monthly.active_status_monthly
    run(spark, warehouse.save(), output, evaluation_dates=[JANUARY, FEBRUARY])
    warehouse.patient("2")
    assert (
        run(spark, warehouse.save(), output, evaluation_dates=[FEBRUARY]).count() == 2
    )
    stored_df = spark.read.parquet(f"{output}/active_status_monthly")
    assert collect_sorted_rows(stored_df, "eval_date", "nid") == [
        (JANUARY, "1"),
        (FEBRUARY, "1"),
        (FEBRUARY, "2"),
    ]


def test_interrupted_run_resumes_unfinished_months(
    spark, warehouse, output, monkeypatch
):
    warehouse.patient("1")
    source = warehouse.save()
    attempted_months = []
    original_build = monthly.monthly_statuses

    def interrupt_second_pass(snapshot, months):
        attempted_months.extend(months)
        if len(attempted_months) == 2:
            raise Interrupted
        return original_build(snapshot, months)

    monkeypatch.setattr(monthly, "monthly_statuses", interrupt_second_pass)
    options = {"evaluation_dates": [JANUARY, FEBRUARY, MARCH], "months_per_pass": 1}
    with pytest.raises(Interrupted):
        monthly.active_status_monthly(spark, source, output, **options)
    resumed_df = monthly.active_status_monthly(spark, source, output, **options)
    assert attempted_months == [JANUARY, FEBRUARY, FEBRUARY, MARCH]
    assert collect_sorted_rows(resumed_df, "eval_date") == [
        (JANUARY,),
        (FEBRUARY,),
        (MARCH,),
    ]


def test_recent_visit_rule_recognizes_only_one_death_code(spark, warehouse):
    for code in ("OBITO", "OBITOU"):
        warehouse.patient(code, datasaidatarv="2018-06-01", codestado=code)
        warehouse.pickup(code, "2018-01-01")
    status_df = monthly.active_status_recent_visit(
        spark, warehouse.save(), evaluation_dates=[JANUARY]
    )
    assert collect_by_nid(status_df, "outcome") == {"OBITO": "Dead", "OBITOU": "LTFU"}


def test_exits_after_evaluation_date_are_written_to_review_table(
    spark, warehouse, output
):
    warehouse.patient("1", datasaidatarv=FEBRUARY)
    warehouse.pickup("1", "2019-01-01")
    dates = [JANUARY, FEBRUARY]
    monthly.active_status_recent_visit(
        spark, warehouse.save(), output, evaluation_dates=dates
    )
    review_df = spark.read.parquet(f"{output}/exits_after_evaluation")
    assert collect_by_nid(review_df, "eval_date") == {"1": JANUARY}


def test_restatement_between_two_stored_snapshots(spark, warehouse, tmp_path):
    early_warehouse = WarehouseBuilder(tmp_path / "early")
    early_warehouse.facility()
    for builder in (early_warehouse, warehouse):
        builder.patient("withdrawn")
        builder.pickup("withdrawn", "2019-06-01", "2019-12-01")
    warehouse.pickup("withdrawn", "2019-06-02", "2019-07-01")
    for nid in ("new", "also new"):
        warehouse.patient(nid)
        warehouse.pickup(nid, "2019-09-01", "2019-10-01")
    restated_df = status_restatement(
        spark, warehouse.save(), early_source=early_warehouse.save()
    )
    assert collect_sorted_rows(restated_df) == [("Norte", 1, 2, 2, 1)]


def test_age_band_transition_is_not_counted_as_lost(spark, warehouse):
    warehouse.patient("1", datanasc="2014-02-10")
    warehouse.pickup("1", "2018-12-01", "2019-06-01")
    flows_df = ageing.age_band_flows(
        spark, warehouse.save(), quarter_starts=[date(2018, 12, 21)]
    )
    assert collect_sorted_rows(
        flows_df, "age_band", "active_before", "aged_out", "lost", "aged_in"
    ) == [
        ("1-4", 1, 1, 0, 0),
        ("5-9", 0, 0, 0, 1),
    ]


def test_deduplication_reports_counts_before_and_after(spark, warehouse, output):
    warehouse.patient("1")
    warehouse.patient("1", accessfilepath=OTHER_SITE)
    warehouse.pickup("1", "2019-01-01", accessfilepath=OTHER_SITE)
    deduplicated_df = quarterly.quarter_status_dedup(spark, warehouse.save(), output)
    sites = collect_sorted_rows(deduplicated_df, "eval_date", "accessfilepath")
    assert [site == OTHER_SITE for _, site in sites] == [False, True, True, True]
    counts_df = spark.read.parquet(f"{output}/quarter_status_counts")
    assert collect_sorted_rows(counts_df, "rows_before", "rows_after") == [(2, 1)] * 4


def test_mismatched_marginal_totals_raise_data_quality_error(spark):
    totals = {"outcome": 5, "sex": 5, "band_outcome": 5, "sex_band_outcome": 4}
    rows = [(MARCH, *total) for total in totals.items()]
    margins_df = make_df(
        spark, "eval_date date, breakdown string, n_patients bigint", rows
    )
    with pytest.raises(CheckFailed):
        quarterly.require_equal_totals(margins_df)


def test_projection_applies_observed_transition_probabilities(spark):
    transition_counts = [(None, "Active", "Active", 3), (None, "Active", "Dead", 1)]
    transition_counts += [(None, "Active", None, 16), (None, "Dead", None, 1)]
    schema = "provincia string, state string, next_state string, n bigint"
    projected_df = project_states(
        make_df(spark, schema, transition_counts), months_ahead=2
    )
    assert collect_sorted_rows(
        projected_df, "care_state", "months_ahead", "expected_patients"
    ) == [
        *(("Active", month, n) for month, n in enumerate([16, 12, 9])),
        *(("Dead", month, n) for month, n in enumerate([1, 5, 8])),
    ]


def test_wide_activity_tables_match_long_format_result(spark, awkward, output):
    long_rows = activity_matrices(spark, awkward, output).toArrow().to_pylist()
    combined_by_nid = {
        row.nid: row for row in activity_matrix_combined(spark, awkward).collect()
    }
    for measure in MEASURES:
        stored_df = spark.read.parquet(f"{output}/activity_{measure}")
        wide_by_nid = {row.nid: row for row in stored_df.collect()}
        assert len(wide_by_nid) * 13 == len(combined_by_nid) * 13 == len(long_rows)
        for long_row in long_rows:
            nid = long_row["nid"]
            period = long_row["period_no"]
            assert wide_by_nid[nid][f"period_{period}"] == long_row[measure]
            assert combined_by_nid[nid][f"{measure}_{period}"] == long_row[measure]


def test_activity_matrices_support_more_than_64_periods(spark, warehouse):
    warehouse.patient("1", "2020-06-30")
    warehouse.patient("quiet", None)
    for pickup_date in (
        "2008-01-01",
        "2013-04-30",
        "2013-05-01",
        "2018-09-01",
        "2020-07-01",
    ):
        warehouse.pickup("1", pickup_date)
    activity_df = activity_matrices(
        spark, warehouse.save(), start_date=date(2008, 1, 1), periods=150
    )
    assert collect_sorted_rows(activity_df.filter("picked_up = 1"), "period_no") == [
        (1,),
        (64,),
        (65,),
        (129,),
    ]
    assert collect_sorted_rows(activity_df.filter("started = 1"), "period_no") == [
        (150,)
    ]
    assert activity_df.filter("picked_up = 0").count() == 296


def add_visit(warehouse, nid, visit_date, due_date, **fields):
    warehouse.pickup(nid, visit_date, due_date, **fields)
    warehouse.consult(nid, visit_date, due_date, **fields)


@pytest.fixture
def flows(warehouse):
    """Build a snapshot with one patient per status transition (30-day rule, January to March)."""
    for nid, start_date in {
        "drops": "2018-12-31",
        "returns": "2017-01-10",
        "starts": FEBRUARY,
    }.items():
        warehouse.patient(nid, start_date)
    warehouse.patient("unknown", None, hdd=None)
    add_visit(warehouse, "drops", "2018-12-31", FEBRUARY - timedelta(30))
    add_visit(warehouse, "returns", "2018-11-01", JANUARY - timedelta(31))
    add_visit(warehouse, "returns", FEBRUARY, "2019-04-01")
    add_visit(warehouse, "starts", FEBRUARY, "2019-04-01")
    return warehouse.save()


def test_month_pair_dropouts_reports_transitions_and_months_on_art(spark, flows):
    pairs_df = movements.month_pair_dropouts(
        spark, flows, evaluation_dates=[FEBRUARY, MARCH]
    )
    assert collect_by_nid(
        pairs_df, "prior_status", "movement", "prior_months_on_art", "months_on_art"
    ) == {
        "drops": ("Active", "Dropped Out", 2, 3),
        "returns": ("Active", "Active", 25, 26),
        "starts": ("Not Active", "Active", None, 1),
        "unknown": ("Not Active", "Not Active", None, None),
    }


def test_incremental_run_builds_only_new_month_and_preserves_earlier_pairs(
    spark, warehouse, output, monkeypatch
):
    built_months = []
    original_build = monthly.active_status_monthly

    def build_spy(*args, evaluation_dates):
        built_months.append(evaluation_dates)
        return original_build(*args, evaluation_dates=evaluation_dates)

    def run_month_pair(*dates):
        source = warehouse.save()
        pairs_df = movements.month_pair_dropouts(
            spark, source, output, evaluation_dates=dates
        )
        return set(collect_sorted_rows(pairs_df, "eval_date"))

    monkeypatch.setattr(monthly, "active_status_monthly", build_spy)
    warehouse.patient("1")
    assert (run_month_pair(JANUARY, FEBRUARY), run_month_pair(FEBRUARY, MARCH)) == (
        {(FEBRUARY,)},
        {(MARCH,)},
    )
    warehouse.patient("2")
    run_month_pair(FEBRUARY, MARCH)
    assert built_months == [[JANUARY, FEBRUARY], [MARCH], [FEBRUARY, MARCH]]
    stored_df = spark.read.parquet(f"{output}/month_pair_dropouts")
    assert collect_sorted_rows(stored_df, "eval_date", "nid") == [
        (FEBRUARY, "1"),
        (MARCH, "1"),
        (MARCH, "2"),
    ]


def test_art_start_on_prior_evaluation_date_counts_as_return(spark, flows):
    dates = [JANUARY, FEBRUARY, MARCH]
    trend_df = movements.monthly_dropout_trend(spark, flows, evaluation_dates=dates)
    assert collect_sorted_rows(trend_df) == [
        (FEBRUARY, None, 0, 0, 0, 0, 0, None),
        (FEBRUARY, "Norte", 1, 2, 0, 0, 1, 0.0),
        (MARCH, None, 0, 0, 0, 0, 0, None),
        (MARCH, "Norte", 2, 2, 1, 0, 1, 0.5),
    ]


def test_new_patient_has_null_prior_status_under_recent_visit_rule(spark, flows):
    pairs_df = movements.recent_visit_dropouts(
        spark, flows, evaluation_dates=[JANUARY, FEBRUARY]
    )
    assert collect_by_nid(pairs_df, "prior_status", "movement", "two_way_movement") == {
        "drops": ("Active", "Dropped Out", "Dropped Out"),
        "returns": ("Not Active", "Active", "Active"),
        "starts": (None, "Not Active", "Active"),
    }


def test_draft_rule_requires_pickup_to_assign_exit_outcome(spark, warehouse):
    for nid, exit_date in {
        "had drugs": MARCH,
        "only seen": MARCH,
        "later": "2019-03-22",
    }.items():
        warehouse.patient(nid, datasaidatarv=exit_date, codestado="OBITOU")
        (warehouse.consult if nid == "only seen" else warehouse.pickup)(nid, JANUARY)
    source = warehouse.save()
    status_df = monthly.active_status_monthly_draft(
        spark, source, evaluation_dates=[MARCH]
    )
    assert collect_by_nid(status_df, "outcome") == {
        "had drugs": "Dead",
        "only seen": None,
        "later": None,
    }


def test_status_rules_differ_on_short_delays_and_missing_consultations(
    spark, warehouse
):
    for days_overdue in (0, 28, 29, 30, 31):
        warehouse.patient(str(days_overdue))
        add_visit(warehouse, str(days_overdue), days_ago(90), days_ago(days_overdue))
    warehouse.patient("untreated")
    warehouse.patient("no consultation")
    warehouse.pickup("no consultation", days_ago(90), days_ago(1))
    counts_df = status_rule_comparison(spark, warehouse.save())
    assert dict(
        collect_sorted_rows(counts_df.filter("status = 'Active'"), "rule", "n_patients")
    ) == {
        "recent_visit": 1,
        "thirty_day_draft": 4,
        "thirty_day": 4,
        "twenty_eight_day_draft": 3,
        "twenty_eight_day": 3,
    }
    assert sum(n for (n,) in collect_sorted_rows(counts_df, "n_patients")) == 5 * 6


@pytest.fixture
def quarter(warehouse):
    """Build patient records and return job arguments for the quarter 2018-12-21 to 2019-03-21."""
    warehouse.patient("baby", "2012-01-01", datanasc="2018-03-31")
    warehouse.pickup("baby", "2018-12-01", MARCH - timedelta(28))
    warehouse.patient(
        "left", datanasc=None, datasaidatarv="2018-06-01", codestado="ABANDONO"
    )
    warehouse.pickup("left", "2018-05-01")
    warehouse.patient("back", datanasc=None)
    warehouse.patient("back", datanasc=None, accessfilepath=OTHER_SITE)
    warehouse.pickup("back", "2018-12-22", "2019-04-01", accessfilepath=OTHER_SITE)
    warehouse.patient("too early", "2011-12-31")
    return {"source": warehouse.save(), "quarter_starts": [date(2018, 12, 21)]}


def test_age_bands_use_calendar_months_and_opening_exit_requires_both_visit_types(
    spark, quarter
):
    status_df = quarterly.active_status_quarterly(spark, **quarter).filter(
        "nid != 'back'"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            status_df, "eval_date", "nid", "age_band", "outcome"
        )
    ] == [
        ("baby", "0-11 mths", "Active"),
        ("left", None, "LTFU"),
        ("baby", "1-4", "Active"),
        ("left", None, "Abandon"),
    ]


def test_care_continuity_includes_patients_with_null_age(spark, quarter):
    counts_df = ageing.quarter_care_continuity(spark, **quarter).drop(
        "start_date", "sexo"
    )
    assert collect_sorted_rows(counts_df) == [(None, 1, 0, 1), ("1-4", 1, 1, 0)]


def test_duplicate_nid_is_counted_at_site_of_latest_pickup(spark, quarter):
    provinces_df = quarterly.active_by_province(spark, **quarter).filter(
        f"eval_date = '{MARCH}'"
    )
    assert collect_sorted_rows(provinces_df) == [
        (MARCH, None, 1, 0),
        (MARCH, "Norte", 1, 1),
    ]
    margins_df = quarterly.quarter_outcome_margins(spark, **quarter)
    quarter_end_df = margins_df.filter(
        f"breakdown = 'outcome' AND eval_date = '{MARCH}'"
    )
    assert collect_sorted_rows(quarter_end_df, "outcome", "n_patients") == [
        ("Abandon", 1),
        ("Active", 2),
    ]


def test_projection_preserves_state_when_no_changes_are_observed(spark, warehouse):
    warehouse.patient("1")
    add_visit(warehouse, "1", "2018-01-01", "2020-01-01")
    projected_df = outcome_projection(spark, warehouse.save())
    assert {row[-2] for row in collect_sorted_rows(projected_df) if row[-1]} == {
        "Active"
    }


def test_monthly_detail_handles_same_day_pickups_and_five_year_boundary(
    spark, warehouse, output
):
    warehouse.patient("five", "2014-12-31")
    warehouse.pickup("five", "2013-01-01", dias=10)
    warehouse.pickup("five", JANUARY, FEBRUARY, dias=30, copies=3)
    warehouse.pickup("five", "2019-01-22", None, dias=90)
    warehouse.pickup("five", "2019-01-22", MARCH, dias=60)
    warehouse.consult("five", "2019-01-20", "2019-02-20", copies=2)
    for nid, start_date in {
        "six": "2013-12-31",
        "four": "2015-01-01",
        "unknown": None,
    }.items():
        warehouse.patient(nid, start_date)
        warehouse.pickup(nid, FEBRUARY)
    source = warehouse.save()
    detail_df = monthly_snapshot_detail(
        spark, source, output, evaluation_dates=[JANUARY, MARCH]
    )
    columns = [
        "last_supply",
        "prior_supply",
        "prior_consult",
        "days_complete",
        "days_scheduled",
    ]
    assert collect_sorted_rows(
        detail_df.filter("nid = 'five'"), "eval_date", *columns
    ) == [
        (JANUARY, 30, 10, None, 0, 31),
        (MARCH, 60, 90, None, -58, 0),
    ]
    assert collect_sorted_rows(
        detail_df.dropna(subset="art_category"), "eval_date", "nid", "art_category"
    ) == [
        (MARCH, "four", "3_5_Years_ART"),
        (MARCH, "six", "GT_5_Years_ART"),
    ]
    assert (
        monthly_snapshot_detail(spark, source, output, evaluation_dates=[MARCH]).count()
        == 4
    )
    assert spark.read.parquet(f"{output}/monthly_snapshot_detail").count() == 8
