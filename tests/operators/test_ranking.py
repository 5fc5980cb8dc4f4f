import pytest

from caretrail.operators import ranking
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        ("a", None, 1),
        ("a", 5, 2),
        ("a", 9, 3),
        ("a", 9, 4),
        ("b", None, 5),
        (None, 1, 6),
    ]
    return make_df(spark, "key string, day int, id int", rows)


def test_latest_rows_breaks_ties_by_secondary_sort_columns(events):
    latest = ranking.latest_rows(events, ["key"], ["day", "id"], 2)
    assert collect_sorted_rows(latest, "id", "recency") == [
        (3, 2),
        (4, 1),
        (5, 1),
        (6, 1),
    ]


def test_pivot_latest_rows_fills_missing_rows_with_null(events):
    pivoted = ranking.pivot_latest_rows(
        events, ["key"], ["day", "id"], ["newest", "before"]
    )
    result = pivoted.selectExpr("key", "newest.id AS newest", "before.id AS before")
    assert collect_sorted_rows(result) == [(None, 6, None), ("a", 4, 3), ("b", 5, None)]


def test_ties_are_kept_and_nulls_sort_lowest(events):
    assert collect_sorted_rows(
        ranking.latest_rows_with_ties(events, ["key"], "day"), "id"
    ) == [(3,), (4,), (5,), (6,)]
    earliest = ranking.earliest_rows_with_ties(events, ["key"], "day", places=2)
    assert collect_sorted_rows(earliest, "id", "place") == [
        (1, 1),
        (2, 2),
        (5, 1),
        (6, 1),
    ]


def test_row_number_by_day_continues_across_days(events):
    numbered = ranking.row_number_by_day(events, ["key"], "day", ["id"], "n")
    assert collect_sorted_rows(numbered, "id", "n") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 1),
        (6, 1),
    ]
