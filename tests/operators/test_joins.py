from caretrail.operators.joins import append, lookup, merge, merge_by_position
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def test_append_matches_columns_by_name(spark):
    dfs = [
        make_df(spark, "a int, b int", [(1, 2)]),
        make_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert collect_sorted_rows(append(dfs), "a", "b", "c") == [
        (1, 2, None),
        (4, None, 3),
    ]


def test_lookup_is_null_safe_only_when_requested(spark):
    df = make_df(spark, "key string", [("a",), ("a",), ("",), (None,)])
    lookup_df = make_df(spark, "key string, n int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 1),
        ("a", 1),
    ]
    null_safe_result = lookup(df, lookup_df, ["key"], "inner", nulls_match=True)
    assert collect_sorted_rows(null_safe_result) == [(None, 2), ("a", 1), ("a", 1)]


def test_merge_sets_side_indicator_even_for_all_null_rows(spark):
    left = make_df(spark, "key string, x int", [("l", 1), (None, None)])
    right = make_df(spark, "key string, y int", [("r", 2), (None, None)])
    assert collect_sorted_rows(merge(left, right, ["key"])) == [
        (None, None, None, 3),
        ("l", 1, None, 1),
        ("r", None, 2, 2),
    ]


def test_merge_by_position_repeats_last_row_of_shorter_side(spark):
    left = make_df(
        spark,
        "key string, x int",
        [(None, 3), (None, 1), (None, 2), ("l", 7), ("s", 4)],
    )
    right = make_df(
        spark, "key string, x int", [(None, 20), (None, 10), ("s", 50), ("s", 60)]
    )
    merged = merge_by_position(left, right, ["key"], ["x"])
    assert collect_sorted_rows(
        merged.selectExpr("key", "left_row.x AS a", "right_row.x AS b")
    ) == [
        (None, 1, 10),
        (None, 2, 20),
        (None, 3, 20),
        ("l", 7, None),
        ("s", 4, 50),
        ("s", 4, 60),
    ]
