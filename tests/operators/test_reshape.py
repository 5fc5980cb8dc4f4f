from caretrail.operators import reshape
from caretrail.operators.intervals import merge_spells
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def test_pivot_history_orders_values_by_day(spark):
    df = make_df(
        spark, "key string, day int, x int", [("a", 2, None), ("a", 1, 7), ("b", 5, 8)]
    )
    histories = reshape.collect_history(df, ["key"], "day")
    pivoted = reshape.pivot_history(
        histories, ["key"], "x", reshape.max_history_length(histories), "x"
    )
    assert pivoted.columns == ["key", "x1", "x2"]
    assert collect_sorted_rows(pivoted) == [("a", 7, None), ("b", 8, None)]


def test_repeat_rows_matches_counts_across_block_boundaries(spark):
    block_size = reshape.COPIES_PER_BLOCK
    counts = [
        (None, 1),
        ("a", block_size),
        ("b", block_size + 1),
        ("c", 3 * block_size - 1),
    ]
    repeated = reshape.repeat_rows(make_df(spark, "key string, n bigint", counts), "n")
    assert collect_sorted_rows(repeated.groupBy("key").count()) == counts


def test_merge_spells_merges_overlapping_but_not_adjacent_intervals(spark):
    intervals = [
        ("a", 1, 30),
        ("a", 1, 2),
        ("a", 5, 6),
        ("a", 30, 40),
        ("a", 41, 41),
        ("b", 3, 4),
    ]
    spells = merge_spells(
        make_df(spark, "key string, lo int, hi int", intervals), ["key"], "lo", "hi"
    )
    assert collect_sorted_rows(spells) == [
        ("a", 1, 1, 40, 3),
        ("a", 2, 41, 41, 1),
        ("b", 1, 3, 4, 1),
    ]
