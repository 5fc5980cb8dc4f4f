from collections import Counter
from itertools import product

import pytest

from caretrail.operators import products
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

GROUP_SIZES = {
    "all": (5, 7, 3),
    "two": (6, 0, 2),
    "one": (0, 0, 9),
    "small": (1, 1, 1),
    None: (2, 3, 0),
}


@pytest.mark.parametrize("slice_rows", [1, 3, 64])
def test_full_join_emits_each_combination_once_for_any_slice_size(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(products, "SLICE_ROWS", slice_rows)

    def make_input_df(index):
        rows = [
            (key, x) for key, sizes in GROUP_SIZES.items() for x in range(sizes[index])
        ]
        return make_df(spark, "key string, x int", rows)

    joined = products.full_join_as_structs(
        {"a": make_input_df(0), "b": make_input_df(1), "c": make_input_df(2)}, ["key"]
    )
    assert Counter(collect_sorted_rows(joined, "key", "a.x", "b.x", "c.x")) == Counter(
        (key, *values)
        for key, sizes in GROUP_SIZES.items()
        for values in product(*(range(size) or [None] for size in sizes))
    )
