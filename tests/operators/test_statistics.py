import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretrail.operators.aggregates import aggregate_levels
from caretrail.operators.statistics import (
    DETAIL_PERCENTILES,
    describe_counts,
    kaplan_meier,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def test_describe_counts_matches_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(40) ** 2 for _ in range(size)] for size in (4, 37, 200)
    }
    df = make_df(
        spark, "size int, x bigint", [(n, x) for n, xs in groups.items() for x in xs]
    )
    for row in describe_counts(df, ["size"], "x").collect():
        xs = np.array(groups[row["size"]], dtype=float)
        standardized = (xs - xs.mean()) / xs.std()
        assert (row.n, row.x_min, row.x_max) == (len(xs), xs.min(), xs.max())
        assert [row.x_mean, row.x_sd, row.x_skewness, row.x_kurtosis] == pytest.approx(
            [
                xs.mean(),
                xs.std(ddof=1),
                (standardized**3).mean(),
                (standardized**4).mean(),
            ]
        )
        percentiles = np.percentile(
            xs, DETAIL_PERCENTILES, method="averaged_inverted_cdf"
        )
        assert [row[f"p{percent}"] for percent in DETAIL_PERCENTILES] == list(
            percentiles
        )


def test_constant_groups_have_null_skewness_and_kurtosis(spark):
    rows = [("one", 3), ("same", 2), ("same", 2), ("same", None)]
    stats = describe_counts(make_df(spark, "key string, x bigint", rows), ["key"], "x")
    assert collect_sorted_rows(
        stats, "key", "n", "x_variance", "x_skewness", "x_kurtosis"
    ) == [
        ("one", 1, None, None, None),
        ("same", 2, 0.0, None, None),
    ]


def test_kaplan_meier_keeps_rows_at_risk_until_censored(spark):
    rows = [(0, 1, True), (0, 2, False), (0, 3, True), (0, 3, False), (0, 9, True)]
    spells = make_df(spark, "g int, days int, ended boolean", rows)
    curve = kaplan_meier(spells, ["g"], "days", "ended")
    assert collect_sorted_rows(curve, "days", "n_at_risk", "survival") == [
        (1, 5, 0.8),
        (2, 4, 0.8),
        (3, 3, pytest.approx(0.8 * 2 / 3)),
        (9, 1, 0.0),
    ]


def test_aggregate_levels_distinguishes_null_group_from_total(spark):
    df = make_df(spark, "place string", [("a",), (None,), (None,)])
    counts = aggregate_levels(
        df, "level", {"place": ["place"], "total": []}, F.count("*")
    )
    assert collect_sorted_rows(counts) == [
        ("place", None, 2),
        ("place", "a", 1),
        ("total", None, 3),
    ]
