import random
from collections import Counter
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from caretrail.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources
from caretrail.llm.queries import source_mixture
from tests.llm.support import run_with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tests.support.frames import get_executed_plan, make_df

MIXTURE_LEVELS = [MixtureLevel("domain", {"web": 3, "books": 1}), MixtureLevel("lang")]


@pytest.mark.parametrize(
    ("supplies", "total", "expected"),
    [
        pytest.param([900, 900, 900, 900], 800, [100, 100, 300, 300], id="by weight"),
        pytest.param(
            [900, 900, 50, 900], 800, [100, 100, 50, 550], id="siblings help first"
        ),
        pytest.param(
            [900, 900, 50, 150], 800, [300, 300, 50, 150], id="then the level above"
        ),
        pytest.param(
            [20, 900, 50, 150], 800, [20, 580, 50, 150], id="and its siblings"
        ),
        pytest.param([1, 2, 3, 4], 800, [1, 2, 3, 4], id="too little in all"),
        pytest.param([900, 900, 900, 900], 7, [1, 1, 3, 2], id="whole tokens"),
    ],
)
def test_leaf_budget_allocation(spark, supplies, total, expected):
    leaf_keys = [("books", "de"), ("books", "en"), ("web", "de"), ("web", "en")]
    rows = [(*key, supply) for key, supply in zip(leaf_keys, supplies)]
    leaves = make_df(spark, "level_0 string, level_1 string, supply long", rows)
    budgets = collect_sorted_rows(
        allocate_leaf_budgets(leaves, MIXTURE_LEVELS, total, 1),
        "level_0",
        "level_1",
        "budget",
    )
    assert [budget for _, _, budget in budgets] == expected


def test_weights_support_per_parent_overrides_and_exclusion(spark):
    rows = [(domain, lang, 100) for domain in "ab" for lang in ("de", "en", None)]
    leaves = make_df(spark, "level_0 string, level_1 string, supply long", rows)
    levels = [
        MixtureLevel("domain"),
        MixtureLevel("lang", {"de": 1, "en": 1, ("b", "en"): 4}, others=0),
    ]
    assert collect_sorted_rows(
        allocate_leaf_budgets(leaves, levels, 500, 2), "level_0", "level_1", "budget"
    ) == [*[("a", "de", 125), ("a", "en", 125), ("b", "de", 50), ("b", "en", 200)]]


def test_each_leaf_samples_full_epochs_then_prefix_of_seeded_order(spark):
    rng = random.Random(1)
    rows = [
        (n, "small" if n % 30 == 0 else "hot", rng.randint(1, 50)) for n in range(900)
    ]
    docs = make_df(spark, "doc_id long, source string, size long", rows)
    mix = partial(
        mix_sources,
        levels=[MixtureLevel("source")],
        max_epochs=9,
        tokens=F.col("size"),
        seed=5,
    )
    columns = ["source", "epoch", "draw", "doc_id", "n_tokens"]
    all_rows = collect_sorted_rows(mix(docs, total_tokens=10**9), *columns)
    assert set(Counter(row[3] for row in all_rows).values()) == {9}

    expected = []
    for source in ("hot", "small"):
        source_rows = [row for row in all_rows if row[0] == source]
        offsets = accumulate((row[-1] for row in source_rows), initial=0)
        expected += [row for row, offset in zip(source_rows, offsets) if offset < 2500]
    assert (
        collect_sorted_rows(mix(docs.repartition(5), total_tokens=5000), *columns)
        == expected
    )
    reseeded = collect_sorted_rows(mix(docs, total_tokens=5000, seed=6), "doc_id")
    assert set(reseeded) != {(row[3],) for row in expected}


def test_edge_case_rows(spark):
    rows = [
        (1, "a b", "web", "en"),
        (1, "a b", "web", "en"),
        (2, " a\tb\nc ", None, None),
    ]
    rows += [(None, "a", "web", "en"), (3, None, "web", "en"), (4, " ", "books", "de")]
    rows += [(5, "word " * 300_000, "books", "en")]
    docs = make_df(spark, "doc_id long, text string, domain string, lang string", rows)
    result = run_with_conflicting_columns(
        partial(mix_sources, levels=MIXTURE_LEVELS), docs, ["epoch", "n_tokens", "draw"]
    )
    assert collect_sorted_rows(result, "doc_id", "epoch", "n_tokens") == [
        *[(1, 0, 2), (1, 0, 2), (2, 0, 3), (5, 0, 300_000)]
    ]
    assert mix_sources(docs.limit(0), MIXTURE_LEVELS).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})


def test_sample_mixture_matches_weights_without_python_udfs(spark, samples):
    mixture = source_mixture(spark, str(samples / "sf0.1"))
    token_counts = dict(mixture.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: n / sum(token_counts.values()) for domain, n in token_counts.items()
    }
    assert shares == pytest.approx({"web": 0.5, "news": 0.2, "books": 0.3}, abs=0.01)
    assert not any(
        keyword in get_executed_plan(mixture)
        for keyword in ("Python", "Arrow", "Pandas")
    )
