from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretrail.llm.quality import (
    estimate_hyperparameters,
    score_quality,
    site_posteriors,
    train_quality,
)
from caretrail.llm.queries import quality_scores
from caretrail.llm.recipe import held_out
from caretrail.llm.tables import read_table
from caretrail.llm.urls import url_host, url_section
from tests.llm.support import (
    collect_by_id,
    run_with_conflicting_columns,
    documents,
    random_text,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

PAGES_SCHEMA = "doc_id long, text string, url string"


def make_corrupted_text(seed, corruption_rate=1.0):
    """Generate random text with symbols appended to the given fraction of its words."""
    words = random_text(seed, 60).split()
    return " ".join(
        f"{word}$$$" if i < corruption_rate * 60 else word
        for i, word in enumerate(words)
    )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


@pytest.fixture(scope="module")
def score(spark):
    """Return a scorer trained on data where cleaner texts are more likely to be labelled good."""
    rates = np.random.default_rng(1).random((2, 600))
    docs = documents(
        spark, [(n, make_corrupted_text(n, rate)) for n, rate in enumerate(rates[0])]
    )
    labels = make_labels_df(
        spark, list(enumerate((rates[0] < rates[1]).astype(int).tolist()))
    )
    model = train_quality(docs, labels)
    return partial(
        score_quality, model=model, host=url_host("url"), path=url_section("url")
    )


def test_recovers_prior_strengths_from_simulated_sites(spark):
    rng, rows = np.random.default_rng(2), []
    for host, host_mean in enumerate(rng.normal(0.5, 0.1, 400)):
        for path_mean in rng.normal(host_mean, 0.05, rng.integers(1, 8)):
            values = rng.normal(path_mean, 0.3, rng.integers(1, 100))
            rows.append((str(host), float(len(values)), values.sum(), values @ values))
    path_stats = make_df(
        spark, "host string, n double, good double, squares double", rows
    )
    fitted = estimate_hyperparameters(path_stats)
    assert fitted.mean == pytest.approx(0.5, abs=0.02)
    assert fitted.host_strength == pytest.approx((0.3 / 0.1) ** 2, rel=0.25)
    assert fitted.path_strength == pytest.approx((0.3 / 0.05) ** 2, rel=0.25)


def test_posteriors_shrink_sparse_sites_and_are_leave_one_out(spark):
    rows = [(f"host{n}", "/", float(k < 2 * n)) for n in range(11) for k in range(20)]
    rows += [("one", "/", 0.0)] + [("few", "/", 0.0)] * 3 + [("many", "/", 0.0)] * 60
    text_scores = make_df(spark, "host string, path string, text_quality double", rows)
    priors = dict(
        collect_sorted_rows(site_posteriors(text_scores), "host", "path_quality")
    )
    assert priors["one"] == pytest.approx(np.mean([row[2] for row in rows]))
    assert 0 < priors["many"] < 0.02 < priors["few"] < priors["one"]


def test_host_and_path_priors_determine_quality_of_borderline_text(spark, score):
    corruption_rates = {
        "a.test/news": 0,
        "a.test/blog": 0,
        "b.test/x": 1,
        "c.test/news": 0,
        "c.test/ads": 1,
    }
    rows = [
        (make_corrupted_text(n, corruption_rates[site]), f"http://{site}/{n}")
        for site in corruption_rates
        for n in range(40)
    ]
    borderline_rows = [
        (make_corrupted_text(999, 0.5), f"http://{site}/doubtful")
        for site in corruption_rates
    ]
    pages = make_df(
        spark, PAGES_SCHEMA, [(n, *row) for n, row in enumerate(borderline_rows + rows)]
    )
    scores = collect_by_id(score(pages), "text_quality", "quality")
    assert len({scores[n][0] for n in range(5)}) == 1
    assert [scores[n][1] > 0.5 for n in range(5)] == [
        not rate for rate in corruption_rates.values()
    ]


def test_edge_case_rows(spark, score):
    clean_text = random_text(1, 60)
    url = "http://a.test/"
    rows = [
        (1, clean_text, url),
        (2, None, url),
        (3, "", url),
        (None, make_corrupted_text(1), None),
        (4, clean_text, None),
    ]
    rows += [(5, f"{make_corrupted_text(2)} " * 4000, "nonsense")]
    added_columns = ["text_quality", "host_quality", "path_quality", "quality"]
    scores = collect_by_id(
        run_with_conflicting_columns(
            score, make_df(spark, PAGES_SCHEMA, rows), added_columns
        ),
        "quality",
    )
    assert all(0 <= quality <= 1 for quality in scores.values())
    assert scores[2] == pytest.approx(scores[3])
    assert scores[None] < 0.5 < scores[1]

    scores_with_duplicates = collect_sorted_rows(
        score(make_df(spark, PAGES_SCHEMA, rows + rows[:4] * 3)), "doc_id", "quality"
    )
    assert len(scores_with_duplicates) == 18
    assert dict(scores_with_duplicates) == pytest.approx(scores)
    assert score(make_df(spark, PAGES_SCHEMA, [])).count() == 0


def test_quality_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = train_quality(docs, make_labels_df(spark, [(None, 1), (1, None)]))
    result = score_quality(docs, model, F.lit(None), F.lit(None))
    assert collect_by_id(result, "quality") == pytest.approx({1: 0.5, 2: 0.5})


def test_held_out_accuracy_on_sample(spark, sample):
    labelled_scores = quality_scores(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    is_kept, is_good = np.array(
        collect_sorted_rows(labelled_scores.filter(held_out()), "kept", "quality"), bool
    ).T
    assert is_kept[is_good].mean() > 0.99
    assert is_kept[~is_good].mean() < 0.1
