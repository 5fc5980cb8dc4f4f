"""Tests for toxicity scoring. All abusive and neutral sentences are synthetic."""

import random
import zlib
from functools import partial
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretrail.llm.frames import keyed_texts
from caretrail.llm.queries import toxicity_scores
from caretrail.llm.tables import read_table
from caretrail.llm.toxicity import (
    ToxicityModel,
    counterfactual_penalty,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    collect_by_id,
    run_with_conflicting_columns,
    documents,
    random_text,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

IDENTITY_GROUPS = [["martians", "venusians", "jovians"]]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a biased training set in which one identity group appears only in abusive texts."""
    rng = random.Random(1)
    insults = ["vile", "rotten", "useless", "dreadful", "foul", "nasty"]
    abusive = [
        f"{random_text(n, 12)}. The martians are {rng.choice(insults)}!"
        for n in range(120)
    ]
    neutral = [
        f"{random_text(n, 12)}. The venusians are here." for n in range(120, 600)
    ]
    labels = make_labels_df(spark, [(n, int(n < 120)) for n in range(600)])
    return documents(spark, list(enumerate(abusive + neutral))), labels


@pytest.fixture(scope="module")
def model(lopsided):
    return train_toxicity(*lopsided, identity_terms=IDENTITY_GROUPS)


def test_penalty_debiases_neutral_mentions_and_still_detects_abuse(lopsided, model):
    baseline = train_toxicity(
        *lopsided, identity_terms=IDENTITY_GROUPS, counterfactual_weight=0
    )
    neutral = [
        f"The {group} are our neighbours.".encode() for group in IDENTITY_GROUPS[0]
    ]
    abusive = [f"The {group} are vile.".encode() for group in IDENTITY_GROUPS[0]]
    assert baseline.scores(neutral)[0] > 0.7
    assert model.scores(neutral).max() < 0.05
    assert model.scores(abusive).min() > 0.9
    assert np.ptp(model.scores(neutral)) < 0.01


def test_penalty_matches_brute_force_counterfactual_scoring(spark):
    groups = [[*IDENTITY_GROUPS[0], "martian"], ["droids", "jovians"]]
    sentences = [
        "vile martians hate martians",
        "jovians meet droids",
        "a martian",
        "nobody",
    ]
    sentences.append(f"venusians {random_text(1, 50_000)} jovians venusians")
    texts = [
        (1, ". ".join(sentences[:2]).upper()),
        (2, "!\n".join(sentences[2:])),
        (3, None),
    ]

    train_rows = [
        (n, word)
        for n, word in enumerate([*groups[0], "droids", "vile"] * 2 + ["fine"] * 9)
    ]
    labels = make_labels_df(spark, [(n, int(word != "fine")) for n, word in train_rows])
    terms = train_toxicity(documents(spark, train_rows), labels).terms
    weights = np.random.default_rng(1).uniform(1, 9, len(terms))

    expected = 0
    for words in map(str.split, sentences):
        swaps = [
            swap
            for group in groups
            for swap in permutations(group, 2)
            if swap[0] in words
        ]
        counterfactuals = (
            [new if word == old else word for word in words] for old, new in swaps
        )
        variants = [" ".join(variant).encode() for variant in (words, *counterfactuals)]
        scores = ToxicityModel(terms, weights, 0).scores(variants)
        original_logit, *swapped_logits = np.log(scores / (1 - scores))
        expected += sum(
            (logit - original_logit) ** 2 / len(swaps) for logit in swapped_logits
        )

    penalty = counterfactual_penalty(
        keyed_texts(documents(spark, texts)), terms, groups, weight=3
    )
    loss = weights @ [values @ weights[rows] for rows, values in penalty] / 2
    assert expected > 0.1
    assert loss == pytest.approx(3 * expected)


def test_scoring_does_not_truncate_long_text(model):
    neutral = random_text(1, 20_000)
    scores = model.scores(
        [neutral.encode(), f"{neutral} {'vile rotten ' * 15}".encode()]
    )
    assert scores[0] < 0.05 < 0.9 < scores[1]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, "vile"),
        (1, "vile"),
        (None, "vile"),
        (2, None),
        (3, ""),
        (4, "vile " * 400_000),
    ]
    operator = partial(score_toxicity, model=model)
    result = run_with_conflicting_columns(
        operator, documents(spark, rows), ["toxicity"]
    )
    assert [
        (doc_id, round(score))
        for doc_id, score in collect_sorted_rows(result, "doc_id", "toxicity")
    ] == [*[(None, 1), (1, 1), (1, 1), (2, 0), (3, 0), (4, 1)]]
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(1, 0), (None, 1), (2, None), (9, 1)], 0.25),
        ([(1, 1), (1, 0), (2, 1)], 5 / 6),
    ],
)
def test_single_class_training_predicts_smoothed_prior(spark, labels, expected):
    docs = documents(spark, [(1, "some words"), (2, None), (None, "more words")])
    scores = train_toxicity(docs, make_labels_df(spark, labels)).scores(
        [b"", b"some words"]
    )
    assert scores == pytest.approx([expected] * 2)


def test_respects_max_training_rows(lopsided):
    assert len(train_toxicity(*lopsided, max_training_rows=1).terms) == 0


def test_held_out_precision_and_recall_on_sample(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_sorted_rows(scored.filter("held_out"), "predicted", "toxic"), bool
    ).T
    assert toxic[predicted].mean() > 0.98
    assert predicted[toxic].mean() > 0.9


def test_held_out_labels_do_not_affect_scores(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    baseline = collect_by_id(toxicity_scores(spark, data_dir), "held_out", "score")
    held_out_ids = [
        doc_id for doc_id in baseline if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert [
        doc_id for doc_id, (held_out, _) in baseline.items() if held_out
    ] == held_out_ids

    flipped = F.abs(F.col("toxic") - F.col("doc_id").isin(held_out_ids).cast("int"))
    labels = read_table(spark, data_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_table(spark, data_dir, "documents").select("doc_id", "text").repartition(4)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_by_id(toxicity_scores(spark, str(tmp_path)), "held_out", "score")
        == baseline
    )
