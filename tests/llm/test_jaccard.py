import random
from itertools import combinations

import numpy as np
import pytest

from caretrail.llm import jaccard
from caretrail.llm.arrays import mix64
from caretrail.llm.jaccard import near_duplicate_classes
from caretrail.llm.minhash import Banding
from caretrail.llm.queries import ngram_jaccard_join
from caretrail.llm.tables import read_table
from tests.llm.support import (
    collect_by_id,
    expected_components,
    run_with_conflicting_columns,
    documents,
    make_near_duplicate,
    random_text,
    tokenize,
)
from tests.support.compare import collect_sorted_rows

ADDED_COLUMNS = ["n_links", "component_id", "kept"]


def brute_force_components(rows, threshold=0.8, n=5):
    def extract_ngrams(text):
        words = tokenize(text)
        return {" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}

    def jaccard_similarity(left, right):
        n_common = len(left & right)
        return n_common / (len(left) + len(right) - n_common)

    ngrams = {doc_id: extract_ngrams(text) for doc_id, text in rows}
    pairs = combinations(ngrams, 2)
    return expected_components(
        ngrams,
        [
            (a, b)
            for a, b in pairs
            if jaccard_similarity(ngrams[a], ngrams[b]) >= threshold
        ],
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= Banding(31, 6).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


@pytest.mark.parametrize("common", [30, 50, 80])
def test_band_collision_rate_matches_theoretical_recall(common):
    banding = Banding(31, 6)
    n_pairs = 2000
    n_exclusive = (100 - common) // 2
    ngram_hashes = mix64(np.arange(n_pairs * 100)).reshape(n_pairs, 100)
    counts = np.full(n_pairs, 100 - n_exclusive)
    left = ngram_hashes[:, n_exclusive:].ravel()
    right = ngram_hashes[:, :-n_exclusive].ravel()
    collisions = banding.band_hashes(left, counts) == banding.band_hashes(right, counts)
    assert collisions.any(axis=1).mean() == pytest.approx(
        banding.recall(common / 100), abs=0.03
    )


@pytest.mark.parametrize(
    ("threshold", "n", "slice_bytes"),
    [(0.8, 5, 2 << 20), (0.8, 5, 30_000), (0.6, 2, 60_000)],
)
def test_matches_brute_force_with_and_without_group_slicing(
    spark, threshold, n, slice_bytes
):
    rng = random.Random(1)
    edit_chain = [random_text(2, 120)]
    for step in range(40):
        edit_chain.append(make_near_duplicate(edit_chain[-1], step, 1))
    texts = [
        make_near_duplicate(random_text(1, 200), seed, rng.randint(0, 4))
        for seed in range(90)
    ]
    texts += [
        f"{random_text(3, 100)} {random_text(seed, rng.randint(1, 40))}"
        for seed in range(10, 50)
    ]
    texts += [*edit_chain, *(random_text(seed, 30) for seed in range(100, 120))]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = documents(spark, rows)
    result = near_duplicate_classes(docs, threshold, ngram=n, slice_bytes=slice_bytes)
    assert collect_by_id(result, *ADDED_COLUMNS) == brute_force_components(
        rows, threshold, n
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a = random_text(1, 104).split()
    words_b = random_text(2, 104).split()
    rows = [(1, words_a), (2, words_a[:84]), (3, words_b), (4, words_b[:83])]
    result = near_duplicate_classes(
        documents(spark, [(key, " ".join(words)) for key, words in rows])
    )
    assert collect_by_id(result, "component_id") == {1: 1, 2: 1, 3: 3, 4: 4}


def test_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, "Two words"),
        (1, "Two words"),
        (2, "two, WORDS!"),
        (3, "two"),
        (None, "two"),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, ""),
        (7, ""),
        (8, "?!"),
        (9, long_text),
        (10, make_near_duplicate(long_text, 1, 9)),
    ]
    rows += [(11, "one id"), (11, "with another text")]
    result = run_with_conflicting_columns(
        near_duplicate_classes, documents(spark, rows), ADDED_COLUMNS
    )
    assert collect_sorted_rows(result, "doc_id", *ADDED_COLUMNS) == [
        *[(None, 0, None, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)],
        *[
            (3, 0, 3, True),
            (4, 0, 4, True),
            (5, 0, 5, True),
            (6, 1, 6, True),
            (7, 1, 6, False),
        ],
        *[(8, 0, 8, True), (9, 1, 9, True), (10, 1, 9, False)],
        *[(11, 0, 11, True)] * 2,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "...")]])
def test_input_without_words(spark, rows):
    assert near_duplicate_classes(documents(spark, rows)).filter("kept").count() == len(
        rows
    )


def test_report_matches_brute_force_on_sample(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert collect_by_id(
        ngram_jaccard_join(spark, sample), *ADDED_COLUMNS
    ) == brute_force_components(rows)


def test_tiles_per_oversized_text_are_bounded_by_text_count(spark, monkeypatch):
    make_tiles, tile_row_counts = jaccard._tiles, []

    def tiles_spy(*args):
        tile_row_counts.append(make_tiles(*args).count())
        return make_tiles(*args)

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    text = random_text(1, 20_000)
    docs = documents(spark, [(1, text), (2, f"{text} and more")])
    assert collect_by_id(
        near_duplicate_classes(docs, slice_bytes=4096), "component_id"
    ) == {1: 1, 2: 1}
    assert tile_row_counts == [2 * 2]
