import random
from functools import partial

import pytest

from caretrail.llm.decontamination import find_benchmark_leaks
from tests.llm.support import (
    collect_by_id,
    run_with_conflicting_columns,
    documents,
    random_text,
    tokenize,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import get_executed_plan, make_df


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def brute_force_contamination(text, items, window_size):
    """Return the indices of contaminated words and the ids of the matching benchmark items."""
    words = tokenize(text)
    matched_indices = set()
    item_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        size = min(window_size, len(item_words))
        ngrams = [item_words[i : i + size] for i in range(len(item_words) - size + 1)]
        for i in range(len(words) - size + 1):
            if size and words[i : i + size] in ngrams:
                matched_indices.update(range(i, i + size))
                item_ids.add(str(item_id))
    return sorted(matched_indices), sorted(item_ids)


@pytest.mark.parametrize("max_bytes", [1 << 19, 120])
def test_matches_brute_force_with_single_or_multiple_passes(spark, max_bytes):
    rng = random.Random(1)
    vocabulary = ["a", "A", "ab", "b", "é", "É", "9"]

    def make_text(n_words):
        return "".join(
            word + rng.choice(" _,\n") for word in rng.choices(vocabulary, k=n_words)
        )

    items = [(n, make_text(rng.choice([0, 3, 6, 12]))) for n in range(25)]
    rows = [(n, make_text(rng.randrange(80))) for n in range(80)]
    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    result = find_benchmark_leaks(
        docs, benchmark, window=4, max_benchmark_bytes=max_bytes
    )
    for doc_id, leaks in collect_by_id(result, "leaks").items():
        matched_indices = [
            span.first_word + n for span in leaks.spans for n in range(span.n_words)
        ]
        assert (matched_indices, leaks.item_ids) == brute_force_contamination(
            rows[doc_id][1], items, 4
        )


def test_span_offsets_refer_to_original_text(spark):
    # A synthetic benchmark item.
    item = (7, "Which café opened first?", "the old one")
    benchmark = make_df(spark, "item_id int, question string, answer string", [item])
    text = "語 😀 (WHICH -- café,\nopened first)?! Surely The  Old One."
    text += " Not the old ones; first the old."
    docs = make_df(spark, "doc_id long, text string", [(1, text)])
    result = find_benchmark_leaks(docs, benchmark, ["question", "answer"], window=3)
    spans = result.first().leaks.spans
    assert [text[span.start : span.end] for span in spans] == [
        "WHICH -- café,\nopened first",
        "The  Old One",
    ]
    assert "Exchange" not in get_executed_plan(result)


def test_edge_case_rows(spark):
    item = random_text(1, 12)
    items = [(1, item), (1, item), (None, "nameless item"), (2, None), (3, "?!")]
    rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "a nameless item"),
    ]
    rows += [(5, f"{random_text(2, 200_000)} {item}")]
    operator = partial(find_benchmark_leaks, benchmark=make_benchmark_df(spark, items))
    result = run_with_conflicting_columns(
        operator, documents(spark, rows), ["leaks", "contaminated"]
    )
    assert collect_sorted_rows(
        result, "doc_id", "leaks.n_words", "leaks.item_ids", "contaminated"
    ) == [
        *[(None, 12, ["1"], True), (1, 12, ["1"], True), (1, 12, ["1"], True)],
        *[
            (2, 0, [], False),
            (3, 0, [], False),
            (4, 3, [], True),
            (5, 200_012, ["1"], True),
        ],
    ]


def test_empty_inputs(spark):
    assert (
        find_benchmark_leaks(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    result = find_benchmark_leaks(
        documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert collect_by_id(result, "contaminated") == {1: False}
