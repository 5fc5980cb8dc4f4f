import random
import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caretrail.llm import anchors, substrings
from caretrail.llm.frames import keyed_texts
from caretrail.llm.queries import suffix_array_dedup
from caretrail.llm.substrings import remove_repeated_passages
from caretrail.llm.suffix_array import suffix_array
from caretrail.llm.tables import read_table
from caretrail.llm.texts import TextBuffer
from tests.llm.support import (
    collect_by_id,
    run_with_conflicting_columns,
    documents,
    make_near_duplicate,
    random_text,
)
from tests.support.compare import collect_sorted_rows

ADDED_COLUMNS = ["removed_spans", "kept_bytes", "kept_text"]


def brute_force_removals(rows, width):
    """Return each document's removed spans and kept bytes, matching windows of earlier documents."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + width] = b"\1" * width
        seen.update(windows)
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return results


def collect_removals(spark, rows, width=50, **options):
    result = remove_repeated_passages(documents(spark, rows), width, **options)
    return collect_by_id(result, "removed_spans", "kept_bytes")


@given(
    st.lists(st.integers(1, 3), max_size=80)
    | st.lists(st.integers(1, 2**40), max_size=20)
)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("length", range(240, 246))
def test_suffix_array_handles_worst_case_recursion_on_repeated_symbol(length):
    assert suffix_array(np.ones(length, np.int64)).tolist() == list(range(length))[::-1]


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark):
    source = random_text(1, 2000).encode("ascii", "ignore").decode()
    rows = [(0, source)]
    rows += [(n, f"<{source[60 * n : 60 * n + 49 + n % 2]}>") for n in range(1, 150)]
    removals = collect_removals(spark, rows)
    assert {doc_id: spans for doc_id, (spans, _) in removals.items()} == {
        n: [(1, 51)] * (n % 2) for n in range(150)
    }


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(50, 1 << 19), (50, 700), (17, 2000)]
)
def test_matches_brute_force_including_split_hot_keys(spark, width, shard_bytes):
    rng = random.Random(width)
    passage = random_text(0, 40)
    texts = [
        random_text(n, 5) + passage[rng.randrange(60) :] + random_text(-n, 5)
        for n in range(60)
    ]
    texts += [make_near_duplicate(random_text(99, 150), n, 4) for n in range(12)]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(12)]
    texts += [
        "a" * 9000,
        "a" * 70,
        "\0" * 60,
        "\0" * 55 + " ",
        "語" * 30,
        "誕" + "語" * 20,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert collect_removals(
        spark, rows, width, shard_bytes=shard_bytes
    ) == brute_force_removals(rows, width)


def test_common_words_do_not_become_hot_keys():
    text = " ".join(
        random.Random(1).choices(random_text(1, 100).split(), k=50_000)
    ).encode()
    keys = substrings._segment_bounds(TextBuffer([text]), 50)[-1]
    assert len(np.unique(keys)) > len(keys) / 5


def test_unresolved_text_of_split_key_is_no_larger_than_input():
    texts = [random_text(n, 30).encode() for n in range(20)]
    columns = dict.fromkeys(["doc_id", "text_hash", "start"], list(range(20)))
    shard = pa.table({**columns, "text": texts, "split": [True] * 20})
    assert substrings._compare_suffixes(shard, 50).columns[-1].to_pylist() == texts


def test_heavy_duplication_shuffles_in_passes_and_cleans_up(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(substrings, "MIN_PASS_BYTES", 1)
    session = spark.newSession()
    original_sharded = substrings._sharded
    shuffle_bytes = []
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))

    def sharded_spy(segments, *args):
        shuffle_bytes.append(sum(len(row.text) for row in segments.collect()))
        return original_sharded(segments, *args)

    monkeypatch.setattr(substrings, "_sharded", sharded_spy)
    rows = [
        (n, random_text(n, 40) + make_near_duplicate(random_text(99, 60), n, 2))
        for n in range(30)
    ]
    assert collect_removals(session, rows, shard_bytes=700) == brute_force_removals(
        rows, 50
    )
    assert (
        max(shuffle_bytes)
        < sum(len(text.encode()) for _, text in rows)
        < sum(shuffle_bytes)
    )
    remaining_columns = {
        name
        for path in tmp_path.iterdir()
        for name in spark.read.parquet(str(path)).columns
    }
    assert "removed_spans" in remaining_columns and not remaining_columns & {
        "prints",
        "open_text",
    }


def test_anchors_match_across_buckets_batches_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(anchors, "TEXT_BYTES_PER_BUCKET", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rows = [
        (
            n,
            f"{random_text(n % 31, 12)} {n} {random_text(99, 12)} {random_text(100 + n, 4)}",
        )
        for n in range(150)
    ]
    assert collect_removals(session, rows) == brute_force_removals(rows, 50)


def test_unique_text_is_filtered_before_suffix_sort(spark):
    passage = random_text(0, 30)
    rows = [
        (n, random_text(n, 400) + passage + random_text(n + 50, 400))
        for n in range(1, 9)
    ]
    texts = keyed_texts(documents(spark, rows))
    spans = collect_sorted_rows(
        anchors.find_candidate_spans(texts, 50), "doc_id", "text"
    )
    for _, doc_spans in groupby(spans, key=lambda row: row[0]):
        text = b"".join(row[1] for row in doc_spans)
        assert passage.encode() in text
        assert len(text) < len(passage.encode()) + 100
    assert len({doc_id for doc_id, _ in spans}) == 8


def test_handles_edge_case_rows(spark):
    text = random_text(1, 20)
    other_text = random_text(2, 20)
    long_text = random_text(3, 150_000)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, other_text),
        (None, text),
        (3, None),
    ]
    rows += [
        (4, ""),
        (5, long_text + long_text),
        (6, long_text),
        (7, "語" * 20),
        (8, "誕" + "語" * 17 + "誕"),
    ]
    result = run_with_conflicting_columns(
        remove_repeated_passages, documents(spark, rows), ADDED_COLUMNS
    )
    assert collect_sorted_rows(result, "doc_id", "kept_text") == [
        *[
            (None, text),
            (1, text),
            (1, text),
            (2, ""),
            (2, ""),
            (2, other_text),
            (3, ""),
            (4, ""),
        ],
        *[(5, long_text + long_text), (6, ""), (7, "語" * 20), (8, "誕\ufffd")],
    ]


def test_handles_empty_input(spark):
    assert collect_removals(spark, []) == {}


def test_rejects_too_small_min_length(spark):
    with pytest.raises(ValueError, match="at least 16"):
        remove_repeated_passages(documents(spark, []), 8)


def test_dedup_report_matches_brute_force_on_sample(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    report = suffix_array_dedup(spark, sample)
    assert collect_by_id(report, *report.columns[1:]) == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_removals(rows, 50).items()
    }
