import numpy as np
import pytest
from pyspark.sql import functions as F

from caretrail.llm.bloom import might_be_duplicate, build_duplicate_filter
from caretrail.llm.lines import drop_repeated_lines, find_duplicate_line_candidates
from tests.llm.support import (
    collect_by_id,
    run_with_conflicting_columns,
    documents,
    random_text,
)
from tests.support.compare import collect_sorted_rows

BOILERPLATE_LINE = "all rights are reserved"


@pytest.mark.parametrize(("max_bytes", "most_false"), [(1 << 20, 0.02), (256, 1)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_false):
    ids = spark.range(0, 60_000, 1, 4).union(spark.range(2000)).union(spark.range(500))
    hashes = ids.select(F.xxhash64("id").alias("hash"))
    bloom_filter = build_duplicate_filter(hashes, 62_500, max_bytes)
    is_candidate = might_be_duplicate(
        bloom_filter, hashes.toArrow()["hash"].to_numpy()[:60_000]
    )
    assert bloom_filter.nbytes <= max_bytes
    assert is_candidate[:2000].all()
    assert np.mean(is_candidate[2000:]) <= most_false


def test_few_unique_lines_are_shuffled(spark):
    rows = [
        (
            n,
            "\n".join(
                [BOILERPLATE_LINE, *(random_text(n * 99 + k, 6) for k in range(50))]
            ),
        )
        for n in range(60)
    ]
    candidates = find_duplicate_line_candidates(documents(spark, rows), 20, 1 << 20)
    keys = [key for (key,) in collect_sorted_rows(candidates, "key")]
    assert keys.count(BOILERPLATE_LINE.encode()) == 60
    assert len(keys) < 60 + 0.03 * 3000


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20])
def test_duplicate_line_matching_rules(spark, max_filter_bytes):
    short_line = "é" * 19
    min_length_line = "é" * 20
    two_doc_line = "in two documents and no more"
    rows = [
        (
            5,
            f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{short_line}\n{min_length_line}\n{two_doc_line}\n{two_doc_line}",
        ),
        (
            6,
            f"\t {BOILERPLATE_LINE.upper()}\x0b\r\n{short_line}\n{min_length_line}\n{two_doc_line}\n",
        ),
        (
            7,
            f"{min_length_line}\n{min_length_line.upper()}\n\u00a0{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{short_line}\n{BOILERPLATE_LINE}",
        ),
    ]
    result = drop_repeated_lines(
        documents(spark, rows), max_filter_bytes=max_filter_bytes
    )
    assert collect_by_id(result, "n_lines", "dropped_lines", "kept_text") == {
        5: (6, [], rows[0][1]),
        6: (5, [0, 2], f"{short_line}\n{two_doc_line}\n"),
        7: (
            6,
            [0, 3, 5],
            f"{min_length_line.upper()}\n\u00a0{BOILERPLATE_LINE}\n{short_line}",
        ),
    }


def test_keep_last_retains_line_in_last_document(spark):
    result = drop_repeated_lines(
        documents(spark, [(n, BOILERPLATE_LINE) for n in (-1, 9, 4)]), keep="last"
    )
    assert collect_by_id(result, "kept_text") == {-1: "", 4: "", 9: BOILERPLATE_LINE}


def test_edge_case_rows(spark):
    two_doc_line = "repeated rows are one document"
    unique_lines = [f"line number {n} of a very long text" for n in range(100_000)]
    long_text = "\n".join(f"{line}\n{BOILERPLATE_LINE}" for line in unique_lines)
    rows = [
        (1, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (2, "other"),
        (None, BOILERPLATE_LINE),
        (3, long_text),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, two_doc_line),
        (6, two_doc_line),
        (7, two_doc_line),
        (None, two_doc_line),
    ]
    added_columns = ["n_lines", "dropped_lines", "kept_text"]
    result = run_with_conflicting_columns(
        drop_repeated_lines, documents(spark, rows), added_columns
    )
    assert collect_sorted_rows(result, "doc_id", "n_lines", "kept_text") == [
        *[
            (None, 1, BOILERPLATE_LINE),
            (None, 1, two_doc_line),
            (1, 1, BOILERPLATE_LINE),
            (2, 1, ""),
            (2, 1, ""),
        ],
        *[
            (2, 1, "other"),
            (3, 200_000, "\n".join(unique_lines)),
            (4, 1, ""),
            (5, 1, ""),
        ],
        *[(6, 1, two_doc_line), (6, 1, two_doc_line), (7, 1, two_doc_line)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_input_without_dedup_keys(spark, rows):
    assert collect_by_id(
        drop_repeated_lines(documents(spark, rows)), "kept_text"
    ) == dict(rows)
