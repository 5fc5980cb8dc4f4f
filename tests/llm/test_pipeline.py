"""Tests for the corpus pipeline. The toxic texts and the benchmark item are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caretrail.llm import recipe
from caretrail.llm.frames import stored
from caretrail.llm.tables import DOCUMENT_COLUMNS, read_table
from caretrail.sinks.versioned import VersionedTable
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    make_near_duplicate,
    random_text,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import Interrupted, make_df, interrupt

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "this notice stands under many pages"
ITEM = random_text(0, 15)
TOXIC, COPY, NEAR_COPY, LEAK = 200, 201, 202, 203
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def make_documents_df(spark, texts):
    rows = [
        (doc_id, text, "en", "src0", text and len(text) or 0) for doc_id, text in texts
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of 20 toxic and 80 clean labelled documents, plus a test case per stage."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: random_text(n, 100) + " you vile fool" * 2 * (n <= 20) for n in range(1, 101)
    }
    texts |= {n: f"{texts[n]}\n{NOTICE}" for n in (31, 32, 33)}
    texts |= {
        TOXIC: f"{random_text(200, 40)} you vile, vile fool you fool",
        COPY: texts[50],
    }
    texts |= {
        NEAR_COPY: make_near_duplicate(texts[51], 1, 1),
        LEAK: f"{random_text(203, 50)} {ITEM}",
    }
    labels = [(n, int(n <= 20)) for n in range(1, 101)]
    tables = {
        "documents": make_documents_df(spark, texts.items()),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus, tmp_path):
    docs = read_table(spark, corpus, "documents")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        removed_ids.append(
            set(collect_by_id(docs, "text")) - set(collect_by_id(output_df, "text"))
        )
        assert name == STAGE_NAMES[-1] or output_df.dtypes == docs.dtypes
        docs = output_df
    assert removed_ids == [
        {*range(1, 21), TOXIC},
        set(),
        {COPY, NEAR_COPY},
        {LEAK},
        set(),
    ]
    final_docs = collect_by_id(docs, "text", "n_chars")
    assert [doc_id for doc_id, (text, _) in final_docs.items() if NOTICE in text] == [
        33
    ]
    assert all(len(text) == n_chars for text, n_chars in final_docs.values())

    corpus_pipeline.main([corpus, str(tmp_path / "mixture")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "mixture"))
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize(("toxic_from", "n_runs"), [(recipe.TOXIC_FROM, 1), (0.9, 2)])
def test_interrupted_run_resumes_unless_recipe_changed(
    spark, corpus, tmp_path, monkeypatch, toxic_from, n_runs
):
    stage_outputs = []

    def first_stage(_spark, docs, _corpus_dir):
        stage_outputs.append(stored(docs.filter(F.col("doc_id") >= NEAR_COPY)))
        return stage_outputs[-1]

    argv = [corpus, f"{tmp_path}/mixture", "--stages", f"{tmp_path}/stages"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", interrupt)]
    )
    with pytest.raises(Interrupted):
        corpus_pipeline.main(argv)

    corpus_pipeline.STAGES[1] = ("second", corpus_pipeline.drop_contaminated)
    monkeypatch.setattr(recipe, "TOXIC_FROM", toxic_from)
    corpus_pipeline.main(argv)
    assert len(stage_outputs) == n_runs
    assert VersionedTable.open(spark, f"{tmp_path}/stages/first").read().count() == 2
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/mixture"), "doc_id") == [
        (NEAR_COPY,)
    ]


def test_rejects_existing_output_before_any_stage_runs(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", interrupt)])
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_mixture(spark, corpus, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", [None, 301, 302, 303, 303, 304, 305]),
        ("line_dedup", [None, 301, 302, 303, 303, 304, 305]),
        ("ngram_jaccard_join", [None, 301, 302, 303, 304, 305]),
        ("benchmark_decontamination", [None, 301, 302, 303, 303, 304, 305]),
        ("source_mixture", [303, 304, 305]),
    ],
)
def test_edge_case_rows(spark, corpus, name, expected):
    texts = [(None, "no id"), (301, None), (302, ""), (304, random_text(1, 100_000))]
    extra_rows = [
        *[(303, "twice", "en", "src1", 5)] * 2,
        (305, "no background", None, None, None),
    ]
    docs = make_documents_df(spark, texts).union(
        make_df(spark, DOCUMENTS_SCHEMA, extra_rows)
    )
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "kept",
        "kept_text",
        "toxicity",
        "label",
        "domain",
        "epoch",
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, docs.withColumns(dict.fromkeys(extra_columns, F.lit("mine"))), corpus
    )
    assert result.columns[:5] == DOCUMENT_COLUMNS
    ids = result.select("doc_id").distinct() if name == STAGE_NAMES[-1] else result
    assert [doc_id for (doc_id,) in collect_sorted_rows(ids, "doc_id")] == expected


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_empty_input(spark, corpus, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), corpus
        ).count()
        == 0
    )
