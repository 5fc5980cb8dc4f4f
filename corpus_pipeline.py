"""Five-stage pipeline that turns raw documents into a training mixture.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--stages FOLDER]

Each stage takes a session, the previous stage's output and the corpus directory, from which it may
read labels or the benchmark. All stages but the last return only the ``documents`` columns. Every
stage handles nulls in any column, duplicate rows, texts of any length and empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.filesystem import Folder
from caretrail.llm import recipe
from caretrail.llm.decontamination import find_benchmark_leaks
from caretrail.llm.frames import stored
from caretrail.llm.jaccard import near_duplicate_classes
from caretrail.llm.tables import DOCUMENT_COLUMNS, fingerprint, read_table
from caretrail.scratch import temporary_scratch
from caretrail.session import build_session
from caretrail.sinks.output import Output
from caretrail.sinks.runs import resumable_run


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts get the lowest toxicity score."""
    scored = recipe.with_toxicity(spark, docs.select(DOCUMENT_COLUMNS), sf_dir)
    return scored.filter(F.col("toxicity") < recipe.TOXIC_FROM).select(DOCUMENT_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in at least three documents, keeping them only in the newest.

    Recomputes ``n_chars``. All rows are retained, even if no lines remain. Null text stays null.
    """
    text = F.when(F.isnotnull("text"), F.col("kept_text"))
    cleaned = recipe.drop_boilerplate(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "text", text
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact or near duplicates, and drop duplicate rows.

    Rows with a null text or id are not clustered and are retained.
    """
    clustered = near_duplicate_classes(docs.select(DOCUMENT_COLUMNS), 0.8, ngram=5)
    return clustered.filter("kept").select(DOCUMENT_COLUMNS).distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are retained."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = find_benchmark_leaks(docs.select(DOCUMENT_COLUMNS), benchmark, window=10)
    return flagged.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights, repeating some across epochs.

    Documents with no id or no words are excluded.
    """
    return recipe.sample_mixture(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixture", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def write_mixture(
    spark: SparkSession, corpus: str, output: str, stages: str | None = None
) -> None:
    """Write the result of :func:`run` to a new directory, freeing scratch space after each stage.

    If ``stages`` is set, each stage's output is persisted there as a versioned table. An interrupted
    run then resumes after its last completed stage, unless the corpus or the recipe has changed.
    """
    if Folder(spark, output).exists():
        raise FileExistsError(f"{output} exists already")
    input_fingerprint = fingerprint(spark, corpus, "documents", "labels", "benchmark")
    parameters = {"inputs": input_fingerprint, "recipe": recipe.pipeline_settings()}
    docs = read_table(spark, corpus, "documents")
    with temporary_scratch(), resumable_run(
        Output(spark, stages), "mixture", parameters
    ) as steps:
        for name, stage in STAGES:
            with temporary_scratch():
                docs = steps.table(name, [], partial(stage, spark, docs, corpus))
        docs.write.parquet(output)


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and write the training mixture to a new directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder for the mixture; it must not exist yet")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    write_mixture(build_session(), args.corpus, args.output, args.stages)


if __name__ == "__main__":
    main()
