"""Readers for the tables in a corpus folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.filesystem import Folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_labels(spark: SparkSession, corpus_dir: str, label_col: str) -> DataFrame:
    """Read the ``quality`` or ``toxic`` labels as ``doc_id`` and ``label`` columns."""
    return (
        read_table(spark, corpus_dir, "labels")
        .select("doc_id", label_col)
        .toDF("doc_id", "label")
    )


def fingerprint(
    spark: SparkSession, corpus_dir: str, *names: str
) -> dict[str, list[int]]:
    """Return the size and modification time of each table path, to detect replaced tables."""
    folder = Folder(spark, corpus_dir)
    files = [f"{name}.parquet" for name in names]
    return {
        f"{folder.uri}/{file}": [folder.size(file), folder.modified(file)]
        for file in files
    }
