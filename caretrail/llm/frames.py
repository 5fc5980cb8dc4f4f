"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.scratch import materialize, materialized

# Offsets are specific to a text, so the hash distinguishes texts that wrongly share an id.
TEXT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``TEXT_KEY`` and the binary ``text`` of the rows with a non-null id."""
    keys = (column.alias(name) for name, column in _text_key().items())
    return docs.filter(F.isnotnull("doc_id")).select(*keys, utf8().alias("text"))


def join_results(
    rows: DataFrame, results: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Join ``results`` to ``rows``, avoiding column name collisions.

    ``keys`` maps the join keys of ``results`` to expressions over ``rows``. It defaults to
    ``doc_id`` and, if ``results`` has it, ``text_hash``. The non-key columns of ``results`` are
    added, overwriting any columns with the same name.
    """
    keys = keys or {
        name: key for name, key in _text_key().items() if name in results.columns
    }
    prefix = "_" * max(map(len, rows.columns))
    aliases = {name: prefix + name for name in results.columns}
    join_conditions = [key == F.col(aliases[name]) for name, key in keys.items()]
    return (
        rows.join(results.withColumnsRenamed(aliases), join_conditions, how)
        .withColumns(
            {name: F.col(aliases[name]) for name in aliases if name not in keys}
        )
        .drop(*aliases.values())
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared scratch space and delete the upstream shuffle files.

    Spark would otherwise keep those files until its next garbage collection, so the shuffle output
    of every step of an operator would have to fit on the executors' disks at once.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stored`, but delete the materialized copy when the context exits."""
    with ExitStack() as stack:
        with _shuffle_cleanup(rows.sparkSession):
            materialized_rows = stack.enter_context(materialized(rows))
        yield materialized_rows


def total(rows: DataFrame, column: Column) -> int:
    """Return the sum of an integer column, or 0 if there are no rows."""
    return rows.agg(F.sum(column)).first()[0] or 0


def num_partitions_for(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, at least one."""
    return max(-(-total_size // partition_size), 1)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` rows by hashing their unique key."""
    key_hash = F.xxhash64(key)
    # Prefilter so that each of many tasks does not send its own top ``size`` rows.
    candidates = rows.filter(F.pmod(key_hash, F.lit(max(rows.count(), 1))) < 2 * size)
    return candidates.orderBy(key_hash, key).limit(size)


def with_labels(rows: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows of at most ``max_rows`` labelled documents, with a 0/1 ``label`` column.

    Labels that are null or have a null id are ignored. If labels conflict, the highest is used.
    """
    doc_labels = (
        labels.select(
            "doc_id", (F.col("label").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return rows.join(
        F.broadcast(stored(bounded_sample(doc_labels, "doc_id", max_rows))), "doc_id"
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _text_key() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64("text")}
