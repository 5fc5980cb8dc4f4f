"""Read and write Parquet tables bucketed by a key, so that jobs can avoid shuffling them.

Spark only tracks bucketing in its catalog, so the bucket spec is saved in a sidecar file and each
table is registered in the catalog just long enough to be written or opened.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from caretrail.filesystem import Folder

_BUCKET_SPEC_FILE = "_buckets.json"


def has_buckets(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` was written by :func:`write_bucketed`."""
    return Folder(spark, path).exists(_BUCKET_SPEC_FILE)


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], n_buckets: int
) -> None:
    """Overwrite the table at ``path``, writing one file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(n_buckets, *key).write.bucketBy(n_buckets, *key).sortBy(*key)
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name, format="parquet", mode="overwrite", path=Folder(spark, path).uri
        )
    Folder(spark, path).create_json(
        _BUCKET_SPEC_FILE, {"key": list(key), "buckets": n_buckets}
    )


def read_with_bucket_spec(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, applying its bucket spec if it has one."""
    folder = Folder(spark, path)
    if not folder.exists(_BUCKET_SPEC_FILE):
        return spark.read.schema(schema).parquet(path)
    bucket_spec = folder.read_json(_BUCKET_SPEC_FILE)
    with _temp_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema}) USING parquet
            CLUSTERED BY ({", ".join(bucket_spec["key"])}) INTO {bucket_spec["buckets"]:d} BUCKETS
            LOCATION :location""",
            args={"location": folder.uri},
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table, leaving its files intact."""
    name = f"caretrail_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
