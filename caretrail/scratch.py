"""Materialize or cache reused intermediate results in a way that tolerates executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from caretrail.filesystem import NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Stack of active ``temporary_scratch`` scopes, each listing the folders allocated within it.
_active_scopes: list[list[NewFolder]] = []


def new_scratch_path(spark: SparkSession) -> str:
    """A new path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, where all tasks see one disk, may do without the setting.
    """
    return _allocate_folder(spark).path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that any thread created while the block was active.

    A job's result may read from them lazily, so it must be consumed or written inside the block.
    """
    _active_scopes.append([])
    try:
        yield
    finally:
        for folder in _active_scopes.pop():
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared scratch space and reading it back."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch copy on exit."""
    folder = _allocate_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes until exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _allocate_folder(spark: SparkSession) -> NewFolder:
    sc = spark.sparkContext
    scratch_root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not scratch_root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        scratch_root = _get_local_temp_folder()
    folder = NewFolder(spark, scratch_root, prefix="caretrail-")
    if _active_scopes:
        _active_scopes[-1].append(folder)
    return folder


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="caretrail-")
