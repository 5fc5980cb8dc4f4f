"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and becomes visible only once a small commit file references it, so
an interrupted job leaves the previous version intact. Upserts write only the changed rows. Tables
can be sharded so that key lookups and compaction touch only the affected shards.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretrail.filesystem import Folder
from caretrail.operators.joins import append, lookup
from caretrail.operators.ranking import latest_rows_with_ties

log = logging.getLogger(__name__)

# A shard with more change folders than this is compacted into a single base folder.
MAX_CHANGE_FOLDERS = 8

# Shard name used for unsharded tables.
_DEFAULT_SHARD = ""


class _Commit(NamedTuple):
    """Metadata for one table version, including each shard's base folder and change folders."""

    version: int
    key: list[str]
    sharded_by: str | None
    schema: dict[str, Any]
    bases: dict[str, str]
    changes: dict[str, list[str]]
    notes: dict[str, Any]


class VersionedTable:
    """A single-writer, merge-on-read table with null-safe key matching.

    ``sharded_by`` is an integer SQL expression over key columns with at most a few thousand
    distinct values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        sharded_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.key = list(key)
        self.sharded_by = sharded_by
        self._commits = Folder(spark, f"{self.folder}/commits")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> VersionedTable:
        """Open an existing table using the key and shard expression from its latest commit."""
        commit = cls(spark, folder, [])._current()
        return cls(spark, folder, commit.key, commit.sharded_by)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits.names())

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._current().version if self.exists() else 0

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata recorded with the latest commit."""
        return self._current().notes if self.exists() else {}

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally semi-joined to ``keys`` on its key columns."""
        commit = self._current()
        if keys is None or not self.sharded_by:
            return self._merged(commit, {*commit.bases, *commit.changes}, keys)
        shard_ids = keys.agg(F.collect_set(F.expr(self.sharded_by))).first()[0]
        return self._merged(
            commit, [f"shard={shard_id}" for shard_id in shard_ids], keys
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        notes: dict[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows.

        ``check`` validates the written rows before the commit; if it raises, the table is unchanged.
        ``partition_by`` applies only to unsharded tables.
        """
        header = self.version() + 1, self.key, self.sharded_by, rows.schema.jsonValue()
        commit = _Commit(*header, self._store(rows, partition_by), {}, notes or {})
        written_rows = self._merged(commit, commit.bases)
        if check is not None:
            check(written_rows)
        self._commit(commit)
        return written_rows

    def upsert(
        self,
        rows: DataFrame,
        *,
        clearing: DataFrame | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Insert ``rows``, replacing all existing rows with matching keys.

        Existing rows for the keys in ``clearing`` are deleted even if ``rows`` has no replacement.
        Upserts are idempotent.
        """
        if not self.exists():
            self.replace(rows, notes=notes)
            return
        commit = self._current()
        commit = commit._replace(version=commit.version + 1, notes=notes or {})
        changes = rows.withColumn("cleared", F.lit(False))
        if clearing is not None:
            changes = append(
                [changes, clearing.select(*self.key, F.lit(True).alias("cleared"))]
            )
        shard_folders = self._store(
            changes.withColumn("version", F.lit(commit.version))
        )
        for shard, name in shard_folders.items():
            commit.changes.setdefault(shard, []).append(name)
        self._commit(self._compacted(commit))

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for a cleanup job to delete."""
        data_folders = Folder(self.spark, self._data_path("")).names()
        unreferenced = {
            name for folder in data_folders for name in self._shards_in(folder).values()
        }
        if self.exists():
            commit = self._current()
            unreferenced.difference_update(
                commit.bases.values(), *commit.changes.values()
            )
        return sorted(map(self._data_path, unreferenced))

    def _merged(
        self, commit: _Commit, shards: Collection[str], keys: DataFrame | None = None
    ) -> DataFrame:
        def read_folders(names: Iterable[str], schema: StructType) -> DataFrame:
            rows = self.spark.read.schema(schema).parquet(*map(self._data_path, names))
            if keys is None:
                return rows.select(*schema.names)
            join_key = [name for name in self.key if name in keys.columns]
            return lookup(
                rows,
                keys.select(join_key).distinct(),
                join_key,
                "left_semi",
                nulls_match=True,
            )

        schema = StructType.fromJson(commit.schema)
        base_rows = read_folders(
            (commit.bases[shard] for shard in shards if shard in commit.bases), schema
        )
        change_folders = [
            name for shard in shards for name in commit.changes.get(shard, [])
        ]
        if not change_folders:
            return base_rows
        change_schema = (
            StructType(list(schema)).add("cleared", "boolean").add("version", "integer")
        )
        latest_changes = latest_rows_with_ties(
            read_folders(change_folders, change_schema), self.key, "version"
        )
        unchanged_rows = lookup(
            base_rows, latest_changes, self.key, "left_anti", nulls_match=True
        )
        return unchanged_rows.unionByName(
            latest_changes.filter(~F.col("cleared")).select(*schema.names)
        )

    def _compacted(self, commit: _Commit) -> _Commit:
        shards_to_compact = {
            shard
            for shard, names in commit.changes.items()
            if len(names) > MAX_CHANGE_FOLDERS
        }
        if not shards_to_compact:
            return commit
        bases, changes = (
            {
                shard: folders
                for shard, folders in by_shard.items()
                if shard not in shards_to_compact
            }
            for by_shard in (commit.bases, commit.changes)
        )
        bases |= self._store(self._merged(commit, shards_to_compact))
        return commit._replace(bases=bases, changes=changes)

    def _current(self) -> _Commit:
        commit_files = self._commits.names()
        if not commit_files:
            raise FileNotFoundError(f"no finished table at {self.folder}")
        return _Commit(**self._commits.read_json(commit_files[-1]))

    def _commit(self, commit: _Commit) -> None:
        self._commits.create_json(f"{commit.version:012d}.json", commit._asdict())
        log.info("committed version %d of %s", commit.version, self.folder)

    def _store(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> dict[str, str]:
        name = uuid4().hex
        if self.sharded_by:
            # Rebalance to write one file per small shard and split large shards across tasks.
            partition_by = "shard"
            rows = rows.withColumn("shard", F.expr(self.sharded_by)).hint(
                "rebalance", "shard"
            )
        rows.write.parquet(self._data_path(name), partitionBy=partition_by)
        return self._shards_in(name)

    def _shards_in(self, name: str) -> dict[str, str]:
        if not self.sharded_by:
            return {_DEFAULT_SHARD: name}
        entries = Folder(self.spark, self._data_path(name)).names()
        return {
            entry: f"{name}/{entry}" for entry in entries if entry.startswith("shard=")
        }

    def _data_path(self, name: str) -> str:
        return f"{self.folder}/data/{name}"
