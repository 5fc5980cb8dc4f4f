"""A warehouse snapshot: a directory with one Parquet file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, time, timezone
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.buckets import has_buckets, read_with_bucket_spec
from caretrail.codes import LabTest
from caretrail.concurrency import map_concurrently
from caretrail.filesystem import Folder
from caretrail.scratch import materialize
from caretrail.sources.tables import (
    CONSULTS,
    FACILITIES,
    FACILITY_KEY,
    LAB_RESULTS,
    PATIENT_KEY,
    PATIENTS,
    PICKUPS,
    LOCATION_COLUMNS,
    Table,
)

MAX_BROADCAST_BYTES = 4 * 1024 * 1024

# Identifies a typed snapshot. Holds a numbered marker file for the start and end of each load.
_LOAD_METADATA_FOLDER = "_loads"
# Typed snapshots also retain the quarantined rows of these tables in parsed form. A result with no
# matching patient still counts for its card, and an undated consultation's stage for its patient.
SET_ASIDE = "set_aside"
FULLY_RETAINED_TABLES = (LAB_RESULTS, CONSULTS)

RowFilter = Callable[[DataFrame], DataFrame]


class SourceError(ValueError):
    """Raised when a snapshot does not meet a job's input requirements."""


class Snapshot:
    """Lazy reader for the tables at ``<folder>/<table>.parquet``.

    A raw snapshot holds the tables as received from the sites. A typed snapshot, written by the
    warehouse load, is already parsed and deduplicated, so date filters are pushed down to the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        filters: Mapping[str, RowFilter] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._filters = dict(filters or {})
        self._files = Folder(spark, self.folder)
        self.is_typed = self._files.exists(_LOAD_METADATA_FOLDER)
        if self.is_typed:
            self._require_loaded()

    @property
    def is_bucketed(self) -> bool:
        """Whether the tables are bucketed by patient."""
        return self.is_typed and has_buckets(self.spark, self._path(PICKUPS))

    def narrowed(self, column: str, keep: RowFilter) -> Snapshot:
        """Return a snapshot that applies the ``keep`` filter to every table with ``column``."""
        return Snapshot(self.spark, self.folder, {**self._filters, column: keep})

    def entered_before(self, day: date) -> Snapshot:
        """Return a point-in-time view as of the start of ``day`` (UTC).

        Migrated rows have no entry timestamp and are always included.
        """
        cutoff = datetime.combine(day, time.min, timezone.utc)
        before_cutoff = F.isnull("entered_at") | (F.col("entered_at") < cutoff)
        return self.narrowed("entered_at", lambda rows: rows.filter(before_cutoff))

    def raw(self, table: Table) -> DataFrame:
        """Read a raw table with its declared schema, without parsing any values."""
        self._require_raw()
        return self._stored(table)

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read a raw table as a stream that picks up new files."""
        self._require_raw()
        self._require_present(table)
        # Use a glob, which the file source accepts for both a single file and a directory.
        return (
            self.spark.readStream.schema(table.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{self.folder}/{{{table.file_name}}}")
        )

    def rows(self, table: Table) -> DataFrame:
        """Return all stored rows with dates, numbers and codes parsed, including duplicates."""
        return self._layout(table).typed(self._stored(table))

    def dated(self, table: Table) -> DataFrame:
        """Return typed rows with a valid event date, including duplicates."""
        return self._layout(table).dated(self._stored(table))

    def events(
        self, table: Table, *, repeats: bool = True, arrange: RowFilter | None = None
    ) -> DataFrame:
        """Return typed rows with a card number and a valid event date.

        Deduplication (``repeats=False``) requires a shuffle, so jobs that only need first and last
        events skip it. It runs on the raw text, so rows that match only after parsing stay distinct.
        ``arrange`` repartitions the stored rows first so that the job can reuse the same shuffle.
        """
        df = arrange(self._stored(table)) if arrange else self._stored(table)
        return self._layout(table).events(
            df if repeats or self.is_typed else df.distinct()
        )

    def shared(self, build: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Return ``build(self, *args)``. :class:`CachingSnapshot` computes it only once."""
        return build(self, *args)

    @cached_property
    def patients(self) -> DataFrame:
        """One typed row per patient, partitioned by the patient key for downstream joins."""
        return self.shared(_deduplicate_patients)

    @cached_property
    def pickups(self) -> DataFrame:
        """Drug pickups with a card number and a date, including duplicates."""
        return self.events(PICKUPS)

    @cached_property
    def consults(self) -> DataFrame:
        """Consultations with a card number and a date, including duplicates."""
        return self.events(CONSULTS)

    @cached_property
    def viral_loads(self) -> DataFrame:
        """Dated viral load results, including duplicates and rows without a parseable value."""
        return self.results(LabTest.VIRAL_LOAD)

    def all_rows(self, table: Table) -> DataFrame:
        """Return :meth:`rows` plus quarantined rows for a table in ``FULLY_RETAINED_TABLES``."""
        rows = self.rows(table)
        if not self.is_typed:
            return rows
        quarantined_df = self.spark.read.schema(rows.schema).parquet(
            self._path(table, SET_ASIDE)
        )
        return rows.unionByName(self._filtered(quarantined_df))

    def card_results(self, *, repeats: bool = True) -> DataFrame:
        """Return lab :meth:`events` for all cards, even those with no patient in the site file."""
        if self.is_typed:
            return self._layout(LAB_RESULTS).events(self.all_rows(LAB_RESULTS))
        return self.events(LAB_RESULTS, repeats=repeats)

    def results(self, test_code: str, *, repeats: bool = True) -> DataFrame:
        """Return the :meth:`events` for one laboratory test."""
        return self.events(LAB_RESULTS, repeats=repeats).filter(
            F.col("codexame") == test_code
        )

    def facilities(self, *columns: str) -> DataFrame:
        """Select columns from the facility table, with a broadcast hint if the table is small."""
        rows = self._stored(FACILITIES).select(*columns)
        can_broadcast = self._files.size(FACILITIES.file_name) <= MAX_BROADCAST_BYTES
        return F.broadcast(rows) if can_broadcast else rows

    def with_facility(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the facility location columns on ``hdd`` and site file."""
        return rows.join(
            self.facilities(*FACILITY_KEY, *LOCATION_COLUMNS), FACILITY_KEY, how
        )

    def with_facility_by_id(self, rows: DataFrame) -> DataFrame:
        """Join the location columns on ``hdd`` only. Rows fan out if an id has several locations."""
        return rows.join(
            self.facilities("hdd", *LOCATION_COLUMNS).distinct(), "hdd", "left"
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the snapshot."""
        return self._files.exists(table.file_name)

    def require(self, tables: Iterable[Table]) -> None:
        """Raise :class:`SourceError` if any table or declared column is missing.

        With an explicit schema, Spark would silently read a missing column as nulls.
        """
        errors = [
            error
            for error in map_concurrently(self.spark, self._problem, tables)
            if error
        ]
        if errors:
            raise SourceError(f"{self.folder}: {'; '.join(errors)}")

    def fingerprint(self, tables: Iterable[Table]) -> dict[str, list[int]]:
        """Return the size and modification time of each table path, for change detection."""
        return {self._path(table): self._state(table) for table in tables}

    def _state(self, table: Table) -> list[int]:
        self._require_present(table)
        return [
            self._files.size(table.file_name),
            self._files.modified(table.file_name),
        ]

    def _layout(self, table: Table) -> Table:
        return table.already_typed() if self.is_typed else table

    def _stored(self, table: Table) -> DataFrame:
        self._require_present(table)
        if self.is_typed:
            rows = read_with_bucket_spec(
                self.spark, self._path(table), table.already_typed().schema
            )
        else:
            rows = self.spark.read.schema(table.schema).parquet(self._path(table))
        return self._filtered(rows)

    def _filtered(self, rows: DataFrame) -> DataFrame:
        for column, row_filter in self._filters.items():
            if column in rows.columns:
                rows = row_filter(rows)
        return rows

    def _path(self, table: Table, *subfolder: str) -> str:
        return "/".join([self.folder, *subfolder, table.file_name])

    def _require_present(self, table: Table) -> None:
        if not self.has(table):
            raise SourceError(f"{self.folder}: table {table.name} is missing")

    def _require_raw(self) -> None:
        if self.is_typed:
            raise SourceError(
                f"{self.folder} is typed, but this job reads the raw tables"
            )

    def _require_loaded(self) -> None:
        load_log = Folder(self.spark, f"{self.folder}/{_LOAD_METADATA_FOLDER}")
        if not any(
            load_log.read_json(latest)["complete"] for latest in load_log.names()[-1:]
        ):
            raise SourceError(
                f"{self.folder} is still being loaded, or its last load was stopped"
            )

    def _problem(self, table: Table) -> str | None:
        if not self.has(table):
            return f"table {table.name} is missing"
        actual_cols = {
            name.lower() for name in self.spark.read.parquet(self._path(table)).columns
        }
        missing_cols = [name for name in table.columns if name not in actual_cols]
        return (
            f"table {table.name} lacks {', '.join(missing_cols)}"
            if missing_cols
            else None
        )


class RawSnapshot(Snapshot):
    """Snapshot for jobs that also count duplicates or rows without a patient or a date.

    Typed snapshots are rejected because they exclude those rows and would give different counts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._require_raw()


class CachingSnapshot(RawSnapshot):
    """Snapshot for jobs that build many tables, possibly concurrently, from shared intermediates.

    Each :meth:`shared` result is materialized to scratch storage by the first thread to request it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._steps: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, Lock] = {}

    def shared(self, build: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Return the cached result of ``build(self, *args)``, materializing it on first use."""
        cache_key = build, args
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._steps:
                self._steps[cache_key] = materialize(build(self, *args))
        return self._steps[cache_key]


@contextmanager
def loading_typed(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark ``folder`` as a typed snapshot that jobs reject until the block exits successfully."""
    load_log = Folder(spark, f"{folder}/{_LOAD_METADATA_FOLDER}")
    sequence_number = len(load_log.names())
    load_log.create_json(f"{sequence_number:012d}.json", {"complete": False})
    yield
    load_log.create_json(f"{sequence_number + 1:012d}.json", {"complete": True})


def _deduplicate_patients(snapshot: Snapshot) -> DataFrame:
    return snapshot.rows(PATIENTS).dropDuplicates(PATIENT_KEY)
