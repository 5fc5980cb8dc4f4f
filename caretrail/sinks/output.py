"""Write tables and exports to a job's output folder, and register temporary views."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretrail.buckets import write_bucketed
from caretrail.concurrency import map_concurrently
from caretrail.scratch import new_scratch_path
from caretrail.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

# Extracts are partitioned as ``extract=<value prefix>-<value hash>``. This gives every value, even
# a long or empty one, a readable name that is also unique on case-insensitive filesystems.
EXTRACT_FOLDER = "extract"
_MAX_NAME_LENGTH = 40
_HASH_LENGTH = 12

ISO_DATE_FORMAT = "yyyy-MM-dd"

# RFC 4180: quotes are escaped by doubling, and backslashes and spaces are literal characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Output:
    """Reader and writer for tables at ``<folder>/<name>``. Defaults to a new scratch folder.

    Writes overwrite any existing table of the same name and return a DataFrame backed by the
    written files, so downstream steps read the table instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table with its columns in schema order."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by a column."""
        return self._overwrite(name, rows, partition_by, "static")

    def write_partitions(
        self, name: str, rows: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the full table."""
        return self._overwrite(name, rows, partition_by, "dynamic")

    def write_buckets(
        self, name: str, rows: DataFrame, key: Sequence[str], num_buckets: int
    ) -> DataFrame:
        """Write a Parquet table bucketed by ``key`` into ``num_buckets`` files."""
        write_bucketed(rows, self.path(name), key, num_buckets)
        log.info("stored %s in %d buckets", self.path(name), num_buckets)
        return self.read(name, rows.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write multiple tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_extracts(self, name: str, rows: DataFrame, by: str) -> DataFrame:
        """Write one partition per value of ``by``, each with all columns for standalone use."""
        partition_value = F.concat(
            F.substring(by, 1, _MAX_NAME_LENGTH),
            F.lit("-"),
            F.substring(F.sha1(by), 1, _HASH_LENGTH),
        )
        extract_rows = rows.withColumn(EXTRACT_FOLDER, partition_value)
        return self.write(name, extract_rows, partition_by=EXTRACT_FOLDER).drop(
            EXTRACT_FOLDER
        )

    def read_extracts(self, name: str) -> DataFrame:
        """Read all extracts of a table, including the partition column as a string."""
        data_schema = (
            self.spark.read.parquet(self.path(name)).drop(EXTRACT_FOLDER).schema
        )
        return self.read(
            name, StructType(list(data_schema)).add(EXTRACT_FOLDER, "string")
        )

    def write_csv(
        self, name: str, rows: DataFrame, date_format: str = ISO_DATE_FORMAT
    ) -> DataFrame:
        """Write CSV files with a header. Empty strings are read back as null."""
        options = {**_CSV_OPTIONS, "dateFormat": date_format}
        rows.write.csv(self.path(name), mode="overwrite", **options)
        log.info("exported %s", self.path(name))
        return self.spark.read.csv(
            self.path(name), rows.schema, multiLine=True, **options
        )

    def write_report(
        self,
        name: str,
        rows: DataFrame,
        order_by: Sequence[str],
        date_format: str = ISO_DATE_FORMAT,
    ) -> DataFrame:
        """Write a Parquet table, plus a sorted CSV copy at ``<name>_csv`` for spreadsheets."""
        written_rows = self.write(name, rows)
        self.write_csv(f"{name}_csv", written_rows.orderBy(*order_by), date_format)
        return written_rows

    def versioned(
        self, name: str, key: Sequence[str], sharded_by: str | None = None
    ) -> VersionedTable:
        """Return a versioned table in this folder that supports atomic commits and upserts."""
        return VersionedTable(self.spark, self.path(name), key, sharded_by)

    def _overwrite(
        self, name: str, rows: DataFrame, partition_by: str | None, partition_mode: str
    ) -> DataFrame:
        writer = rows.write.option("partitionOverwriteMode", partition_mode)
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        log.info("stored %s", self.path(name))
        return self.read(name, rows.schema)


def publish_view(name: str, rows: DataFrame) -> DataFrame:
    """Create or replace a temporary view for ``spark.sql`` and return the DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows
