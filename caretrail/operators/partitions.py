"""Scale the partition count with the row count to limit memory use per task."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def repartition_by_row_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows and repartition by ``keys``, targeting at most ``ROWS_PER_TASK`` per task.

    Spark sizes tasks by compressed bytes. Visits compress so well that one task would get millions,
    and grouping them by a nearly unique key holds them all in memory. Aggregations, windows and
    joins on ``keys``, or a superset, need no further shuffle. A hot key is not split.
    """
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(ceil(rows.count() / ROWS_PER_TASK), min_partitions), *keys
    )
