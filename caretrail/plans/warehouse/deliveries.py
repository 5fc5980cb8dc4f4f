"""Incrementally upsert overlapping quarterly deliveries into a single pickups table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.filesystem import Folder
from caretrail.operators.joins import lookup
from caretrail.sinks.output import Output
from caretrail.sinks.versioned import VersionedTable
from caretrail.sources.snapshot import Snapshot, SourceError
from caretrail.sources.tables import SITE_BUCKET_EXPR, PICKUP_KEY, PICKUPS

_PICKUP_COLUMNS = [
    "accessfilepath",
    "idtarv",
    "nid",
    "datatarv",
    "dataproxima",
    "dias",
    "codregime",
]


def merge_pickup_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the numbered deliveries at ``<source>/<n>/t_tarv.parquet`` into one stored table.

    Deliveries that the table already holds are skipped, so the job can be run whenever a new one
    has arrived.
    """
    deliveries = {
        int(name): Snapshot(spark, f"{source}/{name}").raw(PICKUPS)
        for name in Folder(spark, source).names()
        if name.isdecimal()
    }
    return merge_deliveries(deliveries, Output(spark, output))


def merge_deliveries(deliveries: Mapping[int, DataFrame], target: Output) -> DataFrame:
    """Upsert the unmerged deliveries of raw pickup rows in delivery number order.

    Each delivery's rows are committed atomically with the metadata that marks it as merged. An
    interrupted merge leaves the last commit intact, and the next call resumes from there.
    """
    table = target.versioned("pickups", PICKUP_KEY, SITE_BUCKET_EXPR)
    for number in sorted(deliveries):
        merge_delivery(table, number, deliveries[number])
    return table.read()


def get_merged_delivery_numbers(table: VersionedTable) -> list[int]:
    """Return the numbers of the deliveries already merged into the table."""
    return table.notes().get("deliveries", [])


def merge_delivery(table: VersionedTable, number: int, delivery: DataFrame) -> None:
    """Upsert a delivery's pickups, skipping the delivery if it is already merged.

    Within a delivery, rows with the same key must be exact duplicates.
    """
    merged_numbers = get_merged_delivery_numbers(table)
    if number in merged_numbers:
        return
    if merged_numbers and number < merged_numbers[-1]:
        raise SourceError(
            f"delivery {number} would undo the later delivery {merged_numbers[-1]}"
        )

    pickups = PICKUPS.typed(delivery).select(*_PICKUP_COLUMNS).distinct()
    first_delivery = F.lit(number)
    if merged_numbers:
        existing_pickups = table.read(keys=delivery).select(
            *PICKUP_KEY, "first_delivery"
        )
        pickups = lookup(pickups, existing_pickups, PICKUP_KEY)
        first_delivery = F.coalesce("first_delivery", first_delivery)
    table.upsert(
        pickups.withColumns(
            {"first_delivery": first_delivery, "last_delivery": F.lit(number)}
        ),
        notes={"deliveries": [*merged_numbers, number]},
    )
