"""Two strategies for updating a table from a stream, both idempotent under batch replay.

Sites send their files individually, so all tables are sharded by site file: a batch reads only the
history of the sites it contains, and only their shards are compacted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.operators.partitions import repartition_by_row_count
from caretrail.scratch import cached
from caretrail.sinks.output import Output
from caretrail.sources.tables import SITE_HASH_EXPR, SITE_BUCKET_EXPR

# Caps the micro-batch size, which also limits the work lost if a job is interrupted.
MAX_FILES_PER_BATCH = 1000

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class History:
    """Definition of a stream's event history, deduplicated to one row per ``key``.

    ``pick`` is the aggregate function applied to each non-key column. It must be insensitive to
    duplicates, like ``min`` or ``max``.
    """

    name: str
    key: Sequence[str]
    pick: Callable[[str], Column] = F.max

    def condense(self, events: DataFrame) -> DataFrame:
        """Aggregate the events to one row per key."""
        agg_exprs = (
            self.pick(name).alias(name) for name in events.drop(*self.key).columns
        )
        return (
            repartition_by_row_count(events, self.key)
            .groupBy(*self.key)
            .agg(*agg_exprs)
        )


def process_available_batches(
    stream: DataFrame,
    target: Output,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available input, passing new rows or updated aggregates to ``on_batch``.

    Defaults the session's state store to RocksDB if none is configured, because per-patient state
    would exceed the executor heap.
    """
    if stream.sparkSession.conf.get(STATE_STORE_PROVIDER_KEY, None) is None:
        stream.sparkSession.conf.set(
            STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER
        )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", target.path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .foreachBatch(on_batch)
        .start()
    )
    query.awaitTermination()


def upsert_aggregate(
    agg_df: DataFrame, target: Output, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table, writing only the groups each batch updates."""
    table = target.versioned(name, key, SITE_BUCKET_EXPR)
    process_available_batches(
        agg_df, target, name, lambda batch_df, _: table.upsert(batch_df)
    )
    return table.read() if table.exists() else table.replace(_empty_df_like(agg_df))


def maintain_derived_table(
    events: DataFrame,
    history: History,
    target: Output,
    name: str,
    key: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally maintain a table defined by applying ``derive`` to an event history.

    One late event can change many rows, so each batch is merged into the history and the rows for
    its ``key`` values are recomputed, updating or deleting outdated ones. Tables can share a
    history: a new or stale table is first rebuilt from it in full, without rereading the source.
    """
    history_table = target.versioned(
        f"_history/{history.name}", history.key, SITE_HASH_EXPR
    )
    table = target.versioned(name, key, SITE_BUCKET_EXPR)

    def get_progress() -> dict[str, int]:
        return {"history_version": history_table.version()}

    def rebuild_if_stale() -> None:
        if table.notes() != get_progress():
            history_df = (
                history_table.read()
                if history_table.exists()
                else history.condense(_empty_df_like(events))
            )
            table.replace(derive(history_df), notes=get_progress())

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        if not history_table.exists():
            history_table.replace(history.condense(batch_df))
            return
        rebuild_if_stale()
        with cached(history.condense(batch_df)) as updates:
            history_table.upsert(
                history.condense(history_table.read(updates).unionByName(updates))
            )
            batch_keys = updates.select(*key).distinct()
            table.upsert(
                derive(history_table.read(batch_keys)),
                clearing=batch_keys,
                notes=get_progress(),
            )

    process_available_batches(events, target, history.name, merge_batch)
    rebuild_if_stale()
    return table.read()


def _empty_df_like(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)
