"""Per-key Cartesian products, salted to distribute hot keys across tasks.

A join builds a key's entire product in one task, and Spark splits a join only if its input is large.
A thousand rows on each side is a small input, yet it produces a million output rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.columns import all_of, any_of
from caretrail.operators.joins import append, lookup

# Target rows per slice (salt bucket) on each side of a key. A salted key has one slice per side.
SLICE_ROWS = 64


def full_join_as_structs(
    sides: Mapping[str, DataFrame], on: Sequence[str]
) -> DataFrame:
    """Full outer join DataFrames, returning the join key and each side's other columns as a struct.

    A side with no rows for a key is null. Keys are compared null-safely. Rows are assigned to slices
    by hashing their values, so they should be distinct within a side.
    """
    union_df = append(
        side_df.select(*on, F.struct(*side_df.drop(*on).columns).alias(name))
        for name, side_df in sides.items()
    )
    n_slices = {name: F.greatest(f"{name}_slices", F.lit(1)) for name in sides}
    slice_counts = (
        F.ceil(F.count(name) / SLICE_ROWS).alias(f"{name}_slices") for name in sides
    )
    hot_keys_df = (
        union_df.groupBy(*on)
        .agg(*slice_counts)
        .filter(any_of(n > 1 for n in n_slices.values()))
    )

    salted_df = lookup(union_df, hot_keys_df, on, nulls_match=True)
    for name, count in n_slices.items():
        hashed_slice = F.array(F.pmod(F.xxhash64(name), count))
        slice_ids = F.when(F.isnotnull(name), hashed_slice).otherwise(
            F.sequence(F.lit(0), count - 1)
        )
        salted_df = salted_df.withColumn(f"{name}_slice", F.explode(slice_ids))

    salted_key = [*on, *(f"{name}_slice" for name in sides)]
    # A slice that no rows hash to must not be mistaken for a side that lacks the key.
    is_complete = all_of(
        (F.count(name) > 0) | (F.max(count) == 1) for name, count in n_slices.items()
    )
    combined_df = (
        repartition_for_fanout(salted_df, salted_key)
        .groupBy(*salted_key)
        .agg(
            is_complete.alias("whole"),
            *(F.collect_list(name).alias(name) for name in sides),
        )
        .filter("whole")
    )
    for name in sides:
        combined_df = combined_df.withColumn(name, F.explode_outer(name))
    return combined_df.select(*on, *sides)


def repartition_for_fanout(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of a step that multiplies the row count.

    An explicit partition count stops AQE from coalescing the small input into a single task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
