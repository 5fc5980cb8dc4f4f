"""Test helpers for building small DataFrames, evaluating expressions and injecting failures."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Interrupted(Exception):
    """Raised to simulate a job being killed mid-run."""


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def evaluate(
    spark: SparkSession, func: Callable[[str], Column], data_type: str, values
) -> dict:
    """Apply a single-argument column function and return the results keyed by input value."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", func("value")).collect())


def interrupt(*_args, **_kwargs):
    raise Interrupted


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the output row count of each non-empty task in the final stage."""
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
