"""Monthly activity per card number, aggregated across all site files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import bit_mask
from caretrail.functions.dates import whole_months
from caretrail.operators.joins import append, lookup
from caretrail.periods import add_months
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import RawSnapshot, Snapshot
from caretrail.sources.tables import CONSULTS, PATIENTS, PICKUPS

FIRST_PERIOD_START = date(2018, 5, 21)
PERIODS = 13

# A card's active periods are encoded as a bitset, stored as an array of 64-bit words.
_PERIODS_PER_WORD = 64

MEASURES = ("started", "exited", "exit_code", "picked_up", "pickup_due", "consulted")


def activity_matrices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start_date: date = FIRST_PERIOD_START,
    periods: int = PERIODS,
) -> DataFrame:
    """Write six card-by-month matrices: start, exit, exit code, pickup, pickup due, consultation.

    Returns the same data in long format, one row per card number and period.
    """
    activity = materialize(
        build_card_activity(RawSnapshot(spark, source), start_date, periods)
    )

    def build_matrix(measure: str) -> DataFrame:
        period_columns = (
            _matrix_cell_value(measure, index).alias(f"period_{index + 1}")
            for index in range(periods)
        )
        return activity.select("nid", *period_columns)

    Output(spark, output).write_all(
        {f"activity_{measure}": build_matrix(measure) for measure in MEASURES}
    )
    index = F.col("index")
    return activity.withColumn("index", F.explode(F.lit(list(range(periods))))).select(
        "nid",
        (index + 1).alias("period_no"),
        *(_matrix_cell_value(measure, index).alias(measure) for measure in MEASURES),
    )


def activity_matrix_combined(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start_date: date = FIRST_PERIOD_START,
    periods: int = PERIODS,
) -> DataFrame:
    """Write all six activity matrices as one wide table, one row per facility and card number."""
    snapshot = RawSnapshot(spark, source)
    cards = snapshot.rows(PATIENTS).select("hdd", "nid").distinct()
    activity = lookup(
        cards, build_card_activity(snapshot, start_date, periods), ["nid"], "inner"
    )
    period_columns = (
        _matrix_cell_value(measure, index).alias(f"{measure}_{index + 1}")
        for index in range(periods)
        for measure in MEASURES
    )
    matrix = activity.select("hdd", "nid", *period_columns)
    return Output(spark, output).write("activity_matrix_combined", matrix)


def build_card_activity(
    snapshot: Snapshot, start_date: date, periods: int
) -> DataFrame:
    """Return one row per card number with a period bitset per measure and an exit code array."""
    if periods < 1:
        raise ValueError(f"periods must be at least 1, not {periods}")

    def get_period_index(date_col: str, start: int = 0, end: int = periods) -> Column:
        lower_bound, upper_bound = (
            add_months(start_date, period) for period in (start, min(end, periods))
        )
        return F.when(
            (F.col(date_col) >= lower_bound) & (F.col(date_col) < upper_bound),
            whole_months(start_date, date_col),
        )

    def build_period_bitset(date_col: str) -> Column:
        word_offsets = range(0, periods, _PERIODS_PER_WORD)
        bit_positions = (
            get_period_index(date_col, offset, offset + _PERIODS_PER_WORD) - offset
            for offset in word_offsets
        )
        return F.array(*(F.bit_or(bit_mask(position)) for position in bit_positions))

    exit_period = F.col("exit_period")
    exit_code = F.col("codestado")
    exit_codes = (
        F.max(F.when(exit_period == index, exit_code)) for index in range(periods)
    )
    patient_activity = (
        snapshot.rows(PATIENTS)
        .withColumn("exit_period", get_period_index("datasaidatarv"))
        .groupBy("nid")
        .agg(
            build_period_bitset("datainiciotarv").alias("started"),
            build_period_bitset("datasaidatarv").alias("exited"),
            F.array(*exit_codes).alias("exit_code"),
        )
    )
    visit_activity = (
        append([snapshot.rows(PICKUPS), snapshot.rows(CONSULTS)])
        .groupBy("nid")
        .agg(
            build_period_bitset("datatarv").alias("picked_up"),
            build_period_bitset("dataproxima").alias("pickup_due"),
            build_period_bitset("dataseguimento").alias("consulted"),
        )
    )
    return patient_activity.join(visit_activity, "nid", "left")


def _matrix_cell_value(measure: str, index: int | Column) -> Column:
    if measure == "exit_code":
        return F.get(measure, index)
    word = F.get(measure, F.lit(index / _PERIODS_PER_WORD).cast("int"))
    return F.getbit(F.zeroifnull(word), F.lit(index % _PERIODS_PER_WORD)).cast("int")
