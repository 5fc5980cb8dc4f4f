"""Parse site extract lines into the latest row per card number, with enrolment flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from caretrail.concurrency import run_concurrently
from caretrail.functions.columns import recode
from caretrail.functions.dates import days_between
from caretrail.functions.text import read_day_first_date, read_month_name_date
from caretrail.operators.joins import lookup
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.extracts import read_extract_lines, split_lines
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import EXTRACT_LINES

TEXT_COLUMNS = ["provincia", "distrito", "hdd", "designacao", "nid", "caminho"]
DATE_COLUMNS = {
    "datainiciotarv": read_day_first_date,
    "maxofdatatarv": read_month_name_date,
    "maxofdataproxima": read_month_name_date,
    "maxofdataseguimento": read_month_name_date,
    "maxofdataproximaconsulta": read_month_name_date,
}

# Corrections for misspelled provinces, and a fallback for districts whose sites omit the province.
PROVINCE_SPELLINGS = {"Valmeria": "Valméria", "torvela": "Torvela"}
DISTRICT_TO_PROVINCE = {"Bralanda": "Valméria"}

DAYS_PER_MONTH = 365 / 12

_ROWS_TABLE = "enrolment_rows"
_ROWS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ["vintage", *TEXT_COLUMNS]]
    + [StructField(name, DateType()) for name in DATE_COLUMNS]
)


def import_enrolment_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    line_separator: str | None = None,
) -> DataFrame:
    """Combine the extracts at ``<source>/vintage=<v>/<file>`` into a table partitioned by vintage.

    Malformed lines are written to ``enrolment_quarantine`` with their file and line number. To
    report on these files, pass the output folder to the other enrolment jobs as ``imported``.
    """
    return import_lines(
        read_extract_lines(spark, source, line_separator), Output(spark, output)
    )


def enrolment_patients(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    imported: str | None = None,
) -> DataFrame:
    """Write each card's latest extract row, flagged for three-month and six-month schedules.

    Sites do not record the schedule, so it is inferred: ``enrol3mo`` if the pickup interval is
    three months, ``enrol6mo`` if the consultation interval is six, both to the nearest month.
    """
    patients = load_current_enrolments(Snapshot(spark, source), imported)
    return Output(spark, output).write("enrolment_patients", patients)


def enrolment_rejected_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return malformed archived extract lines with the rejection reason, for sites to correct."""
    return _get_rejected_lines(
        _split_extract_lines(Snapshot(spark, source).raw(EXTRACT_LINES))
    )


def import_lines(lines: DataFrame, sink: Output) -> DataFrame:
    """Parse numbered extract lines, quarantine malformed ones, and write and return valid rows."""
    split_df = _split_extract_lines(lines)
    rows, _ = run_concurrently(
        sink.spark,
        lambda: sink.write(_ROWS_TABLE, _parse_valid_lines(split_df), "vintage"),
        lambda: sink.write("enrolment_quarantine", _get_rejected_lines(split_df)),
    )
    return rows


def parse_extract_rows(lines: DataFrame) -> DataFrame:
    """Parse numbered extract lines into typed, cleaned and deduplicated rows."""
    return _parse_valid_lines(_split_extract_lines(lines))


def load_current_enrolments(
    snapshot: Snapshot, imported: str | None = None
) -> DataFrame:
    """Load current flagged rows from the ``imported`` folder if given, else the snapshot archive."""
    if imported is not None:
        return get_current_flagged_rows(
            Output(snapshot.spark, imported).read(_ROWS_TABLE, _ROWS_SCHEMA)
        )
    # The rows are read twice, and materializing them is cheaper than parsing them again.
    return get_current_flagged_rows(
        materialize(parse_extract_rows(snapshot.raw(EXTRACT_LINES)))
    )


def get_current_flagged_rows(rows: DataFrame) -> DataFrame:
    """Keep and flag rows with both the latest pickup and consultation of their card and vintage."""
    card_key = ["nid", "vintage"]
    visit_columns = ["maxofdatatarv", "maxofdataseguimento"]
    latest = rows.groupBy(*card_key).agg(
        *(F.max(name).alias(name) for name in visit_columns)
    )
    current = lookup(
        rows, latest, [*card_key, *visit_columns], "left_semi", nulls_match=True
    )
    return current.withColumns(
        {
            "enrol3mo": _flag_months_apart("maxofdatatarv", "maxofdataproxima", 3),
            "enrol6mo": _flag_months_apart(
                "maxofdataseguimento", "maxofdataproximaconsulta", 6
            ),
        }
    )


def _flag_months_apart(start_column: str, end_column: str, months: int) -> Column:
    rounded_months = F.round(days_between(start_column, end_column) / DAYS_PER_MONTH)
    return F.when(rounded_months == months, 1).otherwise(0)


def _split_extract_lines(lines: DataFrame) -> DataFrame:
    return split_lines(lines, [*TEXT_COLUMNS, *DATE_COLUMNS])


def _get_rejected_lines(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.isnotnull("problem")).select(
        *EXTRACT_LINES.columns, "problem"
    )


def _parse_valid_lines(split_df: DataFrame) -> DataFrame:
    province = F.coalesce(
        recode("provincia", PROVINCE_SPELLINGS),
        "provincia",
        recode("distrito", DISTRICT_TO_PROVINCE),
    )
    dates = {name: parse_date(name) for name, parse_date in DATE_COLUMNS.items()}
    return (
        split_df.filter(F.isnull("problem") & F.isnotnull("nid"))
        .withColumns({"provincia": province, **dates})
        .select(*_ROWS_SCHEMA.names)
        .distinct()
    )
