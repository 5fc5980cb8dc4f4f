"""Read CSV extracts whose schema varies from file to file.

Spark's CSV reader maps fields by position using a single schema, accepts stray quotes and does not
report line numbers, so extracts are read as numbered lines and parsed using each file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.columns import evaluate_once
from caretrail.operators.joins import lookup
from caretrail.scratch import materialize

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers prevent backtracking and stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_EXTRACT_PATH_PATTERN = "/vintage=([^/]*)/(?:file=)?([^/]*)"
_FILE_BLOCK_KEY = ["file_path", "file_block_start"]


def read_extract_lines(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Read files at ``<folder>/vintage=<v>/<file>`` as numbered lines.

    A large file may be split into parts, ordered by name, under ``vintage=<v>/file=<file>/``.
    Returns ``file_name`` (as ``<v>/<file>``), ``line_no``, ``vintage`` and ``line_text``. File
    blocks are read in parallel, and each line number is the line's position within its block plus
    the line count of the preceding blocks.
    """
    raw_lines = spark.read.text(
        str(folder), lineSep=line_separator, recursiveFileLookup=True
    )
    # Materialize first, because the generated row IDs are not stable across scans.
    lines = materialize(
        raw_lines.select(
            F.col("value").alias("line_text"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("file_block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    line_no = F.col("earlier_lines") + F.col("row_id") - F.col("first_id") + 1
    return lookup(lines, _blocks(lines), _FILE_BLOCK_KEY, "inner").select(
        "file_name", line_no.alias("line_no"), "vintage", "line_text"
    )


def split_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data line into the requested string columns using its file's header.

    Headers are matched case-insensitively and in any order. Missing columns and empty fields become
    null, and empty lines are skipped. ``problem`` is null for valid lines, and otherwise
    ``no_header``, ``malformed`` or ``field_count``.
    """
    line_text = F.col("line_text")
    is_header = F.col("line_no") == 1
    non_empty_lines = lines.filter(line_text != "")
    headers = (
        non_empty_lines.filter(is_header)
        .withColumn("names", _parse_fields(F.lower(line_text)))
        .select(
            "file_name",
            F.array_size("names").alias("width"),
            F.transform(
                F.lit(list(columns)),
                lambda name: F.array_position("names", name).cast("int") - 1,
            ).alias("positions"),
        )
    )
    parsed_lines = lookup(
        non_empty_lines.filter(~is_header), headers, ["file_name"]
    ).withColumn("fields", evaluate_once(_parse_fields(line_text)))
    parse_error = (
        F.when(F.isnull("width"), "no_header")
        .when(F.isnull("fields"), "malformed")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    value_columns = (
        F.nullif(F.get("fields", F.get("positions", index)), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    )
    return parsed_lines.select(
        *lines.columns, parse_error.alias("problem"), *value_columns
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """Return one row per file block with its file name, first row ID and line offset."""
    vintage, name = (
        _unescape_path_part(F.regexp_extract("file_path", _EXTRACT_PATH_PATTERN, group))
        for group in (1, 2)
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy(*_FILE_BLOCK_KEY)
    )
    return (
        lines.groupBy(*_FILE_BLOCK_KEY)
        .agg(F.count("*").alias("n_lines"), F.min("row_id").alias("first_id"))
        .withColumns({"vintage": vintage, "file_name": F.concat_ws("/", vintage, name)})
        .withColumn("earlier_lines", cumulative_lines - F.col("n_lines"))
    )


def _unescape_path_part(path_part: Column) -> Column:
    """Decode both URI encoding and Spark's partition path escaping."""
    for _ in range(2):
        plus_escaped = F.replace(path_part, F.lit("+"), F.lit("%2B"))
        path_part = F.coalesce(F.try_url_decode(plus_escaped), path_part)
    return path_part


def _parse_fields(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted fields, or null if it is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote_field)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
