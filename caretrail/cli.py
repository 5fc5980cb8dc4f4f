"""CLI with one subcommand per job, exposing the job's keyword-only arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from caretrail.catalog import Job, discover_jobs
from caretrail.operators.checks import CheckFailed
from caretrail.scratch import temporary_scratch
from caretrail.session import build_session
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot, SourceError
from caretrail.sources.tables import ALL_TABLES

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, exiting with a short message on source or data quality errors."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    try:
        with temporary_scratch():
            run_job(spark, **options)
    except (SourceError, CheckFailed) as exc:
        raise SystemExit(f"caretrail: {exc}") from exc


def run_job(
    spark: SparkSession,
    job: Job,
    source: str,
    output: str,
    csv: bool = False,
    **options: Any,
) -> None:
    """Validate source columns, run a job and write its result unless it writes its own output."""
    snapshot = Snapshot(spark, source)
    sink = Output(spark, output)
    snapshot.require(filter(snapshot.has, ALL_TABLES))
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, source, output, **options)
    else:
        result_df = sink.write(job.__name__, job(spark, source, **options))
    if csv:
        sink.write_csv(f"csv/{job.__name__}", result_df)
    log.info("%s finished; its tables are in %s", job.__name__, output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="caretrail", description="Run a cohort analytics job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("--source", required=True, help="folder to read from")
        subparser.add_argument(
            "--output", required=True, help="folder to write tables to"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="also export the result as CSV"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            value_type, *_ = get_args(hints[name]) or [hints[name]]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=date.fromisoformat if value_type is date else value_type,
                nargs="+" if _is_list(hints[name]) else None,
                default=argparse.SUPPRESS,
                help=f"default: {_format_default(parameter.default)}",
            )


def _is_list(hint: Any) -> bool:
    return get_origin(hint) is Sequence


def _format_default(default: Any) -> str:
    return (
        (" ".join(map(str, default)) or "none")
        if isinstance(default, tuple)
        else str(default)
    )
