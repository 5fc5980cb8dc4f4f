"""Track completed steps with marker files so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from caretrail.filesystem import Folder
from caretrail.operators.checks import require_unique
from caretrail.sinks.output import Output

log = logging.getLogger(__name__)

_PARAMETERS_FILE = "parameters.json"
_COMPLETION_FILE = "complete.json"


class Run:
    """Step completion state for a single run."""

    def __init__(self, output: Output, markers: Folder) -> None:
        self._output = output
        self._markers = markers

    def is_finished(self, step: str) -> bool:
        """Return whether this run has completed the step, including before a restart."""
        return self._markers.exists(_marker_file_name(step))

    def finish(self, step: str) -> None:
        """Mark a step as complete once its output is durably written."""
        self._markers.create_json(_marker_file_name(step), {})

    def table(
        self, name: str, key: Sequence[str], build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Build, validate and publish a versioned table, unless this run has already done so.

        An empty ``key`` skips the uniqueness check, allowing duplicates.
        """
        table = self._output.versioned(name, key)
        if self.is_finished(name):
            log.info("%s was finished before the restart", name)
            return table.read()
        check = partial(require_unique, key=key, name=name) if key else None
        written_rows = table.replace(build(), check=check)
        self.finish(name)
        return written_rows


@contextmanager
def resumable_run(
    output: Output, job: str, parameters: Mapping[str, Any]
) -> Iterator[Run]:
    """Resume the job's latest run if it is incomplete and has the same parameters.

    Otherwise start a new run that executes every step again.
    """
    requested_params = _json_round_trip(parameters)
    history_path = output.path(f"_runs/{job}")
    last_run_id = max(map(int, Folder(output.spark, history_path).names()), default=0)
    markers = Folder(output.spark, f"{history_path}/{last_run_id}")
    is_incomplete = markers.exists(_PARAMETERS_FILE) and not markers.exists(
        _COMPLETION_FILE
    )
    if not (is_incomplete and markers.read_json(_PARAMETERS_FILE) == requested_params):
        markers = Folder(output.spark, f"{history_path}/{last_run_id + 1}")
        markers.create_json(_PARAMETERS_FILE, requested_params)
    yield Run(output, markers)
    markers.create_json(_COMPLETION_FILE, {})


def get_completed_steps(
    output: Output, job: str, inputs: Any, steps: Collection[str]
) -> set[str]:
    """Return the ``steps`` completed by any run since the job's ``inputs`` last changed."""
    history_path = output.path(f"_runs/{job}")
    completed_steps = set()
    for run_id in sorted(
        map(int, Folder(output.spark, history_path).names()), reverse=True
    ):
        markers = Folder(output.spark, f"{history_path}/{run_id}")
        file_names = markers.names()
        if _PARAMETERS_FILE in file_names and markers.read_json(_PARAMETERS_FILE)[
            "inputs"
        ] != _json_round_trip(inputs):
            break
        completed_steps.update(
            step for step in steps if _marker_file_name(step) in file_names
        )
    return completed_steps


def _json_round_trip(value: Any) -> Any:
    return json.loads(json.dumps(value, default=str))


def _marker_file_name(step: str) -> str:
    return f"{step.replace('/', '.')}.done"
