"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from inspect import getfile
from pathlib import Path

import pytest

from caretrail.catalog import discover_jobs
from caretrail.definitions import build_dataset_sql, has_definition
from tests.support.compare import assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if has_definition(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, sample, empty):
    """Run the selected comparisons concurrently, as one job on small data leaves most cores idle."""
    source_dirs = {"awkward": awkward, "sample": sample, "empty": empty}

    def compare(name, snapshot):
        source = source_dirs[snapshot]
        return assert_matches_sql(
            JOBS[name](spark, source), build_dataset_sql(name), source
        )

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


def test_sql_definitions_are_colocated_with_jobs():
    sql_paths = (
        Path(getfile(job)).parent / "sql" / f"{name}.sql" for name, job in JOBS.items()
    )
    assert [path for path in sql_paths if not path.exists()] == []
