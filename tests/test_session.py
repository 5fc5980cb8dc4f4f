from pathlib import Path

import pytest

from caretrail.concurrency import map_concurrently
from caretrail.scratch import materialize, temporary_scratch
from caretrail.session import DEFAULT_SETTINGS
from tests.support.frames import Interrupted, interrupt


def test_caller_settings_override_defaults(spark):
    settings = {name: spark.conf.get(name) for name in DEFAULT_SETTINGS}
    assert settings == {
        **DEFAULT_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }


def test_failed_action_does_not_cancel_other_actions(spark):
    finished = []
    with pytest.raises(Interrupted):
        map_concurrently(
            spark, lambda n: finished.append(n) if n else interrupt(), range(20)
        )
    assert sorted(finished) == list(range(1, 20))


def test_scratch_files_are_removed_on_job_failure(spark):
    with pytest.raises(Interrupted), temporary_scratch():
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
        interrupt()
    assert not scratch_file.parent.exists()
    assert scratch_file.parent.parent.exists()
