from contextlib import suppress

import pytest

from caretrail.filesystem import Folder
from caretrail.operators.checks import CheckFailed
from caretrail.sinks import versioned
from caretrail.sinks.output import Output
from caretrail.sinks.runs import resumable_run
from tests.support.compare import collect_sorted_rows
from tests.support.frames import Interrupted, make_df, interrupt


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, x int", rows)


@pytest.fixture
def table(spark, output):
    return versioned.VersionedTable(spark, output, ["key"])


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(pairs(("a", 6), (None, 7)), clearing=pairs(("a", 0), ("b", 0)))
    table.upsert(pairs((None, 8), ("d", 9)))
    assert collect_sorted_rows(table.read()) == [
        (None, 8),
        ("a", 6),
        ("c", 4),
        ("d", 9),
    ]
    assert collect_sorted_rows(
        table.read(keys=pairs(("b", 0), (None, 0)).select("key"))
    ) == [(None, 8)]
    assert table.superseded_folders() == []

    table.upsert(pairs(("b", 10)), clearing=pairs(("c", 0)))
    assert collect_sorted_rows(table.read()) == [
        (None, 8),
        ("a", 6),
        ("b", 10),
        ("d", 9),
    ]
    assert len(table.superseded_folders()) == 4


def test_only_shards_of_changed_keys_are_read_and_compacted(
    spark, output, pairs, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 1)
    table = versioned.VersionedTable(spark, output, ["key"], sharded_by="xxhash64(key)")
    unchanged_key_df = pairs(("quiet", 0))
    table.replace(pairs(("quiet", 1), ("busy", 2), ("gone", 3)))
    (unchanged_file,) = table.read(unchanged_key_df).inputFiles()
    for x in (4, 5):
        table.upsert(pairs(("busy", x), (None, x)), clearing=pairs(("gone", 0)))
    current_df = versioned.VersionedTable.open(spark, output).read()
    assert collect_sorted_rows(current_df) == [(None, 5), ("busy", 5), ("quiet", 1)]
    assert len(current_df.inputFiles()) == 3
    assert table.read(unchanged_key_df).inputFiles() == [unchanged_file]
    assert table.read(pairs(("gone", 0))).isEmpty()


def test_open_does_not_require_key_columns(spark, output, table, pairs):
    table.upsert(pairs(("a", 1), ("b", 2)))
    table.upsert(pairs(("a", 3)))
    assert collect_sorted_rows(versioned.VersionedTable.open(spark, output).read()) == [
        ("a", 3),
        ("b", 2),
    ]


def test_write_interrupted_before_commit_leaves_table_unchanged(
    table, pairs, monkeypatch
):
    table.replace(pairs(("a", 1)), notes={"step": 1})
    monkeypatch.setattr(Folder, "create_json", interrupt)
    for write in (table.replace, table.upsert):
        with pytest.raises(Interrupted):
            write(pairs(("a", 2)), notes={"step": 2})
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [("a", 1)],
        {"step": 1},
    )


def test_concurrent_write_fails_on_commit_conflict(table, pairs):
    with pytest.raises(FileExistsError):
        table.replace(
            pairs(("slow", 1)), check=lambda _: table.replace(pairs(("fast", 2)))
        )
    assert collect_sorted_rows(table.read()) == [("fast", 2)]


def test_run_does_not_publish_table_with_duplicate_keys(spark, output, pairs):
    target = Output(spark, output)
    with pytest.raises(CheckFailed), resumable_run(target, "job", {}) as run:
        run.table("t", ["key"], lambda: pairs((None, 1), (None, 2)))
    assert not target.versioned("t", ["key"]).exists()


def test_only_interrupted_run_with_same_parameters_is_resumed(spark, output):
    def run_and_check_step_skipped(parameters, should_interrupt):
        with suppress(Interrupted), resumable_run(
            Output(spark, output), "job", parameters
        ) as run:
            already_finished = run.is_finished("step")
            if not already_finished:
                run.finish("step")
            if should_interrupt:
                interrupt()
        return already_finished

    assert not run_and_check_step_skipped({"year": 1}, should_interrupt=True)
    assert not run_and_check_step_skipped({"year": 2}, should_interrupt=True)
    assert run_and_check_step_skipped({"year": 2}, should_interrupt=False)
    assert not run_and_check_step_skipped({"year": 2}, should_interrupt=False)
