from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caretrail import cli
from caretrail.catalog import discover_jobs
from caretrail.scratch import materialize
from tests.support.compare import collect_by_nid, collect_sorted_rows


@pytest.fixture
def run(spark, warehouse, output, monkeypatch):
    warehouse.patient("1", "2014-05-05")
    source = warehouse.save()
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda job, *options: cli.main(
        [job, "--source", source, "--output", output, *options]
    )


def test_parses_job_options_to_declared_types(spark, run, output):
    run("active_status_monthly", "--evaluation-dates", "2019-01-21", "2019-03-21")
    result_df = spark.read.parquet(f"{output}/active_status_monthly")
    assert collect_sorted_rows(result_df, "eval_date") == [
        (date(2019, 1, 21),),
        (date(2019, 3, 21),),
    ]


def test_writes_report_as_parquet_and_csv(spark, run, output):
    run("treatment_starts", "--first-year", "2014", "--csv")
    assert collect_by_nid(
        spark.read.parquet(f"{output}/treatment_starts"), "start_year"
    ) == {"1": 2014}
    csv_df = spark.read.csv(f"{output}/csv/treatment_starts", header=True)
    assert collect_by_nid(csv_df, "start_year") == {"1": "2014"}


def test_rejects_invalid_date_format(run):
    with pytest.raises(SystemExit):
        run("active_status", "--evaluation-date", "21/12/2019")


def test_missing_column_fails_job_before_writing(run, warehouse, output):
    (file,) = (warehouse.folder / "t_paciente.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("datainiciotarv"), file)
    with pytest.raises(SystemExit, match="t_paciente lacks datainiciotarv"):
        run("treatment_starts")
    assert not Path(output).exists()


def test_job_removes_only_its_own_scratch_files(spark, run, output):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    run("person_linkage")
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == 3
    assert collect_by_nid(
        spark.read.parquet(f"{output}/person_linkage"), "n_records"
    ) == {"1": 1}


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
