import csv
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from caretrail.scratch import materialize, new_scratch_path
from caretrail.sinks.output import Output
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def test_full_overwrite_and_dynamic_partition_overwrite(spark, output):
    target = Output(spark, output)
    schema = "part int, x int"
    target.write("t", make_df(spark, schema, [(0, 0)]), "part")
    overwritten_df = target.write("t", make_df(spark, schema, [(1, 1), (2, 2)]), "part")
    assert collect_sorted_rows(overwritten_df) == [(1, 1), (2, 2)]
    updated_df = target.write_partitions("t", make_df(spark, schema, [(2, 9)]), "part")
    assert collect_sorted_rows(updated_df) == [(1, 1), (2, 9)]


def test_extracts_preserve_edge_case_partition_values(spark, output):
    places = [(None,), ("",), ("007",), ("Sul/Leste",)]
    target = Output(spark, output)
    stored_df = target.write_extracts(
        "t", make_df(spark, "place string", places), "place"
    )
    assert collect_sorted_rows(stored_df) == places
    assert collect_sorted_rows(spark.read.parquet(f"{output}/t/extract=007-*")) == [
        ("007",)
    ]
    assert len(list(Path(output, "t").glob("extract=*"))) == len(places)


def test_long_partition_values_get_distinct_directories(spark, output):
    places = [("é/" * 200 + suffix,) for suffix in "ab"]
    target = Output(spark, output)
    stored_df = target.write_extracts(
        "t", make_df(spark, "place string", places), "place"
    )
    assert collect_sorted_rows(stored_df) == places
    assert len(list(Path(output, "t").glob("extract=é*"))) == 2


def test_numeric_extract_names_are_read_as_strings(spark, output):
    target = Output(spark, output)
    target.write_extracts("t", make_df(spark, "place string", [("007",)]), "place")
    assert target.read_extracts("t").first().extract.startswith("007-")


def test_reports_round_trip_through_python_csv_reader(spark, output):
    names = [' CS "Um", Norte ', "Ermúzia\nSul", "sites\\a\\"]
    df = make_df(
        spark,
        "name string, day date",
        [(name, date(2019, 3, 5)) for name in names[::-1]],
    )
    Output(spark, output).write_report("report", df, ["name"], "MM/dd/yyyy")
    parsed_rows = []
    for part_path in sorted(Path(output, "report_csv").glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += csv.DictReader(csv_file)
    assert parsed_rows == [{"name": name, "day": "03/05/2019"} for name in names]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session)
