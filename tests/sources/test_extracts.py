from caretrail.sources.extracts import read_extract_lines, split_lines
from caretrail.sources.tables import EXTRACT_LINES
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def write_file(path, lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())


def test_line_numbers_are_contiguous_across_splits_and_part_files(spark, tmp_path):
    lines = [f"linha {line_no} é" if line_no % 7 else "" for line_no in range(1, 2001)]
    write_file(tmp_path / "vintage=01" / "a b+5%.txt", lines, ending="\r\n")
    write_file(tmp_path / "vintage=new" / "file=big.txt" / "part-0", lines[:900])
    write_file(tmp_path / "vintage=new" / "file=big.txt" / "part-1", lines[900:])
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    assert collect_sorted_rows(
        read_extract_lines(small_split_session, str(tmp_path))
    ) == [
        (f"{vintage}/{name}", line_no, vintage, line)
        for vintage, name in (("01", "a b+5%.txt"), ("new", "big.txt"))
        for line_no, line in enumerate(lines, start=1)
    ]


def test_split_lines_maps_fields_by_header_and_flags_invalid_lines(spark):
    long_field = 'a,"b' * 20_000
    # Synthetic CSV lines, some intentionally malformed.
    csv_lines = ['B,"a"', '"x,""y""", z\\', '"",', 'x"y,z', '"x"y,z', "1,2,3", "", None]
    csv_lines.append('1,"' + long_field.replace('"', '""') + '"')
    rows = [
        ("f", line_no, "old", line) for line_no, line in enumerate(csv_lines, start=1)
    ]
    rows.append(("headless", 12, "old", "1,2"))
    parsed_df = split_lines(
        make_df(spark, EXTRACT_LINES.schema, rows), ["a", "b", "absent"]
    )
    assert collect_sorted_rows(
        parsed_df.filter("problem IS NULL"), "line_no", "a", "b", "absent"
    ) == [
        (2, " z\\", 'x,"y"', None),
        (3, None, None, None),
        (9, long_field, "1", None),
    ]
    assert collect_sorted_rows(
        parsed_df.filter("problem IS NOT NULL"), "line_no", "problem"
    ) == [
        (4, "malformed"),
        (5, "malformed"),
        (6, "field_count"),
        (12, "no_header"),
    ]
