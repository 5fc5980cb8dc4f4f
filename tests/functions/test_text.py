import re
from contextlib import suppress
from datetime import date
from itertools import product

from caretrail.functions import text
from tests.support.frames import evaluate


def test_read_date_parses_only_valid_warehouse_dates(spark):
    expected = {
        "2019-03-05": date(2019, 3, 5),
        "03/05/2019": date(2019, 3, 5),
        "  2020-02-29 23:59:59 ": date(2020, 2, 29),
        " 12/31/2099 anything": date(2099, 12, 31),
        "1900-01-01": date(1900, 1, 1),
    }
    # Synthetic malformed values, several of which a plain cast would accept.
    invalid = [
        None,
        "",
        " ",
        "N/A",
        "2019-02-30",
        "31/12/2018",
        "2017-6-3",
        "20190305",
        "2019",
    ]
    invalid += [
        "1899-12-31",
        "2100-01-01",
        "2019-03-05T10:00",
        "2019-03-05\n",
        "\t2019-03-05",
    ]
    invalid += ["2019-03-5T", "2019-3-05 ", "2019-03-5 ", "2019-03-٠٥", "2019-03-055"]
    invalid += [
        "3/5/2019",
        "03/05/19",
        "03/5 /2019",
        "03-05-2019",
        "19190-3-05",
        "2019-03   ",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, text.read_date, "string", expected) == expected


def parse_date_reference(value):
    token = value.strip(" ").split(" ")[0]
    patterns = (
        r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)",
        r"(?P<m>\d\d)/(?P<d>\d\d)/(?P<y>\d{4})",
    )
    for pattern in patterns:
        if (match := re.fullmatch(pattern, token, re.ASCII)) and "1900" <= match[
            "y"
        ] <= "2099":
            with suppress(ValueError):
                return date(*(int(match[part]) for part in "ymd"))
    return None


def test_read_date_matches_reference_on_adjacent_character_typos(spark):
    # Synthetic typos check the fast path for common dates against the reference parser.
    typos = ["".join(pair) for pair in product(["", *"019 -/T+:\té"], repeat=2)]
    values = {
        valid_date[:pos] + typo + valid_date[pos + 2 :]
        for valid_date in ("2019-03-05", "2012-11-30 00:00", "12/25/2018")
        for pos in range(12)
        for typo in typos
    }
    expected = {value: parse_date_reference(value) for value in values}
    assert evaluate(spark, text.read_date, "string", values) == expected


def test_read_number_parses_only_plain_decimals(spark):
    expected = {"12": 12.0, " 0.50 ": 0.5, "-200": -200.0, "007": 7.0}
    invalid = [
        None,
        "",
        "-",
        "<200",
        "12,5",
        "1e3",
        "NaN",
        "+1",
        ".5",
        "5.",
        "1 2",
        "7\n",
        "5d",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, text.read_number, "string", expected) == expected


def test_read_code_preserves_accents_and_trims_only_spaces(spark):
    expected = {
        " Peso-Criança ": "PESO-CRIANÇA",
        "a\t": "A\t",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, text.read_code, "string", expected) == expected


def test_read_day_first_date_parses_only_valid_dates(spark):
    expected = {"5/3/2016 00:00:00": date(2016, 3, 5), "29/02/2016": date(2016, 2, 29)}
    expected |= dict.fromkeys(
        [None, "", "31/4/2016", "5/13/2016", "5/3/16", " 5/3/2016"]
    )
    expected |= dict.fromkeys(["1/1/0000", "0/3/2016", "5/3/20160"])
    assert evaluate(spark, text.read_day_first_date, "string", expected) == expected


def test_read_month_name_date_accepts_only_2013_to_2019(spark):
    expected = {"05-Jan-13 00:00:00": date(2013, 1, 5), "31-Dec-19": date(2019, 12, 31)}
    expected |= dict.fromkeys(
        ["31-Dec-12", "1-Jan-20", "30-Feb-19", "5-MAR-19", "5-Xyz-19", None]
    )
    assert evaluate(spark, text.read_month_name_date, "string", expected) == expected
