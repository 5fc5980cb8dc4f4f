from datetime import date, timedelta
from functools import partial

import pytest

from caretrail.functions import dates
from caretrail.periods import add_months, first_of_next_month, monthly_dates
from tests.support.frames import evaluate


def test_calendar_differences_count_boundaries_crossed(spark):
    new_years_eve = date(2018, 12, 31)
    end_dates = [date(2018, 1, 1), date(2019, 1, 1), date(2019, 12, 31), None]
    years = evaluate(
        spark, partial(dates.calendar_years, new_years_eve), "date", end_dates
    )
    months = evaluate(
        spark, partial(dates.calendar_months, new_years_eve), "date", end_dates
    )
    assert [years[end] for end in end_dates] == [0, 1, 1, None]
    assert [months[end] for end in end_dates] == [-11, 1, 12, None]


@pytest.mark.parametrize("start", [date(2018, 5, 21), date(2019, 12, 31)])
def test_whole_months_is_consistent_with_add_months(spark, start):
    days = [start + timedelta(offset) for offset in range(-70, 430)]
    expected = {
        day: max(n for n in range(-4, 16) if add_months(start, n) <= day)
        for day in days
    }
    assert evaluate(spark, partial(dates.whole_months, start), "date", days) == expected


def test_fiscal_periods_start_on_the_21st(spark):
    days = [date(2019, month, day) for month in (3, 6, 9, 12) for day in (20, 21)]
    quarters = evaluate(spark, dates.fiscal_quarter, "date", days)
    years = evaluate(spark, dates.fiscal_year, "date", days)
    assert [quarters[day] for day in days] == [2, 3, 3, 4, 4, 1, 1, 2]
    assert [years[day] for day in days] == [2019] * 5 + [2020] * 3


def test_to_utc_date_ignores_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2019-09-30 23:59:59Z' AS at")
    assert df.select(dates.to_utc_date("at")).first()[0] == date(2019, 9, 30)


def test_monthly_dates_are_clamped_to_month_end():
    assert monthly_dates(date(2019, 12, 31), 4) == (
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 2, 29),
        date(2020, 3, 31),
    )
    assert first_of_next_month(date(2019, 12, 21)) == date(2020, 1, 1)
