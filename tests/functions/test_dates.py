import random
from datetime import date, datetime

from pyspark.sql import functions as F

from cleanmart.functions import dates
from tests import brute_force as brute
from tests.helpers import evaluate


def test_two_digit_years_pivot_at_69(spark):
    texts = [
        "3/98/15 0:00:00",
        "3/68/15 1:2:3",
        "03/69/05 23:59:59",
        "2/00/29 00:00:00",
    ]
    assert evaluate(spark, dates.parse_month_year_day, texts) == [
        datetime(1998, 3, 15),
        datetime(2068, 3, 15, 1, 2, 3),
        datetime(1969, 3, 5, 23, 59, 59),
        datetime(2000, 2, 29),
    ]


def test_invalid_or_malformed_timestamps_return_null(spark):
    texts = [
        None,
        "",
        "2/99/29 00:00:00",
        "3/98/15",
        "3/1998/15 0:00:00",
        "3/98/15 24:00:00",
    ]
    texts += [
        "3/98/15 0:00:60",
        " 3/98/15 0:00:00",
        "3/98/15 0:00:00\n",
        "3/8/15 0:00:00",
    ]
    assert evaluate(spark, dates.parse_month_year_day, texts) == [None] * len(texts)


def test_dayfirst_never_falls_back_to_month_first(spark):
    texts = ["3/4/2000", "6/23/2000", "31/12/69 1:00:00", "1/1/0001", "1/1/0000"]
    assert evaluate(spark, dates.parse_dayfirst, texts) == [
        datetime(2000, 4, 3),
        None,
        datetime(1969, 12, 31, 1),
        datetime(1, 1, 1),
        None,
    ]


def test_timestamp_in_session_dst_gap_is_preserved(spark):
    assert evaluate(spark, dates.parse_dayfirst, ["3/10/1999 0:30:00"]) == [
        datetime(1999, 10, 3, 0, 30)
    ]


def test_parsers_match_strptime_on_random_input(spark):
    rng = random.Random(2)
    parts = [
        "0",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "68",
        "69",
        "00",
        "1900",
        "2000",
        "123",
    ]
    times = ["", " 0:0:0", " 23:59:59", " 12:60:00", " 1:2"]
    texts = [
        rng.choice("//-").join(rng.choices(parts, k=3)) + rng.choice(times)
        for _ in range(4000)
    ]

    def parse_all_formats(column):
        fixed = [dates.parse_month_year_day(column), dates.parse_dayfirst(column)]
        return F.array(*fixed, *dates.parse_inferable_formats(column).values())

    format_lists = [
        brute.CATALOG_DATE_FORMATS,
        brute.WEB_DATE_FORMATS,
        *([fmt] for fmt in brute.INFERRED_DATE_FORMATS),
    ]
    expected = [
        [brute.timestamp(text, formats) for formats in format_lists] for text in texts
    ]
    assert evaluate(spark, parse_all_formats, texts) == expected


def test_calendar_attributes_start_week_on_monday(spark):
    def build_attrs(column):
        return F.struct(dates.date_key(column), *dates.calendar_attributes(column))

    sunday, monday = evaluate(
        spark, build_attrs, [date(2024, 9, 1), date(2024, 1, 8)], "date"
    )
    assert [*sunday.values()] == [
        20240901,
        2024,
        9,
        "September",
        "Sep",
        1,
        7,
        "Sunday",
        3,
        True,
    ]
    assert [*monday.values()] == [
        20240108,
        2024,
        1,
        "January",
        "Jan",
        8,
        1,
        "Monday",
        1,
        False,
    ]
