"""Strict date parsing and calendar attributes, independent of the session's time zone.

A string must fully match its format and be a valid date; anything else parses to null. Two-digit
years follow the POSIX rule (69 to 99 are 19xx, 00 to 68 are 20xx), which Spark's ``yy`` does not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanmart.functions.values import ColumnOrName, as_column

_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_LONG_YEAR = r"(?!0000)\d{4}"
_SHORT_YEAR = r"\d\d"
_TIME = r" (?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d"
_TWO_DIGIT_YEAR_PIVOT = "69"


@dataclass(frozen=True)
class DateFormat:
    """A date format: field order, separator, and regex patterns for the year and time."""

    order: tuple[str, str, str]
    separator: str = "/"
    year: str = _LONG_YEAR
    time: str = ""

    @property
    def pattern(self) -> str:
        """The anchored regular expression for this format."""
        parts = {"day": _DAY, "month": _MONTH, "year": f"(?:{self.year})"}
        return f"^{self.separator.join(parts[name] for name in self.order)}(?:{self.time})\\z"


# 3/98/15 0:00:00
MONTH_YEAR_DAY = DateFormat(("month", "year", "day"), year=_SHORT_YEAR, time=_TIME)
# 25/2/2000 or 25/2/00, with or without a time
DAY_FIRST = DateFormat(
    ("day", "month", "year"), year=f"{_LONG_YEAR}|{_SHORT_YEAR}", time=f"{_TIME}|"
)

# The formats that can be inferred from a value, in priority order.
INFERABLE_FORMATS = {
    "mdy_time": DateFormat(("month", "day", "year"), time=_TIME),
    "dmy_time": DateFormat(("day", "month", "year"), time=_TIME),
    "ymd_time": DateFormat(("year", "month", "day"), "-", time=_TIME),
    "mdy": DateFormat(("month", "day", "year")),
    "dmy": DateFormat(("day", "month", "year")),
    "ymd": DateFormat(("year", "month", "day"), "-"),
}


def parse_timestamp(column: ColumnOrName, fmt: DateFormat) -> Column:
    """Parse a string in format ``fmt`` as ``timestamp_ntz``. The time defaults to midnight."""
    text = as_column(column)
    date_str = F.substring_index(text, " ", 1)
    parts = [
        F.substring_index(
            F.substring_index(date_str, fmt.separator, count), fmt.separator, -1
        )
        for count in (1, 2, 3)
    ]
    year, month, day = (
        parts[fmt.order.index(name)] for name in ("year", "month", "day")
    )
    if fmt.year != _LONG_YEAR:
        century = F.when(year >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
        year = F.lpad(year, 4, century)
    iso_str = F.concat(
        F.concat_ws("-", year, month, day), F.substr(text, F.length(date_str) + 1)
    )
    return F.when(text.rlike(fmt.pattern), iso_str.try_cast("timestamp_ntz"))


def parse_month_year_day(column: ColumnOrName) -> Column:
    """Parse month/year/day with a two-digit year and a required time."""
    return parse_timestamp(column, MONTH_YEAR_DAY)


def parse_dayfirst(column: ColumnOrName) -> Column:
    """Parse day/month/year with a two- or four-digit year and an optional time."""
    return parse_timestamp(column, DAY_FIRST)


def parse_inferable_formats(column: ColumnOrName) -> dict[str, Column]:
    """Return the column parsed with each of ``INFERABLE_FORMATS``, keyed by format name."""
    return {
        name: parse_timestamp(column, fmt) for name, fmt in INFERABLE_FORMATS.items()
    }


def date_key(column: ColumnOrName) -> Column:
    """Convert a date or timestamp to a ``yyyymmdd`` integer key."""
    date = as_column(column).cast("date")
    return (
        F.year(date).cast("bigint") * 10000 + F.month(date) * 100 + F.dayofmonth(date)
    )


def calendar_attributes(column: ColumnOrName) -> list[Column]:
    """Return a date's calendar attribute columns. Names are in English, and Monday is day 1."""
    date = as_column(column).cast("date")
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.date_format(date, "MMMM").alias("month_name"),
        F.date_format(date, "MMM").alias("month_short"),
        F.dayofmonth(date).alias("day"),
        (F.weekday(date) + 1).alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
        F.quarter(date).alias("quarter"),
        (F.weekday(date) >= 5).alias("is_weekend"),
    ]
