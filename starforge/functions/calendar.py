"""Date parsing, truncation, labels and time differences, all independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    extract,
    get,
    lit,
    make_dt_interval,
    month,
    quarter,
    to_date,
    trunc,
    when,
    year,
)

from starforge.functions.money import round_two_places

# Polish calendar labels: months starting with January, and Northern Hemisphere seasons starting with winter.
MONTH_NAMES = (
    "Styczeń",
    "Luty",
    "Marzec",
    "Kwiecień",
    "Maj",
    "Czerwiec",
    "Lipiec",
    "Sierpień",
    "Wrzesień",
    "Październik",
    "Listopad",
    "Grudzień",
)
SEASON_NAMES = ("Zima", "Wiosna", "Lato", "Jesień")

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for invalid dates and other formats."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column, fractions: bool = False) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp, or a bare date as midnight, returning null for anything else.

    With `fractions`, also accept fractional seconds and a T separator.
    """
    time_pattern = (
        rf"[ T]{_TIME_PATTERN}(\.\d{{1,9}})?" if fractions else f" {_TIME_PATTERN}"
    )
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}({time_pattern})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_month(text: Column | str) -> Column:
    """Parse an MM/yyyy string as the first day of that month."""
    return to_date(text, "M/yyyy")


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def month_number(date: Column | str) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return year(date) * 12 + month(date)


def month_name(date: Column | str, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the month name. `names` lists the twelve months starting with January."""
    return get(lit(list(names)), month(date) - 1)


def quarter_label(date: Column | str) -> Column:
    """Return the quarter label, Q1 to Q4."""
    return concat(lit("Q"), quarter(date).cast("string"))


def season(date: Column | str, names: Sequence[str] = SEASON_NAMES) -> Column:
    """Return the meteorological season, where winter is December to February."""
    return get(lit(list(names)), (month(date) % 12 / 3).cast("int"))


def _seconds_between(end: Column, start: Column) -> Column:
    return (end - start).cast("decimal(18,6)").cast("double")


def floor_days(end: Column, start: Column) -> Column:
    """Return the number of 24-hour days from `start` to `end`, floored: -1 hour gives -1, 23 hours gives 0."""
    interval = end - start
    truncated_days = extract(lit("DAY"), interval)
    return truncated_days - (interval < make_dt_interval(truncated_days)).cast("int")


def elapsed_days(end: Column, start: Column) -> Column:
    """Return the fractional number of 24-hour days from `start` to `end`."""
    return _seconds_between(end, start) / 86400


def elapsed_hours(end: Column, start: Column) -> Column:
    """Return the hours from `start` to `end`, rounded to two decimal places."""
    return round_two_places(_seconds_between(end, start) / 3600)
