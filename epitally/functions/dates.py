"""Lenient date parsing and calendar arithmetic.

Each parser reads the leading date of a raw field and ignores the rest, so a time or UTC offset never
shifts the date. Months and days have one or two digits and years have four. Anything else returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    day,
    dayofweek,
    floor,
    month,
    regexp_replace,
    trunc,
    try_to_date,
    year,
)

_YEAR = r"(?!0000)(\d{4})"
_MONTH_OR_DAY = r"(\d{1,2})"


def month_first_date(text: Column | str, separators: str) -> Column:
    """Parse month, day and year, separated by one of `separators`."""
    return _parse_leading_date(
        text, (_MONTH_OR_DAY, _MONTH_OR_DAY, _YEAR), separators, "$3-$1-$2"
    )


def year_first_date(text: Column | str, separators: str) -> Column:
    """Parse year, month and day, separated by one of `separators`."""
    return _parse_leading_date(
        text, (_YEAR, _MONTH_OR_DAY, _MONTH_OR_DAY), separators, "$1-$2-$3"
    )


def _parse_leading_date(
    text: Column | str, parts: tuple[str, ...], separators: str, iso_replacement: str
) -> Column:
    # Rewrite to ISO order and use a plain cast. Parsing with a format string would throw and catch
    # an exception for every invalid value.
    pattern = f"[{separators}]".join(parts)
    return try_to_date(
        regexp_replace(text, f"(?s)^(?:[ \t]*{pattern})?.*", iso_replacement)
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Sunday on or before `date_col`."""
    return date_sub(date_col, dayofweek(date_col) - 1)


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def date_to_yyyymmdd(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + day(date_col)


def age_in_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return age in whole years, negative before birth. A 29 February birthday falls on 1 March in non-leap years."""
    return floor((date_to_yyyymmdd(as_of_date) - date_to_yyyymmdd(birth_date)) / 10_000)
