"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    month,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return date_sub(date, weekday(date))


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years on `as_of`, or null if that is before `birth_date`.

    A 29 February birthday is treated as 1 March in non-leap years.
    """

    def to_yyyymmdd(date: Column) -> Column:
        return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)

    return when(
        birth_date <= as_of,
        floor((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10_000).cast("int"),
    )


def age_band(birth_date: Column, as_of: Column, width: int = 10) -> Column:
    """Return the age on `as_of`, rounded down to a multiple of `width`."""
    return (floor(age_in_years(birth_date, as_of) / width) * width).cast("int")
