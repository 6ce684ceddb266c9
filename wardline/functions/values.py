"""Parse raw string columns as dates, amounts and integers.

Spark's casts accept more than the feeds allow (signed or five-digit years, non-ASCII digits,
control characters as padding), so each cast is guarded by a format check. Values that fail the
check are unparseable and become null. Each parser takes a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, isnull

from wardline.feeds import MONEY_TYPE, Feed

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T](?s:.*))?)?)?"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A\s*+{pattern}\s*+\z'"


def read_date(text: str) -> Column:
    """Parse a year-month-day date, ignoring any time part. A missing month or day defaults to 1."""
    # Fast path for nearly all dates: skip the regex given a four-digit year and a trailing digit.
    is_simple_date = (
        f"{text} >= '1' AND substr({text}, 5, 1) = '-'"
        f" AND substr({text}, -1) >= '0' AND substr({text}, -1) <= '9'"
    )
    return expr(
        f"if({is_simple_date} OR {_matches_pattern(text, DATE_PATTERN)}, try_cast({text} AS date), NULL)"
    )


def read_amount(text: str) -> Column:
    """Parse an amount with an optional sign, decimal point and exponent, rounding to cents."""
    # The decimal cast cannot handle extreme exponents such as 1e-999999999 or 0e99.
    is_near_zero = f"abs(try_cast({text} AS double)) < 0.001D"
    return expr(f"""
        CASE
            WHEN {_matches_pattern(text, DECIMAL_PATTERN)} THEN try_cast({text} AS {MONEY_TYPE})
            WHEN {_matches_pattern(text, NUMBER_PATTERN)} THEN try_cast(if({is_near_zero}, '0', {text}) AS {MONEY_TYPE})
        END
        """)


def read_integer(text: str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return expr(
        f"if({_matches_pattern(text, INTEGER_PATTERN)}, try_cast({text} AS int), NULL)"
    )


_PARSERS = {"date": read_date, MONEY_TYPE: read_amount, "int": read_integer}


def is_unparseable(text: str, sql_type: str) -> Column:
    """Return true where the value is non-null but cannot be parsed as `sql_type`."""
    return isnotnull(text) & isnull(_PARSERS[sql_type](text))


def cast_exprs(feed: Feed) -> dict[str, Column]:
    """Return cast expressions for the feed's non-string columns, for use with `withColumns`."""
    return {
        name: _PARSERS[sql_type](name)
        for name, sql_type in feed.types.items()
        if sql_type != "string"
    }


def parse_error_flags(feed: Feed) -> dict[str, Column]:
    """Return a flag for each non-string feed column, true where the raw value is unparseable."""
    return {
        name: is_unparseable(name, sql_type)
        for name, sql_type in feed.types.items()
        if sql_type != "string"
    }
