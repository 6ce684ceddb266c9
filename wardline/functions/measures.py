"""Column expressions for rates, monetary totals and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, sha2

from wardline.feeds import MONEY_TOTAL_TYPE


def rate(numerator: str, denominator: str) -> Column:
    """Divide two counts given as SQL expressions, rounding half up to three decimal places.

    Integer arithmetic rounds midpoints such as 201/400 exactly, which a double cannot.
    """
    thousandths = f"(({numerator}) * 2000 + ({denominator})) div (({denominator}) * 2)"
    return expr(f"if(({denominator}) > 0, ({thousandths}) / 1000, NULL)")


def money_sum(amount: str) -> Column:
    """Return the exact sum of a group's non-null amounts, or null if there are none."""
    return expr(f"cast(sum({amount}) AS {MONEY_TOTAL_TYPE})")


def money_or_zero(amount: Column) -> Column:
    """Replace a null monetary total with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def name_digest(*name_cols: Column | str) -> Column:
    """Return the hex SHA-256 of the non-null names joined by '|'.

    The hash is unsalted, so it only pseudonymizes the names.
    """
    return sha2(concat_ws("|", *name_cols), 256)


def non_null_attribute(attribute: str) -> Column:
    """Aggregate a dimension attribute to its non-null value across the visits of one key.

    The attribute is null on visits loaded before the dimension row arrived.
    """
    return F.max(attribute).alias(attribute)
