"""Exact ranks, quantiles and top-N rows.

Ranks and quantiles are computed from a histogram of the distinct values, so ties are aggregated
before the shuffle and no task processes all the rows of a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wardline.operators.lookups import lookup_join, with_group_totals
from wardline.operators.scans import scan, sum_before
from wardline.operators.sizing import ensure_materialized


def with_global_rank(df: DataFrame, measure_col: str) -> DataFrame:
    """Rank all rows by a non-null numeric column, in descending order.

    Adds `rank`, which is 1 plus the number of rows with a higher measure, and `cumulative`, the
    measure's sum over the rows with an equal or higher value. Tied rows share both.
    """
    df = ensure_materialized(df)
    histogram = df.groupBy(measure_col).agg(
        count("*").alias("_rows"), F.sum(measure_col).alias("_sum")
    )
    running_totals = scan(
        histogram.withColumn("_descending", -col(measure_col)),
        by=[],
        order=["_descending"],
        scans={"_rows_above": sum_before("_rows"), "_sum_above": sum_before("_sum")},
    )
    ranks = running_totals.selectExpr(
        measure_col, "_rows_above + 1 AS rank", "_sum_above + _sum AS cumulative"
    )
    return lookup_join(df, ranks, [measure_col])


def exact_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *extra_aggregates: Column,
) -> DataFrame:
    """Return one row per group with, for each quantile q, the value at position ceil(q * n).

    `histogram` is `groupBy(*by, value_col).count()`. `extra_aggregates` are also computed over it.
    """
    running_counts = scan(histogram, by, [value_col], {"_below": sum_before("count")})
    with_group_size = with_group_totals(running_counts, by, {"_size": F.sum("count")})
    cumulative_count = col("_below") + col("count")

    def value_at(quantile: Fraction) -> Column:
        reaches_quantile = (
            cumulative_count * quantile.denominator >= col("_size") * quantile.numerator
        )
        return F.min(when(reaches_quantile, col(value_col)))

    quantile_cols = [
        value_at(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return with_group_size.groupBy(*by).agg(*quantile_cols, *extra_aggregates)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark limits every input task to `n` rows per group before the shuffle, for `n` up
    to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
