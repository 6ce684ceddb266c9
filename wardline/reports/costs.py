"""Cost reports: spend on high-readmission diagnoses, outliers and percentiles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, kll_sketch_agg_bigint, when

from wardline.core.kpi import KPI_GRAIN, aggregate_visits
from wardline.core.timelines import READMISSION_FLAG_COLUMN
from wardline.feeds import MONEY_TYPE
from wardline.functions.measures import money_or_zero, non_null_attribute
from wardline.operators.lookups import lookup_join, with_group_totals
from wardline.operators.ranks import exact_quantiles, with_global_rank
from wardline.operators.sizing import ensure_small_or_materialized
from wardline.sources.datasets import open_dataset

# A KLL sketch of this size has a normalized rank error of about 0.02%.
COST_SKETCH_SIZE = 16_384
COST_PERCENTILES = (50, 90, 99)


def high_readmission_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals by their spend on diagnoses with an above-average readmission rate."""
    flagged_visits = (
        open_dataset(spark, data_dir)
        .timelines("hospital_name", "diagnosis_desc")
        .flagged()
    )
    aggregates = aggregate_visits(flagged_visits, *KPI_GRAIN, READMISSION_FLAG_COLUMN)
    for scope, group_keys in (("diagnosis", ["diagnosis_desc"]), ("all", [])):
        totals = {f"{scope}_{name}": F.sum(name) for name in ("visits", "readmissions")}
        aggregates = with_group_totals(aggregates, group_keys, totals)

    # Cross-multiply to compare the two rates exactly, casting to decimal to avoid overflow.
    above_average_sql = (
        "cast(diagnosis_readmissions AS decimal(19)) * all_visits"
        " > cast(all_readmissions AS decimal(19)) * diagnosis_visits"
    )
    spend = (
        aggregates.filter(f"diagnosis_desc IS NOT NULL AND {above_average_sql}")
        .groupBy("hospital_id")
        .agg(
            non_null_attribute("hospital_name"),
            F.sum("visits").alias("total_visits"),
            F.sum("readmissions").alias("total_readmissions"),
            money_or_zero(F.sum("cost")).alias("total_cost"),
            money_or_zero(
                expr(f"sum(if({READMISSION_FLAG_COLUMN} = 1, cost, NULL))")
            ).alias("readmission_cost"),
        )
    )
    return with_global_rank(spend, "total_cost").selectExpr(
        *spend.columns, "int(rank) AS spend_rank"
    )


def cost_outlier_visits(
    spark: SparkSession, data_dir: str, spreads: int = 3
) -> DataFrame:
    """Return visits whose cost is an outlier for their diagnosis code.

    An outlier is more than `spreads` times the interquartile range (IQR) below the lower quartile
    or above the upper quartile. The quartiles are exact.
    """
    priced_visits = ensure_small_or_materialized(
        open_dataset(spark, data_dir)
        .visits()
        .select("visit_id", "hospital_id", "diagnosis_code", "cost")
        .dropna(subset=["diagnosis_code", "cost"])
    )
    quartiles = exact_quantiles(
        priced_visits.groupBy("diagnosis_code", "cost").count(),
        ["diagnosis_code"],
        "cost",
        {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)},
    )
    cost = col("cost")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    margin = (q3 - q1) * spreads
    outlier_side = when(cost > q3 + margin, "high").when(cost < q1 - margin, "low")
    visits_with_quartiles = lookup_join(
        priced_visits, quartiles, ["diagnosis_code"], "inner"
    )
    return visits_with_quartiles.withColumn("side", outlier_side).filter(
        "side IS NOT NULL"
    )


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's p50, p90 and p99 cost to show the spread that the mean hides.

    The KLL sketch stores integer cents, so every estimate is an actual billed amount.
    """
    sketches = (
        open_dataset(spark, data_dir)
        .visits()
        .filter("cost IS NOT NULL")
        .groupBy("hospital_id")
        .agg(
            kll_sketch_agg_bigint(expr("bigint(cost * 100)"), COST_SKETCH_SIZE).alias(
                "cents"
            )
        )
    )
    percentile_exprs = [
        f"cast(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS {MONEY_TYPE})"
        f" AS p{percentile}_cost"
        for percentile in COST_PERCENTILES
    ]
    return sketches.selectExpr(
        "hospital_id",
        "kll_sketch_get_n_bigint(cents) AS priced_visits",
        *percentile_exprs,
    )
