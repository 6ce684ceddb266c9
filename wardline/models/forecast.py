"""Forecast weekly admissions for bed planning.

Each forecast is the hospital's level multiplied by an annual seasonal factor. Most hospitals have
too few weekly admissions to estimate their own seasonality, so one curve is fitted to the pooled
data. The level is the hospital's seasonally adjusted, exponentially weighted mean.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    cos,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    lit,
    sequence,
    sin,
)

from wardline.operators.sizing import materialize
from wardline.sources.datasets import open_dataset

WEEKS_PER_YEAR = 365.25 / 7
RADIANS_PER_WEEK = 2 * math.pi / WEEKS_PER_YEAR
LEVEL_HALF_LIFE_WEEKS = 26


def weekly_admission_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 9, 2), weeks: int = 8
) -> DataFrame:
    """Forecast each hospital's weekly admissions from `start`, alongside the actual counts.

    The model is fitted only on visits admitted before `start`.
    """
    week = floor(datediff("admission_date", lit(start)) / 7).cast("int").alias("week")
    admissions = materialize(
        open_dataset(spark, data_dir)
        .visits()
        .dropna(subset=["hospital_id", "admission_date"])
        .groupBy("hospital_id", week)
        .count()
    )
    history = admissions.filter("week < 0")
    sin_coef, cos_coef = _fit_season(history)

    def seasonal_factor(week_offset: Column) -> Column:
        angle = week_offset * RADIANS_PER_WEEK
        return exp(sin_coef * sin(angle) + cos_coef * cos(angle))

    def decay_weight(week_offset: Column) -> Column:
        return F.pow(2.0, week_offset / LEVEL_HALF_LIFE_WEEKS)

    hospitals = history.groupBy("hospital_id").agg(
        F.sum(col("count") * decay_weight(col("week"))).alias("weighted_admissions"),
        F.min("week").alias("first_week"),
    )
    # Include every week since the hospital's first admission, even weeks with no admissions.
    exposure = aggregate(
        sequence("first_week", lit(-1)),
        lit(0.0),
        lambda acc, week_offset: acc
        + decay_weight(week_offset) * seasonal_factor(week_offset),
    )
    forecast_weeks = hospitals.withColumn(
        "level", col("weighted_admissions") / exposure
    ).withColumn("week", explode(lit(list(range(weeks)))))
    return forecast_weeks.join(
        admissions.filter("week >= 0"), ["hospital_id", "week"], "left"
    ).select(
        "hospital_id",
        date_add(lit(start), col("week") * 7).alias("week_start"),
        coalesce("count", lit(0)).alias("actual_admissions"),
        (col("level") * seasonal_factor(col("week"))).alias("forecast"),
    )


def _fit_season(history: DataFrame) -> tuple[float, float]:
    """Fit annual sine and cosine coefficients to log total admissions; zero without a full year."""
    # Safe to collect: one row per calendar week, regardless of hospital and visit counts.
    totals = sorted(history.groupBy("week").agg(F.sum("count")).collect())
    # Drop the first week, which is usually incomplete.
    totals = np.array(totals[1:], dtype=float)
    if len(totals) < int(WEEKS_PER_YEAR):
        return 0.0, 0.0
    angle = totals[:, 0] * RADIANS_PER_WEEK
    counts = totals[:, 1]
    design_matrix = np.column_stack([np.ones_like(angle), np.sin(angle), np.cos(angle)])
    # Weighted least squares: Var(log n) is about 1 / n, so early outlier dates get little weight.
    weights = np.sqrt(counts)
    _, sin_coef, cos_coef = np.linalg.lstsq(
        design_matrix * weights[:, None], np.log(counts) * weights
    )[0]
    return float(sin_coef), float(cos_coef)
