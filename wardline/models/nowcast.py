"""Nowcast recent weekly admissions to account for late-arriving visits.

Visits are reported after discharge, sometimes months later, so recent weeks are always
undercounted. The chain-ladder method from insurance reserving uses older weeks to estimate
completeness at each reporting lag. The unreported share is then imputed from each hospital's
baseline volume, as in Bornhuetter and Ferguson, "The Actuary and IBNR" (1972). For a small
hospital this is more stable than scaling up the few visits it has reported.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from wardline.feeds import CUTOFF_DAY, VISIT
from wardline.functions.dates import utc_day
from wardline.functions.values import read_date
from wardline.operators.arrivals import arrival_sort_key
from wardline.operators.sizing import materialize
from wardline.sources.datasets import open_dataset

# Lookback window for estimating reporting lags. Weeks this old are treated as complete.
HISTORY_WEEKS = 52


def admission_nowcast(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DAY, weeks: int = 12
) -> DataFrame:
    """Estimate each hospital's final admissions in the weeks before `as_of`, late visits included.

    The estimate uses only rows that landed before `as_of`; `visits_known_now` gives the current
    count for comparison. Visits without an id are excluded because they cannot be deduplicated.
    """
    dataset = open_dataset(spark, data_dir)

    def age_in_weeks(day: Column) -> Column:
        return floor((datediff(lit(as_of), day) - 1) / 7).cast("int")

    known_visits = (
        dataset.raw(VISIT)
        .filter(isnotnull(VISIT.key) & (utc_day("landed_at") < as_of))
        .groupBy(VISIT.key)
        .agg(
            max_by(struct("hospital_id", "admission_date"), arrival_sort_key()).alias(
                "latest"
            ),
            age_in_weeks(utc_day(F.min("landed_at"))).alias("landing_age"),
        )
        .withColumn("age", age_in_weeks(read_date("latest.admission_date")))
        .filter(f"age BETWEEN 0 AND {max(weeks, HISTORY_WEEKS) - 1}")
    )
    lag = expr("greatest(age - landing_age, 0) AS lag")
    counts = materialize(known_visits.groupBy("latest.hospital_id", "age", lag).count())
    completeness_by_age = lit(_estimate_completeness(counts))

    recent_counts = (
        counts.filter(f"hospital_id IS NOT NULL AND age < {weeks}")
        .groupBy("hospital_id")
        .agg(
            array(*[expr(f"sum(if(age = {n}, count, 0))") for n in range(weeks)]).alias(
                "all"
            )
        )
        .select("hospital_id", posexplode("all").alias("age", "known_visits"))
        .withColumn("completeness", coalesce(get(completeness_by_age, "age"), lit(1.0)))
    )
    window = Window.partitionBy("hospital_id")
    baseline = try_divide(
        F.sum("known_visits").over(window), F.sum("completeness").over(window)
    )
    unreported = (1 - col("completeness")) * zeroifnull(baseline)
    current_visits = dataset.visits().filter(isnotnull(VISIT.key))
    current_counts = current_visits.groupBy(
        "hospital_id", age_in_weeks(col("admission_date")).alias("age")
    ).count()
    return recent_counts.join(current_counts, ["hospital_id", "age"], "left").select(
        "hospital_id",
        date_sub(lit(as_of), 7 * (col("age") + 1)).alias("week_start"),
        "known_visits",
        "completeness",
        (col("known_visits") + unreported).alias("estimated_visits"),
        zeroifnull("count").alias("visits_known_now"),
    )


def _estimate_completeness(counts: DataFrame) -> list[float]:
    """Estimate the fraction of a week's visits reported by each age, from counts by age and lag."""
    # Safe to collect: at most HISTORY_WEEKS**2 rows, regardless of hospital and visit counts.
    totals = (
        counts.filter(f"age < {HISTORY_WEEKS}")
        .groupBy("age", "lag")
        .sum("count")
        .collect()
    )
    cumulative_counts = np.zeros((HISTORY_WEEKS, HISTORY_WEEKS))
    for age, lag, visit_count in totals:
        cumulative_counts[age, lag:] += visit_count

    completeness = [1.0]
    for lag in reversed(range(HISTORY_WEEKS - 1)):
        # The development factor uses only weeks old enough to have been observed at both lags.
        at_lag, at_next_lag = cumulative_counts[lag + 1 :, lag : lag + 2].sum(axis=0)
        completeness.insert(
            0, completeness[0] * float(at_lag / at_next_lag if at_next_lag else 1)
        )
    return completeness
