"""Bootstrap standard errors for readmission rates."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    stddev_samp,
    xxhash64,
)

from wardline.core.kpi import aggregate_visits
from wardline.operators.sizing import shuffle_partitions
from wardline.sources.datasets import open_dataset

_POISSON_ONE_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def readmission_rate_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate the standard error of each hospital's readmission rate with a Poisson bootstrap.

    Resampling is by patient because a patient's visits are not independent. Each patient gets a
    Poisson(1) weight per resample, so resamples are never materialised and tasks can partially
    aggregate before the shuffle. Draws are hash-based, so results are deterministic.
    """
    flagged_visits = open_dataset(spark, data_dir).timelines().flagged()
    group_keys = ["patient_id", "hospital_id"]
    patients = aggregate_visits(
        flagged_visits.filter("hospital_id IS NOT NULL"), *group_keys
    )
    weight = sum(
        (col("draw") > int(bound * 2**53)).cast("int") for bound in _POISSON_ONE_CDF
    )
    draws = (
        patients.repartition(shuffle_partitions(patients), *group_keys)
        .withColumn("patient", xxhash64(lit(seed), *group_keys))
        .withColumn("resample", explode(lit(list(range(resamples)))))
        .withColumn("draw", shiftrightunsigned(xxhash64("patient", "resample"), 11))
        .withColumn("weight", weight)
    )
    rates = draws.groupBy("hospital_id", "resample").agg(
        count("*").alias("patients"),
        expr("sum(visits) AS total_visits"),
        expr("sum(readmissions) / sum(visits) AS rate"),
        expr(
            "try_divide(sum(weight * readmissions), sum(weight * visits)) AS resampled"
        ),
    )
    # Round to nine decimal places to mask floating-point differences from summation order.
    std_error = coalesce(F.round(stddev_samp("resampled"), 9), lit(0.0))
    return rates.groupBy("hospital_id", "patients", "total_visits", "rate").agg(
        std_error.alias("std_error")
    )
