"""Capacity reports: length of stay, bed occupancy and distinct patient counts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    trunc,
    xxhash64,
)

from wardline.feeds import HOSPITAL
from wardline.operators.ranks import exact_quantiles
from wardline.operators.sizing import materialize
from wardline.sources.datasets import open_dataset

# 2**13 registers give a standard error of about 1.2% in at most 8 KiB per HyperLogLog sketch.
PATIENT_SKETCH_BITS = 13


def length_of_stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay per hospital and diagnosis: bed days, mean, median, p90 and max."""
    visits = open_dataset(spark, data_dir).visits("diagnosis_desc")
    grain = ["hospital_id", "diagnosis_desc"]
    stays = visits.withColumn("days", datediff("discharge_date", "admission_date"))
    profile = exact_quantiles(
        stays.filter("days >= 0").groupBy(*grain, "days").count(),
        grain,
        "days",
        {
            "median_days": Fraction(1, 2),
            "p90_days": Fraction(9, 10),
            "max_days": Fraction(1),
        },
        F.sum("count").alias("stays"),
        expr("sum(days * count)").alias("bed_days"),
    )
    return profile.selectExpr(
        *grain,
        "stays",
        "bed_days",
        "bed_days / stays AS avg_days",
        "median_days",
        "p90_days",
        "max_days",
    )


def daily_bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's nightly occupied beds and occupancy rate.

    The census ends on the latest admission date. Occupancy is a running sum of +1 at admission
    and -1 at discharge, so the work per stay does not depend on its length.
    """
    dataset = open_dataset(spark, data_dir)
    bed_delta_sql = (
        "if(hospital_id IS NOT NULL AND admission_date < discharge_date, 1, 0)"
    )
    daily_deltas = materialize(
        dataset.visits()
        .selectExpr(
            "hospital_id",
            f"stack(2, admission_date, {bed_delta_sql}, true, discharge_date, -{bed_delta_sql}, false)"
            " AS (day, change, admits)",
        )
        .filter("day IS NOT NULL")
        .groupBy("hospital_id", "day")
        .agg(F.sum("change").alias("change"), bool_or("admits").alias("admits"))
    )
    census_end = daily_deltas.filter("admits").agg(F.max("day")).scalar()

    hospital_window = Window.partitionBy("hospital_id").orderBy("day")
    occupancy_intervals = daily_deltas.withColumns(
        {
            "occupied_beds": F.sum("change").over(hospital_window),
            "until": least(lead("day").over(hospital_window) - 1, census_end),
        }
    ).filter("occupied_beds > 0 AND day <= until")
    return dataset.attach(occupancy_intervals, HOSPITAL, "bed_count").selectExpr(
        "hospital_id",
        "explode(sequence(day, until)) AS census_date",
        "occupied_beds",
        "bed_count",
        "if(bed_count > 0, occupied_beds / bed_count, NULL) AS occupancy",
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per hospital and month, with totals, from HyperLogLog sketches.

    A null hospital or month marks a total. The sketches are stored in `gold.patient_sketches` and
    can be merged over any other set of hospitals and months without rescanning the visits.
    """
    dataset = open_dataset(spark, data_dir)
    sketches = dataset.warehouse.publish(
        "gold.patient_sketches",
        dataset.visits()
        .dropna(subset=["hospital_id", "patient_id", "admission_date"])
        .groupBy(
            "hospital_id", trunc("admission_date", "month").alias("admission_month")
        )
        .agg(
            count("*").alias("visits"),
            # Hash the ids because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("patient_id"), PATIENT_SKETCH_BITS).alias(
                "patients"
            ),
        ),
    )
    return sketches.cube("hospital_id", "admission_month").agg(
        F.sum("visits").alias("total_visits"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patients_estimate"),
    )
