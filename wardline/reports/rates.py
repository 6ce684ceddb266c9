"""Readmission rates by hospital, period, readmission threshold and patient demographics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
)

from wardline.core.kpi import kpi_measures, aggregate_visits
from wardline.core.timelines import GAP_DAYS_COLUMN, readmission_flag
from wardline.feeds import PATIENT
from wardline.functions.dates import age_band
from wardline.functions.measures import non_null_attribute, rate
from wardline.operators.lookups import with_group_totals
from wardline.operators.ranks import with_global_rank
from wardline.sources.datasets import Dataset, open_dataset


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals by their readmission rate across all diagnoses. Equal rates share a rank."""
    flagged_visits = open_dataset(spark, data_dir).timelines("hospital_name").flagged()
    hospital_kpis = (
        aggregate_visits(flagged_visits, "hospital_id", "hospital_name")
        .groupBy("hospital_id")
        .agg(non_null_attribute("hospital_name"), *kpi_measures())
    )
    ranked = with_global_rank(hospital_kpis, "readmission_rate")
    return ranked.selectExpr(*hospital_kpis.columns, "int(rank) AS rate_rank")


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of KPI measures by hospital city, disease category and year.

    `rolled_up` is the grouping ID, which distinguishes subtotal nulls from nulls in the data. Its
    bits mark the rolled-up columns: 4 for city, 2 for category and 1 for year.
    """
    dataset = open_dataset(spark, data_dir)
    year = F.year("admission_date").alias("admission_year")
    attributes = ("hospital_city", "diagnosis_desc")
    cube = (
        dataset.attach_category(
            aggregate_visits(
                dataset.timelines(*attributes).flagged(), *attributes, year
            )
        )
        .cube("hospital_city", "diagnosis_category", "admission_year")
        .agg(*kpi_measures(), grouping_id().cast("int").alias("rolled_up"))
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def monthly_readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's monthly, previous-month and rolling three-month readmission rates."""
    flagged_visits = open_dataset(spark, data_dir).timelines().flagged()
    month = trunc("admission_date", "month").alias("admission_month")
    monthly_totals = aggregate_visits(
        flagged_visits.filter("admission_date IS NOT NULL"), "hospital_id", month
    )

    def rate_over_window(frame_start: str, frame_end: str) -> Column:
        # Use a range frame over calendar months so that months without visits are not skipped.
        window = (
            "PARTITION BY hospital_id ORDER BY year(admission_month) * 12 + month(admission_month)"
            f" RANGE BETWEEN {frame_start} AND {frame_end}"
        )
        return rate(
            f"sum(readmissions) OVER ({window})", f"sum(visits) OVER ({window})"
        )

    return monthly_totals.select(
        "hospital_id",
        "admission_month",
        col("visits").alias("total_visits"),
        col("readmissions").alias("total_readmissions"),
        rate("readmissions", "visits").alias("readmission_rate"),
        rate_over_window("1 PRECEDING", "1 PRECEDING").alias("previous_month_rate"),
        rate_over_window("2 PRECEDING", "CURRENT ROW").alias("rolling_3m_rate"),
    )


def readmission_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (7, 14, 30, 60, 90)
) -> DataFrame:
    """Compute each hospital's readmission rate at each threshold, given in days.

    `positive_gap_readmissions` excludes same-day readmissions and overlapping stays.
    """
    gap_days = col(GAP_DAYS_COLUMN)
    threshold_counts = [
        struct(
            lit(days).alias("threshold_days"),
            F.sum(readmission_flag(gap_days, days)).alias("total_readmissions"),
            count_if(gap_days.between(1, days)).alias("positive_gap_readmissions"),
        )
        for days in thresholds
    ]
    return (
        open_dataset(spark, data_dir)
        .timelines()
        .flagged()
        .groupBy("hospital_id")
        .agg(count("*").alias("total_visits"), array(*threshold_counts).alias("counts"))
        .select("hospital_id", "total_visits", inline("counts"))
        .select(
            "hospital_id",
            "threshold_days",
            "total_visits",
            "total_readmissions",
            rate("total_readmissions", "total_visits").alias("readmission_rate"),
            "positive_gap_readmissions",
        )
    )


def _flagged_with_age_and_gender(dataset: Dataset, *attributes: str) -> DataFrame:
    flagged_visits = dataset.attach(
        dataset.timelines(*attributes).flagged(), PATIENT, "dob", "gender"
    )
    return flagged_visits.withColumn(
        "age_band", age_band(col("dob"), col("admission_date"))
    )


def readmissions_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmissions and cost by gender and ten-year age band at admission."""
    flagged_visits = _flagged_with_age_and_gender(open_dataset(spark, data_dir))
    return (
        aggregate_visits(flagged_visits, "age_band", "gender")
        .groupBy("age_band", "gender")
        .agg(*kpi_measures())
    )


def case_mix_adjusted_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's observed-to-expected readmission ratio, adjusted for case mix.

    A visit's expected rate is the overall rate for its diagnosis description and age band. A
    ratio above 1 means more readmissions than the hospital's case mix explains.
    """
    flagged_visits = _flagged_with_age_and_gender(
        open_dataset(spark, data_dir), "diagnosis_desc"
    )
    strata = with_group_totals(
        aggregate_visits(flagged_visits, "hospital_id", "diagnosis_desc", "age_band"),
        ["diagnosis_desc", "age_band"],
        {
            "stratum_visits": F.sum("visits"),
            "stratum_readmissions": F.sum("readmissions"),
        },
    )
    totals = strata.groupBy("hospital_id").agg(
        F.sum("visits").alias("total_visits"),
        F.sum("readmissions").alias("observed"),
        expr("sum(visits * (stratum_readmissions / stratum_visits))").alias("expected"),
    )
    return totals.withColumn("ratio", try_divide("observed", "expected"))
