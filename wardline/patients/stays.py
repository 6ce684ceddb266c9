"""Patient-level analysis of stays: overlaps, care episodes, prior utilization and total cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    expr,
    lit,
    try_divide,
    unix_date,
    when,
)

from wardline.core.kpi import aggregate_visits
from wardline.core.timelines import READMISSION_FLAG_COLUMN, READMISSION_DAYS, Timelines
from wardline.feeds import MONEY_TOTAL_TYPE
from wardline.functions.measures import money_or_zero, money_sum
from wardline.operators.lookups import lookup_join
from wardline.operators.ranks import with_global_rank
from wardline.operators.scans import max_before
from wardline.operators.sizing import (
    repartition_by_size,
    materialize,
    ensure_small_or_materialized,
)
from wardline.sources.datasets import open_dataset


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions that fall inside any earlier stay of the same patient.

    The readmission flag looks only at the directly preceding visit, so it can miss these.
    """
    timelines = open_dataset(spark, data_dir).timelines().identified()
    return (
        timelines.flagged(latest_earlier_discharge=max_before("discharge_date"))
        .filter("admission_date < latest_earlier_discharge")
        .selectExpr(
            "visit_id",
            "patient_id",
            "hospital_id",
            "admission_date",
            "latest_earlier_discharge",
            "datediff(latest_earlier_discharge, admission_date) AS overlap_days",
            READMISSION_FLAG_COLUMN,
        )
    )


def care_episodes(
    spark: SparkSession, data_dir: str, days_out: int = READMISSION_DAYS
) -> DataFrame:
    """Sessionize each patient's stays into care episodes, split at gaps of over `days_out` days.

    A stay without a valid discharge date ends on its admission date.
    """
    stays = (
        open_dataset(spark, data_dir)
        .visits()
        .dropna(subset=["patient_id", "admission_date"])
    )
    # Pre-aggregate to one row per day and hospital to bound the window size for hot patient ids.
    daily_totals = stays.groupBy("patient_id", "admission_date", "hospital_id").agg(
        expr("max(greatest(admission_date, discharge_date)) AS ends"),
        expr("count(*) AS visits"),
        expr("sum(cost) AS cost"),
    )
    patient_window = Window.partitionBy("patient_id").orderBy(
        "admission_date", "hospital_id"
    )
    latest_prior_discharge = F.max("ends").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_episode_flag = when(
        datediff("admission_date", latest_prior_discharge) <= days_out, 0
    ).otherwise(1)
    return (
        repartition_by_size(daily_totals, ["patient_id"])
        .withColumn("opens", new_episode_flag)
        .withColumn("episode_no", F.sum("opens").over(patient_window).cast("int"))
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("admission_date").alias("start_date"),
            F.max("ends").alias("end_date"),
            F.sum("visits").alias("visits"),
            count_distinct("hospital_id").alias("hospitals"),
            money_sum("cost").alias("total_cost"),
        )
    )


def prior_utilization(
    spark: SparkSession, data_dir: str, look_back_days: int = 365
) -> DataFrame:
    """Sum the patient's visits, readmissions and cost in the `look_back_days` before each visit."""
    visits = ensure_small_or_materialized(
        open_dataset(spark, data_dir).visits().filter("patient_id IS NOT NULL")
    )
    patient_day_keys = ["patient_id", "admission_date"]
    # Pre-aggregate to one row per day to bound the window size for hot patient ids.
    daily_totals = aggregate_visits(
        Timelines(visits).flagged().filter("admission_date IS NOT NULL"),
        *patient_day_keys,
    )
    look_back_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("admission_date"))
        .rangeBetween(-look_back_days, -1)
    )
    prior_totals = daily_totals.select(
        *patient_day_keys,
        coalesce(F.sum("visits").over(look_back_window), lit(0)).alias("prior_visits"),
        coalesce(F.sum("readmissions").over(look_back_window), lit(0)).alias(
            "prior_readmissions"
        ),
        money_or_zero(F.sum("cost").over(look_back_window)).alias("prior_cost"),
    )
    return lookup_join(
        visits.select("visit_id", *patient_day_keys),
        prior_totals,
        patient_day_keys,
        "inner",
    )


def patient_totals(timelines: Timelines) -> DataFrame:
    """Return the total visits, readmissions and cost for each patient id."""
    totals = aggregate_visits(timelines.identified().flagged(), "patient_id")
    return totals.select(
        "patient_id",
        col("visits").alias("total_visits"),
        col("readmissions").alias("total_readmissions"),
        money_or_zero(col("cost")).alias("total_cost"),
    )


def patient_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all patients by total cost, with the cumulative share of overall spending."""
    patients = materialize(patient_totals(open_dataset(spark, data_dir).timelines()))
    total_spending = patients.agg(F.sum("total_cost").cast("double")).scalar()
    return with_global_rank(patients, "total_cost").select(
        *patients.columns,
        col("rank").alias("cost_rank"),
        col("cumulative").cast(MONEY_TOTAL_TYPE).alias("cumulative_cost"),
        try_divide(col("cumulative").cast("double"), total_spending).alias(
            "cumulative_share"
        ),
    )
