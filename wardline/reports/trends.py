"""Change detection and attribution for hospital readmission rates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    ln,
)

from wardline.core.kpi import AGGREGATE_GRAIN, aggregate_visits
from wardline.core.timelines import READMISSION_DAYS
from wardline.functions.dates import week_start
from wardline.operators.lookups import with_group_totals
from wardline.operators.sizing import materialize
from wardline.sources.datasets import open_dataset

# Sum log-likelihood ratios as integer millionths so that a score can reset to exactly zero.
_UNITS = 1_000_000


def readmission_control_chart(
    spark: SparkSession, data_dir: str, odds_ratio: float = 1.5, alarm_at: float = 5.0
) -> DataFrame:
    """Compute a weekly CUSUM chart of excess readmissions per hospital, adjusted for diagnosis.

    Implements the risk-adjusted cumulative sum of Steiner et al., "Monitoring surgical performance
    using risk-adjusted cumulative sum charts" (2000). `score` is the log-likelihood ratio that the
    recent odds of readmission are `odds_ratio` times the baseline. Stays are grouped by discharging
    hospital and discharge week, and included once the whole week has 30 days of follow-up.
    Stays with a missing or placeholder patient ID are excluded.
    """
    outcomes = open_dataset(spark, data_dir).timelines().of_people().outcomes()
    strata = materialize(
        outcomes.groupBy(
            *AGGREGATE_GRAIN, week_start("discharge_date").alias("week_start")
        ).agg(
            count("*").alias("stays"),
            F.sum("readmitted").alias("readmitted"),
            F.max("admission_date").alias("last_admission"),
        )
    )
    observation_end = strata.agg(F.max("last_admission")).scalar()
    has_complete_follow_up = (
        date_add("week_start", 6 + READMISSION_DAYS) <= observation_end
    )
    strata = with_group_totals(
        materialize(strata.filter(isnotnull("hospital_id") & has_complete_follow_up)),
        ["diagnosis_code"],
        {"all_stays": F.sum("stays"), "all_readmitted": F.sum("readmitted")},
    )

    stay_count = col("stays")
    baseline_risk = expr("all_readmitted / all_stays")
    risk_adjustment = stay_count * ln(1 + (odds_ratio - 1) * baseline_risk)
    log_likelihood_ratio = col("readmitted") * math.log(odds_ratio) - risk_adjustment
    weekly_totals = strata.groupBy("hospital_id", "week_start").agg(
        F.sum(stay_count).alias("stays"),
        F.sum("readmitted").alias("readmitted"),
        F.sum(stay_count * baseline_risk).alias("expected"),
        F.sum(floor(log_likelihood_ratio * _UNITS + 0.5)).alias("evidence"),
    )
    # A cumulative sum that resets at zero equals the running total minus its running minimum.
    hospital_window = Window.partitionBy("hospital_id").orderBy("week_start")
    running_min = least(F.min("total").over(hospital_window), lit(0))
    return (
        weekly_totals.withColumn("total", F.sum("evidence").over(hospital_window))
        .withColumn("score", (col("total") - running_min) / _UNITS)
        .withColumn("alarm", col("score") >= alarm_at)
        .drop("evidence", "total")
    )


def rate_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each hospital's year-on-year readmission rate change into mix and rate effects.

    `mix_effect` comes from changes in the diagnosis mix, and `rate_effect` from rate changes within
    each diagnosis. They sum to the total change (Kitagawa, "Components of a Difference Between Two
    Rates", 1955). A diagnosis present in just one of the years contributes only to `mix_effect`.
    """
    flagged_visits = open_dataset(spark, data_dir).timelines().flagged()
    year = F.year("admission_date").alias("year")
    yearly_totals = aggregate_visits(
        flagged_visits.filter("admission_date IS NOT NULL"), *AGGREGATE_GRAIN, year
    )
    # Emit each aggregate twice: as current values for its year and prior values for the next.
    stacked = yearly_totals.selectExpr(
        *AGGREGATE_GRAIN,
        """
        stack(
            2,
            year, 0L, double(NULL), visits, readmissions / visits,
            year + 1, visits, readmissions / visits, 0L, double(NULL)
        ) AS (admission_year, old_count, old_rate, new_count, new_rate)
        """,
    )
    diagnosis_rates = stacked.groupBy(*AGGREGATE_GRAIN, "admission_year").agg(
        expr("sum(old_count) AS old_count"),
        expr("sum(new_count) AS new_count"),
        expr("coalesce(max(old_rate), max(new_rate)) AS old_rate"),
        expr("coalesce(max(new_rate), max(old_rate)) AS new_rate"),
    )
    grain = ["hospital_id", "admission_year"]
    totals = {"previous_visits": F.sum("old_count"), "total_visits": F.sum("new_count")}
    old_share = "old_count / previous_visits"
    new_share = "new_count / total_visits"
    return (
        with_group_totals(diagnosis_rates, grain, totals)
        .filter("previous_visits > 0 AND total_visits > 0")
        .groupBy(*grain, *totals)
        .agg(
            expr(f"sum({old_share} * old_rate) AS previous_rate"),
            expr(f"sum({new_share} * new_rate) AS rate"),
            expr(
                f"sum(({new_share} - {old_share}) * (old_rate + new_rate) / 2) AS mix_effect"
            ),
            expr(
                f"sum(({new_share} + {old_share}) * (new_rate - old_rate) / 2) AS rate_effect"
            ),
        )
    )
