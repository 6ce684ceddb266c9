"""Risk-standardized hospital readmission rates.

The log odds of readmission are modelled as patient risk plus a random intercept for the
discharging hospital, with hospital effects drawn from one normal distribution (Normand et al.,
"Statistical Methods for Profiling Providers of Medical Care", 1997). Its mean and variance are
estimated from all hospitals, so low-volume hospitals are shrunk towards the mean.

Patient risk is fitted first. Each hospital's stays are then aggregated into a risk histogram of
bounded size, and all later passes read only those histograms.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from wardline.feeds import HOSPITAL
from wardline.models import training
from wardline.models.risk import fit_risk_model
from wardline.operators.sizing import materialize
from wardline.sources.datasets import Dataset, open_dataset

# Length of stay is excluded because it reflects hospital practice rather than patient risk.
CASE_MIX_FEATURES = {**training.PATIENT_FEATURES, **training.HISTORY_FEATURES}

MAX_LOG_ODDS = 12
BINS_PER_LOG_ODDS = 10
MIN_VARIANCE = 1e-6
NEWTON_STEPS = 8
MAX_PRIOR_UPDATES = 30

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Prior:
    """Normal prior on hospital effects, on the log-odds scale."""

    mean: float
    variance: float


def risk_standardized_rates(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Estimate each hospital's risk-standardized readmission rate, with an interval.

    `predicted` is the readmission count given the hospital's own effect, and `expected` is the
    count for an average hospital with the same patients. `standardized_rate` is their ratio times
    the overall rate. `verdict` is 'better' or 'worse' only if the interval excludes that rate.
    """
    dataset = open_dataset(spark, data_dir)
    hospitals = materialize(build_risk_histograms(_stays_with_patient_risk(dataset)))
    prior = fit_prior(hospitals)
    overall_rate = hospitals.selectExpr("sum(observed) / sum(stays)").scalar()
    effect = col("effect")
    expected = col("expected")
    margin = NormalDist().inv_cdf((1 + level) / 2) * sqrt("effect_variance")
    rates = (
        with_effects(hospitals, prior)
        .withColumn("expected", _expected_readmissions(lit(prior.mean)))
        .withColumn("overall_rate", overall_rate)
    )

    def standardized_rate(hospital_effect: Column) -> Column:
        return _expected_readmissions(hospital_effect) / expected * col("overall_rate")

    verdict = (
        when(effect + margin < prior.mean, "better")
        .when(effect - margin > prior.mean, "worse")
        .otherwise("no different")
    )
    return dataset.attach(rates, HOSPITAL, "hospital_name").select(
        "hospital_id",
        "hospital_name",
        "stays",
        "observed",
        expected,
        _expected_readmissions(effect).alias("predicted"),
        expr("observed / stays").alias("observed_rate"),
        standardized_rate(effect).alias("standardized_rate"),
        standardized_rate(effect - margin).alias("rate_low"),
        standardized_rate(effect + margin).alias("rate_high"),
        "reliability",
        verdict.alias("verdict"),
    )


def _stays_with_patient_risk(dataset: Dataset) -> DataFrame:
    """Return stays with complete 30-day follow-up and their log odds from case mix alone."""
    timelines = dataset.timelines(*training.ATTRIBUTES).of_people()
    stays = materialize(
        training.stays_with_history(timelines).selectExpr(
            "hospital_id",
            "admission_date",
            "discharge_date",
            "readmitted AS label",
            *training.feature_columns(CASE_MIX_FEATURES),
        )
    )
    stays = training.filter_complete_follow_up(stays).filter(
        "hospital_id IS NOT NULL AND admission_date <= discharge_date"
    )
    if stays.isEmpty():
        return stays.withColumn("log_odds", lit(0.0))
    scored = fit_risk_model(stays, list(CASE_MIX_FEATURES)).score(stays)
    return scored.withColumnRenamed("linear_score", "log_odds")


def build_risk_histograms(stays: DataFrame) -> DataFrame:
    """Aggregate (hospital_id, log_odds, label) rows into one risk histogram per hospital."""
    clipped_log_odds = expr(
        f"least(greatest(log_odds, -{MAX_LOG_ODDS}), {MAX_LOG_ODDS})"
    )
    bins = stays.groupBy(
        "hospital_id", floor(clipped_log_odds * BINS_PER_LOG_ODDS)
    ).agg(
        avg(clipped_log_odds).alias("log_odds"),
        count("*").alias("stays"),
        F.sum("label").alias("observed"),
    )
    return bins.groupBy("hospital_id").agg(
        sort_array(collect_list(struct("log_odds", "stays"))).alias("bins"),
        F.sum("stays").alias("stays"),
        F.sum("observed").alias("observed"),
    )


def with_effects(hospitals: DataFrame, prior: Prior) -> DataFrame:
    """Add the posterior mode and variance of each hospital's effect (Laplace approximation).

    `reliability` ranges from 0 (determined entirely by the prior) to 1 (entirely by the data).
    """

    def precision_at(effect: Column) -> Column:
        return _sum_over_stays(effect, lambda p: p * (1 - p)) + 1 / prior.variance

    def newton_step(effect: Column, _: Column) -> Column:
        shrinkage = (effect - prior.mean) / prior.variance
        step = (
            col("observed") - _expected_readmissions(effect) - shrinkage
        ) / precision_at(effect)
        return effect + least(greatest(step, lit(-1.0)), lit(1.0))

    mode = aggregate(lit([0] * NEWTON_STEPS), lit(float(prior.mean)), newton_step)
    return (
        hospitals.withColumn("effect", mode)
        .withColumn("effect_variance", 1 / precision_at(col("effect")))
        .withColumn("reliability", 1 - col("effect_variance") / prior.variance)
    )


def fit_prior(hospitals: DataFrame) -> Prior:
    """Fit the empirical-Bayes mean and variance of hospital effects by fixed-point iteration."""
    prior = Prior(mean=0.0, variance=0.1)
    for _ in range(MAX_PRIOR_UPDATES):
        deviation = col("effect") - prior.mean
        sum_reliability, sum_deviations, sum_squares = (
            with_effects(hospitals, prior)
            .agg(F.sum("reliability"), F.sum(deviation), F.sum(deviation * deviation))
            .first()
        )
        if not sum_reliability:
            break
        prev = prior
        prior = Prior(
            prior.mean + sum_deviations / sum_reliability,
            max(sum_squares / sum_reliability, MIN_VARIANCE),
        )
        if (
            abs(prior.mean - prev.mean) + abs(prior.variance**0.5 - prev.variance**0.5)
            < 1e-3
        ):
            break
    else:
        _log.warning(
            "Hospital effects had not settled after %d steps.", MAX_PRIOR_UPDATES
        )
    return prior


def _expected_readmissions(effect: Column) -> Column:
    return _sum_over_stays(effect, lambda p: p)


def _sum_over_stays(effect: Column, term_fn: Callable[[Column], Column]) -> Column:
    """Sum `term_fn` of each stay's readmission probability, given the hospital `effect`."""
    return aggregate(
        "bins",
        lit(0.0),
        lambda acc, risk_bin: acc
        + risk_bin.stays * term_fn(1 / (1 + exp(-risk_bin.log_odds - effect))),
    )
