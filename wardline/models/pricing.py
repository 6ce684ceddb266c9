"""Regression model that predicts the cost of a visit."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, greatest, least, lit, log, percentile_approx

from wardline.feeds import CUTOFF_DAY
from wardline.models import training
from wardline.models.training import StayModel
from wardline.operators.sizing import materialize
from wardline.sources.datasets import open_dataset

MODEL_NAME = "visit_cost"
COST_FEATURES = {**training.PATIENT_FEATURES, **training.STAY_FEATURES}

# Target encoding smoothing: pseudocount of average visits added to each hospital and diagnosis.
PRIOR_VISITS = 2

# Training costs are winsorized at these quantiles to limit the impact of mistyped amounts.
INLIER_QUANTILES = (0.001, 0.999)

_log = logging.getLogger(__name__)


def fit_cost_model(visits: DataFrame) -> StayModel:
    """Fit a linear regression of winsorized log cost. Costs must be positive."""
    log_cost = log("cost")
    bounds = visits.agg(percentile_approx(log_cost, INLIER_QUANTILES)).first()[0]
    label = least(greatest(log_cost, lit(bounds[0])), lit(bounds[1]))
    regression = LinearRegression(solver="normal", regParam=1e-4)
    labelled = visits.withColumn("label", label)
    return StayModel.fit(labelled, list(COST_FEATURES), regression, PRIOR_VISITS)


def visit_cost_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = CUTOFF_DAY,
    retrain: bool = True,
) -> DataFrame:
    """Train and save the cost model, then predict the cost of every visit, billed or not.

    Diagnosis, hospital, length of stay and age have multiplicative effects. Training uses priced
    visits admitted before `train_before`. If `retrain` is false, the latest saved model is used.
    """
    dataset = open_dataset(spark, data_dir)
    valid_visits = dataset.visits(*training.ATTRIBUTES).dropna(
        subset=["visit_id", "admission_date"]
    )
    visits = materialize(
        valid_visits.selectExpr(
            "visit_id",
            "CASE WHEN (cost > 0) IS NOT TRUE THEN 'unpriced'"
            f" WHEN admission_date < DATE '{train_before}' THEN 'train' ELSE 'test' END AS split",
            "cost",
            *training.feature_columns(COST_FEATURES),
        )
    )
    train_df = visits.filter("split = 'train'")
    if retrain and train_df.isEmpty():
        _log.warning(
            "No priced visit began before %s, so all are priced at 1.", train_before
        )
        return visits.select(
            "visit_id", "split", "cost", lit(1.0).alias("predicted_cost")
        )
    if retrain:
        fit_cost_model(train_df).save(dataset.warehouse, MODEL_NAME)
    scored = StayModel.load(dataset.warehouse, MODEL_NAME).score(visits)
    return scored.select(
        "visit_id", "split", "cost", exp("linear_score").alias("predicted_cost")
    )
