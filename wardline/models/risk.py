"""Model the risk that a discharged patient is readmitted within 30 days."""

from __future__ import annotations

import logging
import math
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, floor, lit

from wardline.feeds import CUTOFF_DAY
from wardline.models import training
from wardline.models.training import StayModel
from wardline.operators.scans import count_before
from wardline.operators.sizing import materialize
from wardline.sources.datasets import Dataset, open_dataset

MODEL_NAME = "readmission_risk"
RISK_FEATURES = {
    **training.PATIENT_FEATURES,
    **training.STAY_FEATURES,
    **training.HISTORY_FEATURES,
}

# Target encoding smoothing: a category's own readmission rate gets 50% weight at this many stays.
PRIOR_STAYS = 100

FACTORS = {
    "age_decades": "datediff(admission_date, dob) / 3652.5D",
    "male": "if(gender = 'M', 1D, 0D)",
    "log_stay": "log1p(datediff(discharge_date, admission_date))",
    "log_earlier_visits": "log1p(earlier_visits)",
}

_log = logging.getLogger(__name__)


def fit_risk_model(stays: DataFrame, feature_names: list[str]) -> StayModel:
    """Fit a logistic regression of `label` on the given features."""
    regression = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    return StayModel.fit(stays, feature_names, regression, PRIOR_STAYS)


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = CUTOFF_DAY,
    retrain: bool = True,
) -> DataFrame:
    """Train and save the readmission risk model, then score every stay.

    Training uses stays discharged before `train_before`. Features come only from the stay itself
    and earlier visits, so they are all available on the day of discharge. If `retrain` is false,
    the latest model saved in the warehouse is used.
    """
    scored = _score_stays(open_dataset(spark, data_dir), train_before, retrain)
    return scored.select("visit_id", "split", "label", "risk")


def risk_model_calibration(
    spark: SparkSession, data_dir: str, train_before: date = CUTOFF_DAY
) -> DataFrame:
    """Compare the saved risk model's predictions with observed outcomes by risk decile.

    A model is trained only if none has been saved. Stays with incomplete 30-day follow-up are
    excluded, since a readmission may still occur.
    """
    dataset = open_dataset(spark, data_dir)
    needs_training = not training.list_saved_versions(dataset.warehouse, MODEL_NAME)
    return compute_calibration(
        training.filter_complete_follow_up(
            _score_stays(dataset, train_before, retrain=needs_training)
        )
    )


def _score_stays(dataset: Dataset, train_before: date, retrain: bool) -> DataFrame:
    required_cols = ["visit_id", "admission_date", "discharge_date"]
    stays = materialize(
        training.stays_with_history(
            dataset.timelines(*training.ATTRIBUTES).identified()
        )
        .dropna(subset=required_cols)
        .selectExpr(
            *required_cols,
            f"if(discharge_date < DATE '{train_before}', 'train', 'test') AS split",
            "readmitted AS label",
            *training.feature_columns(RISK_FEATURES),
        )
    )
    train_df = stays.filter("split = 'train'")
    if retrain and train_df.isEmpty():
        _log.warning(
            "No stay ended before %s, so every stay gets even odds.", train_before
        )
        return stays.withColumn("risk", lit(0.5))
    if retrain:
        fit_risk_model(train_df, list(RISK_FEATURES)).save(
            dataset.warehouse, MODEL_NAME
        )
    scored = StayModel.load(dataset.warehouse, MODEL_NAME).score(stays)
    return scored.withColumn("risk", 1 / (1 + exp(-col("linear_score"))))


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare `risk` with `label` by `split` and decile, where decile 1 has the highest risk.

    `captured` is the cumulative share of the split's readmissions through that decile, and `auc`
    is the split's area under the ROC curve. Risks equal to four decimal places are tied and share
    a decile, which limits each window partition to 10,001 rows.
    """
    risk_bins = scored.groupBy("split", floor(col("risk") * 10_000).alias("step")).agg(
        expr("count(*) AS n"), expr("sum(label) AS hits"), expr("sum(risk) AS risks")
    )
    split_window = "OVER (PARTITION BY split)"
    cumulative_window = "OVER (PARTITION BY split ORDER BY step DESC)"
    bin_metrics = risk_bins.selectExpr(
        "*",
        f"int(10 * (sum(n) {cumulative_window} - n) div sum(n) {split_window} + 1) AS tenth",
        f"try_divide(sum(hits) {cumulative_window}, sum(hits) {split_window}) AS captured",
        f"try_divide(hits, sum(hits) {split_window}) AS rise",
        f"try_divide(n - hits, sum(n - hits) {split_window}) AS width",
    ).selectExpr("*", f"sum(width * (captured - rise / 2)) {split_window} AS auc")
    return bin_metrics.groupBy("split", "tenth").agg(
        expr("sum(n) AS stays"),
        expr("sum(hits) AS readmitted"),
        expr("sum(risks) / sum(n) AS mean_risk"),
        expr("sum(hits) / sum(n) AS observed_rate"),
        expr("max(captured) AS captured"),
        expr("max(auc) AS auc"),
    )


def readmission_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how age, gender, length of stay and earlier visits change the odds of readmission.

    The odds ratios come from an unpenalized logistic regression. They are null if the stays do
    not include both outcomes.
    """
    timelines = (
        open_dataset(spark, data_dir).timelines(*training.ATTRIBUTES).identified()
    )
    cases = materialize(
        timelines.outcomes(earlier_visits=count_before())
        .filter("dob <= admission_date AND admission_date <= discharge_date")
        .selectExpr("readmitted AS label", *training.feature_columns(FACTORS))
    )
    num_cases, num_readmitted = cases.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    odds_ratios: list[float | None] = [None] * (1 + len(FACTORS))
    if 0 < num_readmitted < num_cases:
        features_df = cases.withColumn("features", array_to_vector(array(*FACTORS)))
        model = GeneralizedLinearRegression(family="binomial", tol=1e-7).fit(
            features_df
        )
        odds_ratios = [
            _odds_ratio(weight) for weight in (model.intercept, *model.coefficients)
        ]
    terms = {
        "term": ["intercept", *FACTORS],
        "odds_ratio": pa.array(odds_ratios, pa.float64()),
    }
    return spark.createDataFrame(pa.table(terms)).withColumn(
        "cases", lit(num_cases).cast("bigint")
    )


def _odds_ratio(log_odds: float) -> float | None:
    """Return the odds ratio, or None if the coefficient diverged due to perfect separation."""
    return math.exp(log_odds) if abs(log_odds) < 700 else None
