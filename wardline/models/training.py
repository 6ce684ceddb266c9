"""Shared feature definitions, model training and model persistence."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wardline.core.timelines import (
    READMISSION_FLAG_COLUMN,
    GAP_DAYS_COLUMN,
    READMISSION_DAYS,
    Timelines,
    days_since_discharge,
    readmission_flag,
)
from wardline.operators.lookups import lookup_join, with_group_totals
from wardline.operators.scans import count_before, sum_before
from wardline.operators.sizing import materialize
from wardline.sources.files import Location
from wardline.sources.warehouse import Warehouse

# Fact table columns that the features need in addition to the visit columns.
ATTRIBUTES = ("dob", "gender")

_AGE = "datediff(admission_date, dob) / 365.25D"
_DAYS = "datediff(discharge_date, admission_date)"

# Features as SQL expressions over a visit. Numeric features are centred so that missing or invalid
# values can be imputed as zero; a missing-value indicator distinguishes them from true zeros.
PATIENT_FEATURES = {
    "diagnosis": "diagnosis_code",
    "male": "upper(trim(gender)) = 'M'",
    "age": f"if({_AGE} BETWEEN 0 AND 110, {_AGE} - 55, NULL)",
    "age_squared": f"if({_AGE} BETWEEN 0 AND 110, pow({_AGE} - 55, 2), NULL)",
    "age_unknown": f"({_AGE} BETWEEN 0 AND 110) IS NOT TRUE",
}
STAY_FEATURES = {
    "hospital": "hospital_id",
    "log_days": f"if({_DAYS} BETWEEN 0 AND 365, log1p({_DAYS}) - 1.4, NULL)",
    "days_unknown": f"({_DAYS} BETWEEN 0 AND 365) IS NOT TRUE",
    "endless": f"{_DAYS} > 365",
}
HISTORY_FEATURES = {
    "log_earlier_visits": "log1p(least(earlier_visits, 30))",
    "log_readmissions": f"log1p(least(earlier_readmissions + {READMISSION_FLAG_COLUMN}, 30))",
    "readmission_share": f"(earlier_readmissions + {READMISSION_FLAG_COLUMN}) / (earlier_visits + 8)",
    "overlaps": f"{GAP_DAYS_COLUMN} < 0",
    "back_in_a_week": f"{GAP_DAYS_COLUMN} BETWEEN 0 AND 7",
    "back_in_a_month": f"{GAP_DAYS_COLUMN} BETWEEN 8 AND 30",
    "back_in_a_quarter": f"{GAP_DAYS_COLUMN} BETWEEN 31 AND 90",
}

# These features are target-encoded. All others are numeric or boolean.
CATEGORICAL_FEATURES = ("diagnosis", "hospital")

# Written last, so its presence marks a model version as complete.
REGRESSION_FILE = "regression.json"


def feature_columns(features: dict[str, str]) -> list[str]:
    """Return the features as aliased SQL expressions for `selectExpr`."""
    return [f"{sql} AS {name}" for name, sql in features.items()]


def stays_with_history(timelines: Timelines) -> DataFrame:
    """Return the visits in `timelines` with their outcome and patient history as of discharge."""
    readmission_scans = {
        "earlier_readmissions": sum_before(readmission_flag(days_since_discharge()))
    }
    return timelines.outcomes(earlier_visits=count_before(), then=readmission_scans)


def filter_complete_follow_up(stays: DataFrame) -> DataFrame:
    """Keep stays discharged at least 30 days before the last admission, whose outcome is known."""
    discharge_cutoff = stays.agg(F.max("admission_date") - READMISSION_DAYS).first()[0]
    return stays.filter(col("discharge_date") <= lit(discharge_cutoff))


@dataclass(frozen=True)
class StayModel:
    """A linear model that target-encodes each category as its deviation from the mean label.

    The encodings (`effects`) need one aggregation and remain a DataFrame at any cardinality. The
    regression has only a few dense features, so it needs few passes. Unseen categories get zero.
    """

    effects: DataFrame
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        stays: DataFrame,
        feature_names: Sequence[str],
        estimator: Estimator,
        smoothing: float,
    ) -> StayModel:
        """Fit to `label`, shrinking each category to the mean with a pseudocount of `smoothing`."""
        categorical_cols = [
            name for name in feature_names if name in CATEGORICAL_FEATURES
        ]
        category_totals = (
            stays.unpivot("label", categorical_cols, "feature", "code")
            .groupBy("feature", "code")
            .agg(count("*").alias("stays"), F.sum("label").alias("total"))
        )
        overall_aggs = {"all_total": F.sum("total"), "all_stays": F.sum("stays")}
        effects = materialize(
            with_group_totals(category_totals, ["feature"], overall_aggs).selectExpr(
                "feature",
                "code",
                f"(total - all_total / all_stays * stays) / (stays + {smoothing}) AS effect",
            )
        )
        feature_array = expr(f"array({', '.join(map(_as_number, feature_names))})")
        encoded = _apply_target_encoding(stays, feature_names, effects)
        model = estimator.fit(
            encoded.select("label", array_to_vector(feature_array).alias("features"))
        )
        return cls(
            effects,
            model.intercept,
            dict(zip(feature_names, map(float, model.coefficients))),
        )

    def score(self, stays: DataFrame) -> DataFrame:
        """Add `linear_score` to `stays`: log odds or log cost, depending on the model."""
        terms = [
            f"{weight!r}D * {_as_number(name)}" for name, weight in self.weights.items()
        ]
        linear_score = expr(" + ".join(terms)) + self.intercept
        return _apply_target_encoding(stays, self.weights, self.effects).withColumn(
            "linear_score", linear_score
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save a new version of the model to the warehouse, retaining earlier versions."""
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version_dir = warehouse.root / "models" / name / timestamp
        self.effects.write.parquet((version_dir / "effects").path)
        regression = {"intercept": self.intercept, "weights": self.weights}
        (version_dir / REGRESSION_FILE).create_text(json.dumps(regression, indent=2))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> StayModel:
        """Load the latest complete version of a model."""
        versions = list_saved_versions(warehouse, name)
        if not versions:
            raise FileNotFoundError(
                f"No model has been saved as {name} in {warehouse.root.path}."
            )
        effects = warehouse.spark.read.parquet((versions[-1] / "effects").path)
        return cls(effects, **json.loads((versions[-1] / REGRESSION_FILE).read_text()))


def list_saved_versions(warehouse: Warehouse, name: str) -> list[Location]:
    """List the directories of a model's complete versions, oldest first."""
    model_dir = warehouse.root / "models" / name
    return [
        version
        for version in model_dir.children()
        if (version / REGRESSION_FILE).exists()
    ]


def _apply_target_encoding(
    stays: DataFrame, feature_names: Iterable[str], effects: DataFrame
) -> DataFrame:
    """Replace each categorical feature with its target encoding from `effects`."""
    for name in feature_names:
        if name in CATEGORICAL_FEATURES:
            lookup = effects.filter(col("feature") == name).selectExpr(
                f"code AS {name}", "effect"
            )
            joined = lookup_join(stays, lookup, [name], null_is_key=True)
            stays = joined.drop(name).withColumnRenamed("effect", name)
    return stays


def _as_number(name: str) -> str:
    return f"coalesce(double({name}), 0)"
