"""Unsupervised probabilistic record linkage for patients.

Implements Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each field of a record pair
gets a comparison level: same, close, different or missing. A level's match weight compares its
probability among matches (m) and non-matches (u). For exact agreement, u is the value's term
frequency, so a rare surname carries more weight than the name of a large city. For the other
levels, u is estimated from random pairs. The m probabilities and the number of true matches are
estimated by expectation-maximization on counts of comparison patterns.

Candidate pairs agree on three fields, allowing for a typo in a name or birth date.
Placeholder values are treated as missing. See `BLOCKING_RULES` and `wardline.operators.blocking`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr, get, lit, when

from wardline.operators.blocking import (
    BlockingRule,
    candidate_pairs,
    distinct_letters_sql,
    random_pairs,
)
from wardline.operators.lookups import lookup_join
from wardline.operators.sizing import materialize
from wardline.patients.identity import normalize_patients, resolve_person_ids
from wardline.sources.datasets import open_dataset

FIELDS = ("first_name", "last_name", "dob", "city", "gender")
BLOCKING_RULES = (
    BlockingRule(("last_name", "dob"), spelled="first_name"),
    BlockingRule(("last_name", "city"), spelled="first_name"),
    BlockingRule(("dob", "city"), spelled="first_name"),
    BlockingRule(("first_name", "dob"), spelled="last_name"),
    BlockingRule(("first_name", "last_name"), spelled="dob"),
    BlockingRule(("first_name", "dob", "gender")),
    BlockingRule(("last_name", "dob", "gender"), lacking="first_name"),
)
# Values entered at registration when the real value is unknown.
PLACEHOLDERS = (
    "unknown",
    "unidentified",
    "anonymous",
    "none",
    "n/a",
    "-",
    "?",
    "1900-01-01",
)
COMPARISON_LEVELS = ("missing", "different", "close", "same")
MISSING, DIFFERENT, CLOSE, SAME = range(len(COMPARISON_LEVELS))


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds of a match, and ln(m / u) weights by field and comparison level.

    For exact agreement the weight is ln(m) only; the pair's `rarity` supplies the -ln(u) term.
    """

    prior: float
    weights: np.ndarray


def probabilistic_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match probability for each candidate pair of patient ids.

    Each pair includes its comparison level per field and its total match weight in bits. Exact
    duplicates are paired with the lowest id among them, which represents them in all other pairs.
    """
    return match_patients(
        materialize(normalize_patients(open_dataset(spark, data_dir)))
    )


def probable_patient_clusters(
    spark: SparkSession, data_dir: str, min_probability: float = 0.9
) -> DataFrame:
    """Cluster patient ids into connected components of probable matches.

    Unlike `patient_identity_clusters`, this can link records despite a mistyped birth date, and
    does not link different people who share a common name and a placeholder date.
    """
    patients = materialize(normalize_patients(open_dataset(spark, data_dir)))
    matches = match_patients(patients).filter(
        F.col("match_probability") >= min_probability
    )
    return resolve_person_ids(
        patients, matches.selectExpr("patient_id_a AS a", "patient_id_b AS b")
    )


def match_patients(patients: DataFrame) -> DataFrame:
    """Score the candidate pairs in the output of `normalize_patients`."""
    string_cols = {field: F.col(field).cast("string") for field in FIELDS}
    patients = patients.withColumns(
        {
            field: when(~col.isin(*PLACEHOLDERS), col)
            for field, col in string_cols.items()
        }
    )
    num_records = patients.count()
    candidates = _join_patient_records(
        candidate_pairs(patients, "patient_id", BLOCKING_RULES), patients
    )
    sampled_pairs = random_pairs(patients, "patient_id", num_records)
    combined_pairs = candidates.selectExpr("*", "false AS is_random").unionByName(
        sampled_pairs.selectExpr("*", "true AS is_random")
    )
    pairs = materialize(_with_rarity(_compare_pairs(combined_pairs), patients))
    # Safe to collect: there are 4**5 patterns, and rarity is bounded by the log of the row count.
    patterns = (
        pairs.groupBy("is_random", *FIELDS, F.round("rarity", 1)).count().collect()
    )
    model = _fit_match_model(np.array(sorted(patterns), dtype=float), num_records)

    log_bayes_factor = F.col("rarity") + sum(
        get(lit(weights.tolist()), field)
        for field, weights in zip(FIELDS, model.weights)
    )
    return pairs.filter("NOT is_random").select(
        "patient_id_a",
        "patient_id_b",
        *[
            get(lit(list(COMPARISON_LEVELS)), field).alias(f"{field}_agreement")
            for field in FIELDS
        ],
        (log_bayes_factor / float(np.log(2))).alias("match_weight"),
        (1 / (1 + exp(-model.prior - log_bayes_factor))).alias("match_probability"),
    )


def _join_patient_records(id_pairs: DataFrame, patients: DataFrame) -> DataFrame:
    """Join full records onto (a, b) id pairs. Both joins reuse one shuffle of `patients`."""
    pairs = ids = materialize(id_pairs.toDF("id_a", "id_b"))
    for side in "ab":
        records = patients.selectExpr(
            f"patient_id AS id_{side}", f"struct(*) AS {side}"
        )
        pairs = lookup_join(pairs, records, [f"id_{side}"], "inner", spread_like=ids)
    return pairs.select("a", "b")


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair's ids, its comparison level per field, and the values both records share."""
    return pairs.select(
        "is_random",
        *[F.col(f"{side}.patient_id").alias(f"patient_id_{side}") for side in "ab"],
        *[_compare_field(field).alias(field) for field in FIELDS],
        *[
            expr(f"if(a.{name} = b.{name}, a.{name}, NULL) AS same_{name}")
            for name in FIELDS
        ],
    )


def _with_rarity(pairs: DataFrame, patients: DataFrame) -> DataFrame:
    """Replace each pair's shared values with their total `rarity` (term frequency adjustment).

    A value's rarity is the negative log probability that another record has the same value.
    """
    non_null_counts = patients.agg(*map(count, FIELDS)).first()
    for field, total in zip(FIELDS, non_null_counts):
        join_key = f"same_{field}"
        rarity = expr(
            f"float(ln({total} / greatest(count(*) - 1, 1))) AS {field}_rarity"
        )
        rarity_lookup = patients.groupBy(F.col(field).alias(join_key)).agg(rarity)
        pairs = lookup_join(pairs, rarity_lookup, [join_key]).drop(join_key)
    total_rarity_sql = " + ".join(
        f"zeroifnull(double({field}_rarity))" for field in FIELDS
    )
    id_cols = ["patient_id_a", "patient_id_b"]
    return pairs.selectExpr(
        "is_random", *id_cols, *FIELDS, f"{total_rarity_sql} AS rarity"
    )


def _compare_field(field: str) -> Column:
    a, b = f"a.{field}", f"b.{field}"
    if field == "dob":
        day_month_swapped = f"concat(left({a}, 5), right({a}, 2), substr({a}, 5, 3))"
        is_close = f"levenshtein({a}, {b}, 1) = 1 OR {day_month_swapped} = {b}"
    else:
        # Allow one edit per three characters, so a transposition in a short name counts as close.
        is_close = f"levenshtein({a}, {b}, 3) BETWEEN 1 AND (length({a}) + length({b}) + 3) div 6"
        is_close += f" OR {distinct_letters_sql(a)} = {distinct_letters_sql(b)}"
    return expr(
        f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN {MISSING} WHEN {a} = {b} THEN {SAME}"
        f" WHEN {is_close} THEN {CLOSE} ELSE {DIFFERENT} END"
    )


def _fit_match_model(
    patterns: np.ndarray, num_records: int, iterations: int = 200
) -> MatchModel:
    """Fit the model to rows of (is_random, one comparison level per field, rarity, pair count)."""
    patterns = patterns.reshape(-1, len(FIELDS) + 3)
    is_random = patterns[:, 0] == 1
    rarity = patterns[:, -2]
    pair_counts = patterns[:, -1]
    one_hot_levels = np.eye(len(COMPARISON_LEVELS))[patterns[:, 1:-2].astype(int)]
    total_pairs = max(num_records * (num_records - 1) / 2, 1)

    def estimate_log_probs(
        counts: np.ndarray, pseudocounts: tuple[float, float, float]
    ) -> np.ndarray:
        """Return smoothed log probabilities per level. 'missing' is uninformative and gets zero."""
        smoothed = (
            np.einsum("p,pfo->fo", counts, one_hot_levels)[:, DIFFERENT:] + pseudocounts
        )
        return np.pad(
            np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), ((0, 0), (1, 0))
        )

    log_u = estimate_log_probs(pair_counts * is_random, pseudocounts=(20, 0.5, 0.5))
    log_u[:, SAME] = 0

    # Initialize EM assuming that 5% of records have a duplicate and that duplicates mostly agree.
    matches = np.zeros_like(pair_counts)
    total_matches = num_records / 20
    for _ in range(iterations):
        prior = float(
            np.log((total_matches + 0.5) / (max(total_pairs - total_matches, 0) + 0.5))
        )
        model = MatchModel(
            prior, estimate_log_probs(matches, pseudocounts=(1, 1, 8)) - log_u
        )
        log_odds = (
            model.prior + rarity + np.einsum("pfo,fo->p", one_hot_levels, model.weights)
        )
        matches = pair_counts * ~is_random / (1 + np.exp(-log_odds))
        total_matches = matches.sum()
    return model
