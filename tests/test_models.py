"""Test the ML models against holdout data and brute-force reference implementations."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparing import query_rows, query_pandas, collect_sorted_rows
from tests.extracts import add_ingestion_metadata, utc, write_extract
from wardline.models.forecast import weekly_admission_forecast
from wardline.models.hospital_effects import risk_standardized_rates
from wardline.models.nowcast import admission_nowcast
from wardline.models.pricing import visit_cost_model
from wardline.models.risk import (
    compute_calibration,
    readmission_risk_factors,
    readmission_risk_model,
    risk_model_calibration,
)
from wardline.models.segments import patient_segments

STAYS_SQL = """
    SELECT *, coalesce(lead(flag) OVER (PARTITION BY patient_id ORDER BY place), 0) AS label
    FROM visits
"""


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def scored_stays(spark, extract):
    stays = query_pandas(
        f"""
        SELECT visit_id, if(discharge_date < '2024-07-01', 'train', 'test') AS split, label,
            diagnosis_code
        FROM ({STAYS_SQL})
        WHERE COLUMNS(['visit_id', 'patient_id', 'admission_date', 'discharge_date']) IS NOT NULL
        """,
        extract,
    )
    scores = readmission_risk_model(spark, extract).toPandas()
    merged = stays.merge(scores, on=["visit_id", "split", "label"], validate="1:1")
    assert len(merged) == len(stays) == len(scores)
    assert merged.risk.between(0, 1).all()
    return merged


def priced_visits(spark, extract):
    expected = query_rows(
        """
        SELECT visit_id,
            CASE WHEN coalesce(cost, 0) <= 0 THEN 'unpriced'
                WHEN admission_date < '2024-07-01' THEN 'train' ELSE 'test' END,
            cost
        FROM visits WHERE visit_id IS NOT NULL AND admission_date IS NOT NULL
        """,
        extract,
    )
    predictions_df = visit_cost_model(spark, extract)
    assert collect_sorted_rows(predictions_df, "visit_id", "split", "cost") == expected
    predictions = predictions_df.toPandas().astype({"cost": float})
    assert (
        np.isfinite(predictions.predicted_cost) & (predictions.predicted_cost > 0)
    ).all()
    return predictions


def test_risk_model_beats_diagnosis_mean_baseline_on_holdout(spark, sample_extract):
    stays = scored_stays(spark, sample_extract).fillna({"diagnosis_code": "none"})
    train = stays[stays.split == "train"]
    test = stays[stays.split == "test"]
    diagnosis_rates = test.diagnosis_code.map(
        train.groupby("diagnosis_code").label.mean()
    )
    baseline_auc = area_under_roc(
        test.label, diagnosis_rates.fillna(train.label.mean())
    )
    assert area_under_roc(test.label, test.risk) >= baseline_auc + 0.03


def test_cost_model_beats_median_baseline_on_holdout(spark, sample_extract):
    visits = priced_visits(spark, sample_extract)
    test = visits[visits.split == "test"]
    median = visits[visits.split == "train"].cost.median()
    error = np.abs(np.log(test.predicted_cost / test.cost)).mean()
    assert error <= 0.7 * np.abs(np.log(median / test.cost)).mean()


@pytest.mark.parametrize("check", [scored_stays, priced_visits])
@pytest.mark.parametrize("extract", ["awkward_extract", "empty_extract"])
def test_models_score_every_row(spark, request, check, extract):
    check(spark, request.getfixturevalue(extract))


@pytest.mark.parametrize("extract", ["sample_extract", "awkward_extract"])
def test_risk_factors_match_maximum_likelihood_fit(spark, request, extract):
    extract = request.getfixturevalue(extract)
    cases = query_pandas(
        f"""
        SELECT label, 1 AS intercept, (admission_date - dob) / 3652.5 AS age_decades,
            if(gender = 'M', 1, 0) AS male, ln(1 + (discharge_date - admission_date)) AS log_stay,
            ln(place) AS log_earlier_visits
        FROM ({STAYS_SQL}) WHERE dob <= admission_date AND admission_date <= discharge_date
        """,
        extract,
    )
    labels = cases.pop("label").to_numpy(float)
    features = cases.to_numpy(float)
    weights = np.zeros(cases.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))

    factors = readmission_risk_factors(spark, extract).collect()
    assert {row.cases for row in factors} == {len(cases)}
    odds_ratios = {row.term: row.odds_ratio for row in factors}
    assert odds_ratios == pytest.approx(
        dict(zip(cases.columns, np.exp(weights))), rel=1e-8
    )


def test_odds_ratios_are_null_for_empty_input(spark, empty_extract):
    factors = collect_sorted_rows(
        readmission_risk_factors(spark, empty_extract), "odds_ratio", "cases"
    )
    assert factors == [(None, 0)] * 5


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, any_extract):
    segments_df = patient_segments(spark, any_extract)
    assert collect_sorted_rows(segments_df, *segments_df.columns[:4]) == query_rows(
        "SELECT patient_id, count(*), sum(flag)::BIGINT, coalesce(sum(cost), 0) FROM visits"
        " WHERE patient_id IS NOT NULL GROUP BY ALL",
        any_extract,
    )
    patients = segments_df.toPandas().set_index("patient_id")
    if patients.empty:
        return
    segment = patients.pop("segment")
    features = np.log1p(patients.astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(features)), segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_errors <= squared_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert squared_errors.sum() <= 0.4 * (features**2).to_numpy().sum()


def test_forecast_beats_naive_last_week_baseline(spark, any_extract):
    weekly = query_rows(
        """
        SELECT hospital_id, date_trunc('week', admission_date)::DATE, count(*) FROM visits
        WHERE hospital_id IS NOT NULL AND admission_date IS NOT NULL GROUP BY ALL
        """,
        any_extract,
    )
    start = date(2024, 9, 2)
    counts = {(hospital, week): n for hospital, week, n in weekly}
    hospitals = sorted({hospital for hospital, week in counts if week < start})
    keys = [
        (hospital, start + timedelta(weeks=n))
        for hospital in hospitals
        for n in range(8)
    ]

    forecasts = collect_sorted_rows(weekly_admission_forecast(spark, any_extract))
    assert [row[:3] for row in forecasts] == [
        (*key, counts.get(key, 0)) for key in keys
    ]
    assert all(0 <= row[3] < np.inf for row in forecasts)
    if sum(counts.values()) > 10_000:
        last_week = start - timedelta(weeks=1)
        naive_error = sum(
            abs(counts.get((row[0], last_week), 0) - row[2]) for row in forecasts
        )
        assert sum(abs(row[3] - row[2]) for row in forecasts) < naive_error


def test_standardized_rates_separate_hospital_effect_from_case_mix(spark, tmp_path):
    # Synthetic hospitals: (stay count, share of high-risk diagnoses, effect in log odds).
    hospitals = {f"plain {n}": (500, 0.3, 0) for n in range(8)}
    hospitals |= {
        "bad": (1500, 0.3, 1),
        "good": (1500, 0.3, -1),
        "sick": (1500, 0.9, 0),
    }
    hospitals["tiny"] = (3, 0, 9)
    rng, visits = np.random.default_rng(0), []
    for hospital, (stay_count, high_risk_share, effect) in hospitals.items():
        for _ in range(stay_count):
            patient_id = f"P{len(visits)}"
            is_high_risk = rng.random() < high_risk_share
            code = "risky" if is_high_risk else "mild"
            visits.append(
                (None, patient_id, hospital, "2024-01-01", "2024-01-03", code, "1")
            )
            if rng.random() < 1 / (1 + np.exp(2 - 1.5 * is_high_risk - effect)):
                visits.append((None, patient_id, None, "2024-01-20", None, None, None))
    visits.append((None, None, None, "2024-12-31", None, None, None))
    visits.append((None, "late", "bad", "2024-12-30", "2024-12-31", None, None))

    extract = write_extract(tmp_path, visit_raw=add_ingestion_metadata(visits))
    rates = risk_standardized_rates(spark, extract).toPandas().set_index("hospital_id")
    assert rates.stays.to_dict() == {
        name: count for name, (count, _, _) in hospitals.items()
    }
    verdicts = rates.verdict[["bad", "good", "sick", "tiny"]]
    assert list(verdicts) == ["worse", "better", "no different", "no different"]
    assert rates.observed_rate["sick"] > 1.3 * rates.standardized_rate["sick"]
    assert rates.observed_rate["tiny"] == 1 and rates.standardized_rate["tiny"] < 0.5
    assert (rates.rate_high - rates.rate_low).idxmax() == "tiny"


@pytest.mark.parametrize("extract", ["awkward_extract", "empty_extract"])
def test_standardized_rates_are_within_interval_bounds(spark, request, extract):
    rates = risk_standardized_rates(spark, request.getfixturevalue(extract)).toPandas()
    assert rates.standardized_rate.between(rates.rate_low, rates.rate_high).all()
    assert rates.reliability.between(0, 1).all()


def test_calibration_matches_pandas_reference(spark):
    rng = np.random.default_rng(1)
    scores = pd.DataFrame({"split": "test", "risk": rng.integers(0, 257, 2000) / 256})
    scores["label"] = (rng.random(2000) < scores.risk).astype(int)
    single_class = pd.DataFrame({"split": "train", "risk": [0.25, 0.25], "label": 0})
    result = compute_calibration(
        spark.createDataFrame(pd.concat([scores, single_class]))
    )
    assert collect_sorted_rows(result.where("split = 'train'")) == [
        ("train", 1, 2, 0, 0.25, 0, None, None)
    ]

    deciles = result.where("split = 'test'").toPandas().set_index("tenth").sort_index()
    expected = scores.groupby(
        (scores.risk.rank(method="min", ascending=False) - 1) // 200
    )
    assert list(deciles.stays) == list(expected.size())
    assert list(deciles.mean_risk) == pytest.approx(list(expected.risk.mean()))
    assert list(deciles.observed_rate) == pytest.approx(list(expected.label.mean()))
    cumulative_recall = expected.label.sum().cumsum() / scores.label.sum()
    assert list(deciles.captured) == pytest.approx(list(cumulative_recall))
    assert list(deciles.auc) == pytest.approx(
        [area_under_roc(scores.label, scores.risk)] * 10
    )


def test_risk_model_is_calibrated_on_holdout(spark, sample_extract):
    deciles = (
        risk_model_calibration(spark, sample_extract).where("split = 'test'").toPandas()
    )
    assert sorted(deciles.tenth) == list(range(1, 11))
    assert (deciles.mean_risk - deciles.observed_rate).abs().mean() < 0.05


def test_nowcast_beats_unadjusted_counts(spark, sample_extract):
    nowcast = admission_nowcast(spark, sample_extract).toPandas()
    for df in (nowcast, nowcast.groupby("week_start").sum(numeric_only=True)):
        errors = df[["estimated_visits", "known_visits"]].sub(
            df.visits_known_now, axis=0
        )
        assert (errors.estimated_visits**2).sum() < 0.5 * (errors.known_visits**2).sum()


def test_nowcast_is_exact_for_constant_volume_and_lag_distribution(spark, tmp_path):
    # Of four admissions per week, two are ingested that week, one a week late and one 3 weeks late.
    rows = []
    for weeks_ago in range(20):
        admitted = utc(2024, 6, 24) - timedelta(weeks=weeks_ago)
        for lag in (0, 0, 1, 3):
            visit = (
                f"V{len(rows)}",
                None,
                "H1",
                str(admitted.date()),
                None,
                None,
                None,
            )
            rows += add_ingestion_metadata(
                [visit, visit], len(rows), admitted + timedelta(weeks=lag, days=6)
            )
    rows += add_ingestion_metadata(
        [(None, None, "H1", "2024-06-25", None, None, None)], -1, utc(2024, 6, 26)
    )
    rows += add_ingestion_metadata(
        [("V", None, "H1", "unknown", None, None, None)], -2, utc(2024, 6, 26)
    )

    nowcast = admission_nowcast(spark, write_extract(tmp_path, visit_raw=rows), weeks=4)
    assert [row[1:] for row in collect_sorted_rows(nowcast)] == [
        (
            date(2024, 6, day),
            known_visits,
            pytest.approx(known_visits / 4),
            pytest.approx(4),
            4,
        )
        for day, known_visits in [(3, 4), (10, 3), (17, 3), (24, 2)]
    ]


@pytest.mark.parametrize("extract", ["awkward_extract", "empty_extract"])
def test_nowcast_is_at_least_the_ingested_count(spark, request, extract):
    nowcast = admission_nowcast(spark, request.getfixturevalue(extract)).toPandas()
    assert nowcast.estimated_visits.between(
        nowcast.known_visits, np.inf, inclusive="left"
    ).all()
    assert nowcast.completeness.between(0, 1).all()
