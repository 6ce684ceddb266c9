"""Approximate and iterative jobs match brute-force results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.comparing import query_rows, collect_sorted_rows
from tests.extracts import add_ingestion_metadata, write_extract
from wardline.models.bootstrap import readmission_rate_bootstrap
from wardline.quality.profiles import approx_hot_keys
from wardline.reports.capacity import approx_distinct_patients
from wardline.reports.costs import COST_SKETCH_SIZE, approx_cost_percentiles
from wardline.reports.flows import hospital_flow_rank


def test_distinct_patient_counts_are_within_tolerance_at_every_cube_level(
    spark, any_extract
):
    expected = query_rows(
        """
        SELECT hospital_id, date_trunc('month', admission_date)::DATE AS month,
            count(*), count(DISTINCT patient_id)
        FROM visits
        WHERE hospital_id IS NOT NULL AND patient_id IS NOT NULL AND admission_date IS NOT NULL
        GROUP BY CUBE (hospital_id, month) HAVING count(*) > 0
        """,
        any_extract,
    )
    estimates = collect_sorted_rows(approx_distinct_patients(spark, any_extract))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(estimates, expected):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_cost_percentiles_are_observed_values_within_rank_error(spark, any_extract):
    costs_by_hospital = dict(
        query_rows(
            "SELECT hospital_id, list(cost ORDER BY cost) FROM visits"
            " WHERE cost IS NOT NULL GROUP BY ALL",
            any_extract,
        )
    )
    estimates = collect_sorted_rows(approx_cost_percentiles(spark, any_extract))
    assert {row[0]: row[1] for row in estimates} == {
        key: len(costs) for key, costs in costs_by_hospital.items()
    }
    for hospital_id, count, *percentiles in estimates:
        for quantile, cost in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(costs_by_hospital[hospital_id], cost) + 1
            max_rank = bisect_right(costs_by_hospital[hospital_id], cost)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_cost_percentiles_are_within_tolerance_beyond_sketch_capacity(spark, tmp_path):
    count = 8 * COST_SKETCH_SIZE
    costs = np.random.default_rng(0).permutation(count) + 1
    visits = [(f"V{cost}", "P1", "H1", None, None, None, str(cost)) for cost in costs]
    extract = write_extract(
        tmp_path, files_per_table=4, visit_raw=add_ingestion_metadata(visits)
    )
    ((_, cost_count, *percentiles),) = collect_sorted_rows(
        approx_cost_percentiles(spark, extract)
    )
    expected = [quantile * count for quantile in (0.5, 0.9, 0.99)]
    assert cost_count == count
    assert list(map(float, percentiles)) == pytest.approx(expected, abs=0.001 * count)


@pytest.mark.parametrize("share", [0.002, 0.05])
def test_finds_all_hot_keys_with_exact_counts(spark, any_extract, share):
    expected = query_rows(
        f"""
        SELECT name, value, count(*)
        FROM visit_raw UNPIVOT INCLUDE NULLS (
            value FOR name IN (visit_id, patient_id, hospital_id, diagnosis_code)
        )
        GROUP BY ALL HAVING count(*) >= {share} * (SELECT count(*) FROM visit_raw)
        """,
        any_extract,
    )
    assert collect_sorted_rows(approx_hot_keys(spark, any_extract, share)) == expected


def test_flow_rank_satisfies_pagerank_equations(spark, any_extract):
    hospital_ids = [
        hospital_id
        for (hospital_id,) in query_rows(
            "SELECT DISTINCT hospital_id FROM visits", any_extract
        )
    ]
    hospital_ids = [
        hospital_id for hospital_id in hospital_ids if hospital_id is not None
    ]
    flow_counts = np.zeros((len(hospital_ids), len(hospital_ids)))
    for source, target, count in query_rows(
        """
        SELECT a.hospital_id, b.hospital_id, count(*)
        FROM visits AS a JOIN visits AS b
            ON a.patient_id IS NOT DISTINCT FROM b.patient_id AND b.place = a.place + 1
        WHERE b.flag = 1 AND a.hospital_id <> b.hospital_id GROUP BY ALL
        """,
        any_extract,
    ):
        flow_counts[hospital_ids.index(source), hospital_ids.index(target)] = count

    actual = collect_sorted_rows(hospital_flow_rank(spark, any_extract))
    assert [row[:3] for row in actual] == list(
        zip(hospital_ids, flow_counts.sum(0), flow_counts.sum(1))
    )
    scores = np.array([row[3] for row in actual])
    edge_weights = np.where(flow_counts.sum(1, keepdims=True) > 0, flow_counts, 1)
    incoming_rank = scores @ (edge_weights / edge_weights.sum(1, keepdims=True))
    assert scores * len(scores) == pytest.approx(
        0.15 + 0.85 * incoming_rank * len(scores), rel=1e-10
    )


def test_bootstrap_standard_errors_match_sandwich_estimator(spark, any_extract):
    expected = query_rows(
        """
        SELECT hospital_id, count(*), sum(n)::BIGINT, any_value(rate),
            sqrt(sum((flagged - rate * n) ** 2)) / sum(n), max(n) / sum(n)
        FROM (
            SELECT hospital_id, count(*) AS n, sum(flag) AS flagged,
                sum(sum(flag)) OVER hospital / sum(count(*)) OVER hospital AS rate
            FROM visits WHERE hospital_id IS NOT NULL
            GROUP BY hospital_id, patient_id WINDOW hospital AS (PARTITION BY hospital_id)
        )
        GROUP BY hospital_id
        """,
        any_extract,
    )
    actual = collect_sorted_rows(readmission_rate_bootstrap(spark, any_extract))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for (*_, std_error), (
        _,
        n_patients,
        _,
        _,
        expected_std_error,
        max_patient_share,
    ) in zip(actual, expected):
        assert 0 <= std_error <= 1
        if n_patients >= 100 and max_patient_share <= 0.05:
            assert std_error == pytest.approx(expected_std_error, rel=0.3)


def test_bootstrap_is_deterministic(spark, awkward_extract):
    first_run, second_run = (
        collect_sorted_rows(readmission_rate_bootstrap(spark, awkward_extract))
        for _ in range(2)
    )
    assert first_run == second_run
