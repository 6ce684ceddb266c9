"""Test jobs on small inputs with hand-calculated results. All records are synthetic."""

import math
from datetime import date, timedelta

import pytest

from tests.comparing import collect_sorted_rows
from tests.extracts import add_ingestion_metadata, write_extract
from wardline.jobs import JOBS
from wardline.models.risk import MODEL_NAME
from wardline.models.training import StayModel, list_saved_versions
from wardline.operators.reshaping import empty_dataframe
from wardline.sources.datasets import Extract
from wardline.sources.warehouse import Warehouse

MONDAY = date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, stays=(), **tables):
        visits = add_ingestion_metadata(
            [(f"V{index:04}", *stay) for index, stay in enumerate(stays)]
        )
        return JOBS[name](spark, write_extract(tmp_path, visit_raw=visits, **tables))

    return run_job


def make_stay(patient_id, day_offset, days=1, hospital="H1", code="D1", cost=10):
    admitted = MONDAY + timedelta(day_offset)
    return (
        patient_id,
        hospital,
        str(admitted),
        str(admitted + timedelta(days)),
        code,
        str(cost),
    )


PLACEHOLDER_STAYS = [
    make_stay("P0", 2 * index, code=f"D{index % 2 + 1}") for index in range(151)
]


def test_diagnosis_pairs_exclude_placeholder_patient_ids(run):
    stays = [
        make_stay("A", 0),
        make_stay("A", 5, code="D2"),
        make_stay("A", 9, code="D2"),
        make_stay("A", 99),
    ]
    stays += [
        make_stay("B", 0),
        make_stay("B", 5),
        make_stay(None, 0),
        make_stay(None, 5),
        *PLACEHOLDER_STAYS,
    ]
    diagnoses = add_ingestion_metadata([("D1", "Ache"), ("D2", "Burn")])
    assert collect_sorted_rows(
        run("readmission_diagnosis_pairs", stays, diagnosis_raw=diagnoses)
    ) == [
        ("Ache", "Ache", 1, 0.5, 1.5),
        ("Ache", "Burn", 1, 0.5, 0.75),
        ("Burn", "Burn", 1, 1.0, 1.5),
    ]


def test_flagged_visits_are_classified_by_first_matching_cause(run):
    stays = [
        make_stay("double", 0),
        make_stay("double", 0),
        make_stay("open", 0, days=400),
        make_stay("open", 9),
    ]
    stays += [
        make_stay("moved", 0, hospital="H2"),
        make_stay("moved", 1),
        make_stay("back", 0),
        make_stay("back", 31),
    ]
    stays += [
        make_stay("within", 0, days=5),
        make_stay("within", 2),
        *PLACEHOLDER_STAYS,
    ]
    assert collect_sorted_rows(run("readmission_artifacts", stays)) == [
        ("H1", 160, 155, 150, 1, 1, 1, 1, 1, 0.969, 0.111),
        ("H2", 1, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    ]


def test_k_anonymity_counts_duplicate_patients_as_one_person(run):
    duplicates = [
        (f"S{n}", "Ana", "Berg", "F", "1980-01-01", "Oakby") for n in range(5)
    ]
    same_year = [
        (f"F{n}", f"Bo{n}", f"Li{n}", "M", "1970-01-01", "Oakby") for n in range(5)
    ]
    same_decade = [
        (f"Y{n}", f"Cy{n}", f"Ng{n}", "M", f"196{n}-01-01", "Oakby") for n in range(5)
    ]
    patients = duplicates + same_year + same_decade
    stays = [make_stay(patient[0], 0) for patient in patients]
    anonymized_df = run(
        "k_anonymous_visits", stays, patient_raw=add_ingestion_metadata(patients)
    )
    assert collect_sorted_rows(
        anonymized_df.groupBy(*anonymized_df.columns[-5:]).count()
    ) == [
        ("decade", "M", 1960, None, "Oakby", 5),
        ("full", "M", 1970, 1970, "Oakby", 5),
        ("none", None, None, None, None, 5),
    ]


def test_control_chart_cusum_accumulates_and_is_floored_at_zero(run):
    # Half of the stays with complete follow-up lead to a readmission, all of them at H1.
    stays = [make_stay(f"A{n}", day) for n in range(30) for day in (0, 25)]
    stays += [make_stay(f"B{n}", 0, hospital="H2") for n in range(30)]
    chart_df = run(
        "readmission_control_chart", [*stays, make_stay("last", 40), *PLACEHOLDER_STAYS]
    )
    expected_score = pytest.approx(30 * math.log(1.5 / 1.25), abs=1e-6)
    assert collect_sorted_rows(chart_df) == [
        ("H1", MONDAY, 30, 30, 15, expected_score, True),
        ("H2", MONDAY, 30, 0, 15, 0, False),
    ]


def test_rate_change_decomposes_into_case_mix_and_care_effects(run):
    # D1 goes from 1/2 of visits at a readmission rate of 1/2 to 3/4 at 2/3. D2 has no readmissions.
    before = [
        make_stay("A", 0),
        make_stay("A", 5),
        make_stay("B", 0, code="D2"),
        make_stay("C", 0, code="D2"),
    ]
    after = [
        make_stay("D", 400),
        make_stay("D", 405),
        make_stay("D", 410),
        make_stay("E", 400, code="D2"),
    ]
    (row,) = run("rate_change_attribution", before + after).collect()
    assert row[:4] == ("H1", 2025, 4, 4)
    assert row[4:] == pytest.approx((1 / 4, 1 / 2, 7 / 48, 5 / 48))


def test_orphan_keys_map_to_canonical_dimension_key(run):
    hospital_ids = ["H1", " h1", " h1", "H1 ", "H9", None]
    stays = [
        make_stay(None, 0, hospital=hospital_id, code=None)
        for hospital_id in hospital_ids
    ]
    hospitals = add_ingestion_metadata(
        [(key, "North", "Oakby", "9") for key in (" H1", "H1", "h1")]
    )
    assert collect_sorted_rows(
        run("orphan_key_repairs", stays, hospital_raw=hospitals)
    ) == [
        ("hospital", " h1", "H1", 2, 20),
        ("hospital", "H1 ", "H1", 1, 10),
    ]


def test_calibration_uses_saved_model_on_stays_with_complete_follow_up(
    spark, run, monkeypatch
):
    warehouse = Warehouse.temporary(spark)
    monkeypatch.setattr(Extract, "warehouse", warehouse)
    effects_df = empty_dataframe(
        spark, {"feature": "string", "code": "string", "effect": "double"}
    )
    StayModel(effects_df, math.log(1 / 3), {"male": 0.0}).save(warehouse, MODEL_NAME)
    saved_versions = list_saved_versions(warehouse, MODEL_NAME)

    stays = [
        make_stay("A", 0),
        make_stay("A", 5),
        make_stay("B", 69),
        make_stay("C", 70),
        make_stay("D", 100),
    ]
    calibration_df = run("risk_model_calibration", stays)
    assert collect_sorted_rows(calibration_df, "stays", "readmitted", "mean_risk") == [
        (3, 1, pytest.approx(0.25))
    ]
    assert list_saved_versions(warehouse, MODEL_NAME) == saved_versions
