"""Patient history features for model training are computed in a single pass over the timelines."""

from tests.comparing import collect_sorted_rows
from tests.conftest import LARGE_INPUT_CONF
from tests.shuffles import record_writes
from wardline.core.timelines import Timelines
from wardline.models.training import stays_with_history
from wardline.operators.sizing import BROADCAST_BYTES, materialize
from wardline.session import scoped_settings


def test_only_hot_key_visits_are_materialized_between_scans(spark, monkeypatch):
    visits_df = materialize(
        spark.range(0, 400, 1, 1).selectExpr(
            "string(id) AS visit_id",
            "string(if(id % 4 = 0, -1, id % 101)) AS patient_id",
            "DATE '2023-01-01' + int(id * id % 97) AS admission_date",
            "admission_date + 2 AS discharge_date",
            "'H1' AS hospital_id",
            "'D1' AS diagnosis_code",
            "1 AS cost",
        )
    )
    expected = collect_sorted_rows(stays_with_history(Timelines(visits_df, visits_df)))
    written_dfs = record_writes(monkeypatch, spark)
    with scoped_settings(spark, LARGE_INPUT_CONF):
        assert (
            collect_sorted_rows(stays_with_history(Timelines(visits_df, visits_df)))
            == expected
        )
    assert {df.count() for df in written_dfs} == {100}


def test_visits_of_excluded_placeholder_id_are_not_materialized(spark, monkeypatch):
    visits_df = materialize(
        spark.range(0, 400, 1, 1).selectExpr(
            "string(id) AS visit_id",
            "string(CASE WHEN id < 200 THEN -1 WHEN id < 300 THEN id % 40 END) AS patient_id",
            "DATE '2023-01-01' + int(id * id % 97) AS admission_date",
            "admission_date + 2 AS discharge_date",
            "'H1' AS hospital_id",
            "'D1' AS diagnosis_code",
            "1 AS cost",
        )
    )
    expected = collect_sorted_rows(
        stays_with_history(Timelines(visits_df.filter("patient_id <> '-1'")))
    )
    written_dfs = record_writes(monkeypatch, spark)
    with scoped_settings(spark, {**LARGE_INPUT_CONF, BROADCAST_BYTES: "100000"}):
        patient_timelines = Timelines(visits_df.distinct(), visits_df).of_people()
        assert collect_sorted_rows(stays_with_history(patient_timelines)) == expected
    assert not any("visit_id" in df.columns for df in written_dfs)
