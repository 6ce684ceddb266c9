"""Shuffles and materialization when building KPIs from a large fact table. All visits are synthetic."""

from tests.comparing import collect_sorted_rows
from tests.shuffles import record_writes, get_planned_shuffles
from wardline.core.kpi import build_kpi_from_fact
from wardline.operators import sizing
from wardline.session import scoped_settings


def test_timeline_shuffle_excludes_name_and_cost_columns(spark, monkeypatch):
    fact_df = sizing.materialize(
        spark.range(0, 900, 1, 1).selectExpr(
            "if(id % 3 = 0, string(id), NULL) AS visit_id",
            "nullif(string(if(id % 4 = 0, -1, id % 83)), '7') AS patient_id",
            "DATE '2023-01-01' + nullif(pmod(hash(id, 1), 4), 3) * 40 AS admission_date",
            "admission_date + nullif(pmod(hash(id, 2), 3), 2) * 15 AS discharge_date",
            "string(nullif(pmod(hash(id, 3), 3), 0)) AS hospital_id",
            "string(nullif(pmod(hash(id, 4), 2), 0)) AS diagnosis_code",
            "cast(nullif(pmod(hash(id, 5), 3), 0) AS decimal(18,2)) AS cost",
            "if(id % 5 = 0, NULL, 'North') AS hospital_name",
            "if(id % 7 < 3, NULL, 'Flu') AS diagnosis_desc",
        )
    )
    expected = collect_sorted_rows(build_kpi_from_fact(fact_df, fact_df))
    written_dfs = record_writes(monkeypatch, spark)
    with scoped_settings(
        spark, {sizing.SMALL_INPUT_BYTES: "-1", sizing.MIN_TASK_ROWS: "50"}
    ):
        kpi_df = build_kpi_from_fact(fact_df, fact_df)
        (patient_shuffle_cols,) = [
            shuffle.columns
            for shuffle in get_planned_shuffles(kpi_df)
            if "visit_id" in shuffle.columns
        ]
        assert collect_sorted_rows(kpi_df) == expected
    assert not {"hospital_name", "diagnosis_desc", "cost"} & patient_shuffle_cols
    assert max(df.count() for df in written_dfs) == 225
