"""Test which columns the k-anonymous release writes to intermediate storage."""

from tests.shuffles import record_writes
from wardline.quality.privacy import k_anonymous_visits


def test_no_visit_id_or_exact_date_is_stored(spark, empty_extract, monkeypatch):
    written_dfs = record_writes(monkeypatch, spark)
    k_anonymous_visits(spark, empty_extract)
    columns = {name for df in written_dfs for name in df.columns}
    assert "cost" in columns and not columns & {
        "visit_id",
        "dob",
        "admission_date",
        "discharge_date",
    }
