"""Test the scans and join strategies in query plans, and the sort order of reports."""

import re

import pytest

from wardline.operators import sizing
from wardline.reports import kpi_reports
from wardline.session import scoped_settings
from wardline.sources.datasets import open_dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_kpi_plan_has_no_patient_scan_or_python_udfs(spark, sample_extract, plan_of):
    plan = plan_of(open_dataset(spark, sample_extract).compute_kpi())
    assert not re.search("patient_raw|bed_count|Python|Cartesian|NestedLoop", plan)


def test_dimension_is_broadcast_only_below_size_threshold(
    spark, sample_extract, plan_of
):
    settings = {
        sizing.SMALL_INPUT_BYTES: "-1",
        sizing.BROADCAST_BYTES: "100000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        plan = plan_of(open_dataset(spark, sample_extract).fact())
    joins = re.findall(r"^\(\d+\) (\w+Join)", plan, re.MULTILINE)
    assert joins == ["SortMergeJoin", "BroadcastHashJoin", "BroadcastHashJoin"]


@pytest.mark.parametrize(
    "report, measure",
    [
        (kpi_reports.hospitals_by_readmission_rate, "readmission_rate"),
        (kpi_reports.readmissions_by_diagnosis, "readm"),
        (kpi_reports.readmissions_by_category, "readm"),
        (kpi_reports.worst_hospitals_for_category, "readmission_rate"),
        (kpi_reports.hospital_spend_by_category, "total_cost"),
    ],
)
def test_reports_are_sorted_descending_with_nulls_last(
    spark, awkward_extract, report, measure
):
    values = [row[measure] for row in report(spark, awkward_extract).collect()]
    assert len(set(values)) > 1
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )
