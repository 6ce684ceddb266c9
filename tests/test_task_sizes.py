"""Test that high-cardinality aggregations scale their task count with input size."""

import pytest

from tests.comparing import assert_matches_sql_definition
from tests.shuffles import record_writes, get_planned_shuffles
from wardline.feeds import VISIT
from wardline.jobs import JOBS
from wardline.operators import sizing
from wardline.session import scoped_settings
from wardline.sources.datasets import open_dataset


@pytest.mark.parametrize(
    "name",
    [
        "care_episodes",
        "raw_column_profile",
        "visit_quarantine",
    ],
)
def test_tasks_scale_with_input_size(
    spark, awkward_extract, large_input_plans, monkeypatch, name
):
    input_bytes = sizing.input_bytes(open_dataset(spark, awkward_extract).raw(VISIT))
    written_dfs = record_writes(monkeypatch, spark)
    with scoped_settings(spark, {sizing.TASK_BYTES: str(input_bytes // 13 + 1)}):
        result = JOBS[name](spark, awkward_extract)
        assert 13 in [
            shuffle.tasks
            for df in (*written_dfs, result)
            for shuffle in get_planned_shuffles(df)
        ]
        assert_matches_sql_definition(result, JOBS[name], awkward_extract)
