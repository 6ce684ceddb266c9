"""Test joining patient attributes to timelines. All records are synthetic."""

from tests.comparing import collect_sorted_rows
from tests.shuffles import record_writes, get_planned_shuffles
from wardline.core.timelines import Timelines
from wardline.models.training import ATTRIBUTES, stays_with_history
from wardline.sources.datasets import open_dataset


def test_attribute_join_reuses_history_shuffle(
    spark, awkward_extract, monkeypatch, request
):
    dataset = open_dataset(spark, awkward_extract)
    prejoined_df = stays_with_history(
        Timelines(dataset.visits(*ATTRIBUTES), ties=ATTRIBUTES)
    )
    expected = collect_sorted_rows(prejoined_df)
    request.getfixturevalue("large_input_plans")
    written_dfs = record_writes(monkeypatch, spark)
    stays_df = stays_with_history(dataset.timelines(*ATTRIBUTES))
    shuffle_columns = [
        shuffle.columns
        for df in (*written_dfs, stays_df)
        for shuffle in get_planned_shuffles(df)
    ]
    assert not any({"visit_id", "dob"} <= columns for columns in shuffle_columns)
    assert collect_sorted_rows(stays_df, *prejoined_df.columns) == expected
