"""Materialized rows are flagged without shuffling their payload, and are stored compactly."""

from pathlib import Path
from urllib.parse import urlparse

from tests.comparing import collect_sorted_rows
from tests.shuffles import record_writes, get_planned_shuffles
from wardline.feeds import NAME_DIGEST
from wardline.operators.lookups import flag_rows_by_position
from wardline.operators.sizing import materialize


def test_flagging_shuffles_only_keys_and_row_positions(spark, monkeypatch):
    range_df = spark.range(0, 500, 1, 3)
    input_df = materialize(
        range_df.selectExpr("nullif(id % 7, 0) AS key", "id div 2 AS payload")
    )
    keys_df = spark.range(0, 7, 2).toDF("key").hint("merge")
    written_dfs = record_writes(monkeypatch, spark)
    position_cols = ("_metadata.file_path", "_metadata.row_index")
    flagged_df = flag_rows_by_position(
        input_df, "chosen", lambda df: df.join(keys_df, "key"), ["key"], position_cols
    )
    shuffled_cols = {
        name
        for df in (*written_dfs, flagged_df)
        for shuffle in get_planned_shuffles(df)
        for name in shuffle.columns
    }
    assert "key" in shuffled_cols and "payload" not in shuffled_cols
    assert collect_sorted_rows(flagged_df) == collect_sorted_rows(
        input_df.selectExpr("*", "(key % 2 = 0) IS TRUE")
    )


def test_materialized_hex_digest_compresses_to_near_32_bytes(spark):
    digests_df = spark.range(0, 5000, 1, 1).selectExpr(
        f"sha2(string(id), 256) AS {NAME_DIGEST}"
    )
    (file_uri,) = materialize(digests_df).inputFiles()
    assert Path(urlparse(file_uri).path).stat().st_size < 5000 * 40
