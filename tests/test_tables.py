"""Test warehouse tables: upserts, batch replays and recovery from interrupted writes."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from tests.extracts import utc
from wardline.operators.sizing import BUCKET_BYTES, SMALL_INPUT_BYTES, materialize
from wardline.session import scoped_settings
from wardline.sources.files import WRITE_OPTIONS
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.scratch import create_scratch_folder, short_lived_scratch
from wardline.sources.warehouse import Warehouse
from wardline.streaming.runner import process_available_batches

TYPES = {"key": "string", "value": "int"}


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(params=[{}, {BUCKET_BYTES: "300"}], ids=["plain", "bucketed"])
def table(request, spark, warehouse):
    with scoped_settings(spark, request.param):
        yield warehouse.keyed_table("silver.things", TYPES, ["key"])


@pytest.fixture
def batch(spark):
    def make_batch(*rows):
        return materialize(
            spark.createDataFrame(rows, "key string, value int").coalesce(1)
        )

    return make_batch


def test_merge_overwrites_matched_rows_and_inserts_unmatched(table, batch, either_plan):
    table.merge(batch(("a", 1), ("b", 2), ("c", 3), (None, 4)), 0)
    for _ in range(2):
        table.merge(batch(("a", None), ("b", 2), ("A", 5), (None, 4)), 1)
        assert collect_sorted_rows(table.read_with_actions(1)) == [
            (None, 4, "inserted"),
            (None, 4, "kept"),
            ("A", 5, "inserted"),
            ("a", None, "updated"),
            ("b", 2, "updated"),
            ("c", 3, "kept"),
        ]


def test_merge_does_not_rewrite_existing_files(warehouse, batch):
    table = warehouse.keyed_table("silver.things", TYPES, ["key"])
    table.merge(batch(("a", 1), ("b", 2)), 0)
    initial_files = set(table.read().inputFiles())
    table.merge(batch(("b", 3)), 1)
    table.merge(batch(("b", 4)), 2)
    assert initial_files < set(table.read().inputFiles())
    assert table.read_versions().count() == 4
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 4)]


def test_deleted_key_is_absent_until_reinserted(spark, table, batch):
    table.merge(batch(("a", 1)), 0)
    table.merge(batch(("a", None), ("b", None), ("c", 1)), 1, remove_if="value IS NULL")
    table.register()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [("c", 1)]
    )
    table.merge(batch(("a", 5), ("c", 2)), 2)
    table.register()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [("a", 5), ("c", 2)]
    )


def test_uncommitted_batch_is_invisible_and_replaced_on_retry(
    table, batch, monkeypatch
):
    table.merge(batch(("a", 1), ("b", 2), (None, 3)), 0)
    with monkeypatch.context() as patch:
        patch.setitem(
            WRITE_OPTIONS, "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        table.merge(batch(("a", 7), (None, 8)), 1)
    assert table.read_versions().count() == 5
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 1), ("b", 2)]

    table.merge(batch(("a", 7), ("c", 9), (None, 8)), 1)
    assert collect_sorted_rows(table.read()) == [
        (None, 3),
        (None, 8),
        ("a", 7),
        ("b", 2),
        ("c", 9),
    ]


def test_update_applies_to_rows_with_null_keys(table, batch):
    table.merge(batch(("a", 1), (None, 1), (None, 1), (None, 2)), 0)
    for value in (1, 10):
        matched_df = table.read_stored().filter(f"value = {value}")
        table.update(matched_df.withColumn("value", col("value") * 10))
    table.merge(batch(("a", 5)), 1)
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        (None, 100),
        (None, 100),
        ("a", 5),
    ]


def test_compaction_preserves_rows_and_batch_progress(spark, table, batch):
    table.merge(batch(("a", 1), ("b", 2), ("c", 3), (None, 4)), 0)
    second_batch = batch(("a", 7), ("b", None), (None, 4))
    table.merge(second_batch, 1, remove_if="value IS NULL")
    table.register()
    table.compact()
    table.merge(second_batch, 1, remove_if="value IS NULL")
    assert collect_sorted_rows(table.read_versions(), *TYPES) == [
        (None, 4),
        (None, 4),
        ("a", 7),
        ("c", 3),
    ]

    table.merge(batch(("c", 5)), 2)
    table.register()
    assert collect_sorted_rows(spark.table(table.name)) == [
        (None, 4),
        (None, 4),
        ("a", 7),
        ("c", 5),
    ]


def test_merge_compacts_table_with_many_superseded_rows(
    table, batch, large_input_plans
):
    for batch_id in range(4):
        table.merge(batch(("a", batch_id)), batch_id)
    assert collect_sorted_rows(table.read_versions(), "value") == [(2,), (3,)]
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_merge_recovers_from_file_loss_during_compaction(table, batch, monkeypatch):
    def truncate_files_and_fail(self, staged):
        for uri in table.read_versions().inputFiles():
            Path(urlparse(uri).path).write_bytes(b"")
        raise ConnectionError("storage went away")

    table.merge(batch(("a", 1), ("b", 2), (None, 3)), 0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "_publish", truncate_files_and_fail)
        table.compact()
    with pytest.raises(RuntimeError, match="stopped half-way"):
        table.read()

    table.merge(batch(("a", 7), (None, 8)), 1)
    assert collect_sorted_rows(table.read()) == [
        (None, 3),
        (None, 8),
        ("a", 7),
        ("b", 2),
    ]


def test_merge_rejects_out_of_order_batch(table, batch):
    table.merge(batch(("a", 1)), 3)
    with pytest.raises(ValueError, match="already holds batch 3"):
        table.merge(batch(("a", 2)), 0)


def test_stream_requires_checkpoint_when_target_has_batches(warehouse, table, batch):
    source = warehouse.append_table("bronze.things", TYPES)
    source.append(batch(("a", 1), ("b", 2)), 0)
    table.merge(batch(("a", 1)), 0)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        process_available_batches(source.stream(), table, table.merge)


@pytest.mark.parametrize("keep", ["first", "last"])
@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(order=st.permutations(range(12)))
def test_merge_deduplicates_by_arrival_order_regardless_of_batching(spark, keep, order):
    table = Warehouse.temporary(spark).keyed_table(
        "silver.things", TYPES, ["key"], keep=keep
    )
    versions = {key: order[4 * n : 4 * n + 3] for n, key in enumerate("abc")}
    schema = "key string, value int, epoch int, landed_at timestamp, file_id string, line_no int"
    for batch_id in range(3):
        updates = {key: values[batch_id] for key, values in versions.items()}
        rows = [
            (key, n, 1, utc(2024, 1, 1 + n // 6), "f", n % 6)
            for key, n in updates.items()
        ]
        table.merge(spark.createDataFrame(rows, schema).coalesce(1), batch_id)
    select_version = min if keep == "first" else max
    assert collect_sorted_rows(table.read()) == [
        (key, select_version(values)) for key, values in versions.items()
    ]


def test_append_is_idempotent_per_batch_id(warehouse, batch):
    bronze_table = warehouse.append_table("bronze.things", TYPES)
    for batch_id in (0, 1, 1):
        bronze_table.append(batch(("a", batch_id)), batch_id)
    assert collect_sorted_rows(bronze_table.read()) == [("a", 0), ("a", 1)]


def test_two_warehouses_cannot_share_a_table_name(spark, warehouse, batch, tmp_path):
    warehouse.publish("gold.things", batch(("a", 1)))
    with pytest.raises(ValueError, match="prefix of its own"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).publish(
            "gold.things", batch(("b", 2))
        )
    assert collect_sorted_rows(spark.table(f"{warehouse.prefix}gold.things")) == [
        ("a", 1)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(
    spark, batch
):
    outer_folder = create_scratch_folder(spark, "lasting")
    outer_folder.make_folder()
    with short_lived_scratch():
        (file,) = (Path(urlparse(uri).path) for uri in batch(("a", 1)).inputFiles())
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists() and outer_folder.exists()


def test_bucketed_table_is_not_shuffled_on_read_or_match(spark, warehouse, capsys):
    table = warehouse.keyed_table("silver.things", TYPES, ["key"])

    def make_range_batch(step, value):
        key_expr = "if(id % 1000 = 0, NULL, string(id)) AS key"
        return materialize(
            spark.range(0, 20_000, step).selectExpr(key_expr, f"{value} AS value")
        )

    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    thresholds = {BUCKET_BYTES: "20000", SMALL_INPUT_BYTES: "-1"}
    with scoped_settings(
        spark, {**thresholds, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        table.merge(make_range_batch(step=1, value=0), 0)
        table.merge(make_range_batch(step=10, value=1), 1)
        table.update(table.read_stored().filter("key IS NULL"), remove_if="value = 0")
        table.register()
        assert table.bucket_count() > 1
        for df in (table.read(), spark.table(table.name)):
            assert not re.search("Exchange|Sort", get_plan(df))
            assert collect_sorted_rows(df.groupBy("value").count()) == [
                (0, 18_000),
                (1, 2000),
            ]
        assert "hashpartitioning(slot" not in get_plan(
            table.match(make_range_batch(step=7, value=2))
        )


def test_bucket_count_grows_with_table_size(spark, warehouse, batch):
    table = warehouse.keyed_table("silver.things", TYPES, ["key"])
    large_batch = materialize(
        spark.range(20_000).selectExpr("string(id) AS key", "0 AS value")
    )
    with scoped_settings(spark, {BUCKET_BYTES: "20000"}):
        for batch_id, df in enumerate([batch(("1", 1), ("a", 1)), large_batch]):
            table.merge(df, batch_id)
            table.register()
        assert table.bucket_count() == 1
        table.merge(batch(("2", 5)), 2)
    table.register()
    assert table.bucket_count() > 1
    for df in (table.read(), spark.table(table.name)):
        assert collect_sorted_rows(df.groupBy("value").count()) == [
            (0, 19_999),
            (1, 1),
            (5, 1),
        ]
