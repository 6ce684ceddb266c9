"""Deduplicate rows by key using their arrival order."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from wardline.operators import sizing

Keep = Literal["first", "last"]

ARRIVAL_TYPES = {
    "epoch": "int",
    "landed_at": "timestamp",
    "file_id": "string",
    "line_no": "int",
}
ARRIVAL_ORDER = tuple(ARRIVAL_TYPES)

# Imported history sorts before all files from a landing folder, regardless of landing time.
HISTORY_EPOCH = 0
LANDING_EPOCH = 1


def arrival_sort_key() -> Column:
    """Return a struct that sorts raw rows by arrival order."""
    return struct(*ARRIVAL_ORDER)


def file_id_as_text() -> Column:
    """Encode a numeric `file_id` as an order-preserving string, since bronze uses string ids."""
    negative_id_sql = f"concat('-', lpad(string(file_id - ({-(2**63)}L)), 19, '0'))"
    return F.expr(f"if(file_id < 0, {negative_id_sql}, lpad(string(file_id), 20, '0'))")


def file_id_as_number(expr: str) -> Column:
    """Invert `file_id_as_text`, given a column name or SQL expression."""
    return F.expr(f"if({expr} LIKE '-%', {-(2**63)}L - bigint({expr}), bigint({expr}))")


def with_text_file_ids(raw_df: DataFrame) -> DataFrame:
    """Convert `file_id` to the bronze string format unless it is already a string."""
    if dict(raw_df.dtypes)["file_id"] == "string":
        return raw_df
    return raw_df.withColumn("file_id", file_id_as_text())


def deduplicate_by_key(
    raw_df: DataFrame, key: str, keep: Keep, *, null_is_key: bool
) -> DataFrame:
    """Keep the first or last raw row per key. All null-key rows are kept unless `null_is_key`.

    Spark applies the one-row-per-key limit both before and after the shuffle, so a heavily
    duplicated key contributes only one row per input task. Each null-key row gets its own window
    partition, keyed by its position in the input. `raw_df` must be read directly from files so
    that this position is deterministic across task retries.
    """
    partition_by = (
        key
        if null_is_key
        else f"{key}, if({key} IS NULL, monotonically_increasing_id(), NULL)"
    )
    order_by = ", ".join(
        f"{name} {'ASC' if keep == 'first' else 'DESC'}" for name in ARRIVAL_ORDER
    )
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _place"
    )
    return raw_df.selectExpr("*", row_number_sql).filter("_place = 1").drop("_place")


def deduplicate_hot_keys(
    raw_df: DataFrame, key: str, keep: Keep, *, null_is_key: bool
) -> DataFrame:
    """Apply `deduplicate_by_key` only to hot keys, which have too many rows for one task."""
    hot_keys = sizing.hot_key_hashes(raw_df, [key])
    if not hot_keys:
        return raw_df
    is_hot = sizing.key_hash([key]).isin(hot_keys)
    deduplicated = deduplicate_by_key(
        raw_df.filter(is_hot), key, keep, null_is_key=null_is_key
    )
    return raw_df.filter(~is_hot).unionByName(deduplicated)
