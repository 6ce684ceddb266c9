"""Skew-aware many-to-one joins and group aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from wardline.operators import sizing

MAX_SALTS = 4096

JoinType = Literal["left", "inner"]


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_is_key: bool = False,
) -> DataFrame:
    """Equi-join on `keys`, keeping the column order of `left`. Null-safe if `null_is_key` is set."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    operator = "<=>" if null_is_key else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def prefilter_for_join(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `lookup_df` to the join keys of a small `df` to reduce the shuffle.

    A left join shuffles all of a large lookup table, however small the left side is. If `df` is
    under the broadcast threshold, a semi-join filters the table during the scan. This does not
    change the result of the join.
    """
    broadcast_threshold = sizing.limit(df, sizing.BROADCAST_BYTES)
    if sizing.input_bytes(df) <= broadcast_threshold and not sizing.is_small(lookup_df):
        return join_on(
            lookup_df, broadcast(df.select(*keys).distinct()), keys, "left_semi"
        )
    return lookup_df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    null_is_key: bool = False,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup_df` with few rows per key.

    A small `df` uses a plain join. Otherwise the lookup table is broadcast if its input size or
    materialized size is under the broadcast threshold. Failing that, hot keys are salted and their
    lookup rows are replicated for each salt. Hot keys are detected by sampling `df`, or
    `spread_like`: a cheaper DataFrame with the same key distribution.
    """
    if sizing.is_small(df):
        return join_on(df, lookup_df, keys, how, null_is_key=null_is_key)

    broadcast_threshold = sizing.limit(df, sizing.BROADCAST_BYTES)
    if sizing.input_bytes(lookup_df) > broadcast_threshold:
        lookup_df = sizing.ensure_materialized(lookup_df)
    if sizing.input_bytes(lookup_df) <= broadcast_threshold:
        return join_on(df, broadcast(lookup_df), keys, how, null_is_key=null_is_key)

    if spread_like is None:
        df = spread_like = sizing.ensure_materialized(df)
    hot_keys = sizing.hot_key_hashes(spread_like, keys)
    if not hot_keys:
        return join_on(df, lookup_df, keys, how, null_is_key=null_is_key)

    is_hot = sizing.key_hash(keys).isin(hot_keys)
    num_salts = when(
        is_hot, min(4 * sizing.shuffle_partitions(df), MAX_SALTS)
    ).otherwise(1)
    # Salting by partition id preserves a hot key's input distribution and splits exact duplicates.
    salted = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_on(
        salted, replicated, [*keys, "_salt"], how, null_is_key=null_is_key
    ).drop("_salt")


def flag_rows_by_position(
    df: DataFrame,
    flag_col: str,
    filter_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    position_sql: tuple[str, str],
) -> DataFrame:
    """Add a boolean `flag_col` marking the rows that `filter_fn` keeps based on their `keys`.

    `position_sql` holds the SQL expressions for a row's source and its index in that source. Only
    keys and positions go through the joins in `filter_fn`. The result is joined back as a bitmap
    with one bit per row, so the full rows are not shuffled if the bitmap can be broadcast, and are
    shuffled only once otherwise.
    """
    source_sql, index_sql = position_sql
    bitmap_keys = ["_source", "_word"]
    indexed = df.selectExpr(
        "*",
        f"{source_sql} AS _source",
        f"{index_sql} div 64 AS _word",
        f"shiftleft(1L, int({index_sql} % 64)) AS _bit",
    )
    filtered = filter_fn(indexed.select(*keys, *bitmap_keys, "_bit"))
    bitmap = sizing.materialize(
        filtered.groupBy(*bitmap_keys).agg(bit_or("_bit").alias("_bits"))
    )
    if sizing.input_bytes(bitmap) <= sizing.limit(df, sizing.BROADCAST_BYTES):
        bitmap = broadcast(bitmap)
    joined = join_on(indexed, bitmap, bitmap_keys, "left")
    return joined.withColumn(flag_col, expr("(zeroifnull(_bits) & _bit) <> 0")).drop(
        *bitmap_keys, "_bit", "_bits"
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row, or global aggregates if `by` is empty.

    Uses a window if every group fits in a task. Otherwise aggregates the groups and joins them back.
    """
    df = sizing.ensure_small_or_materialized(df)
    if not sizing.hot_key_hashes(df, by):
        window = Window.partitionBy(*by)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    if not by:
        return df.withColumns(
            {name: df.agg(agg).scalar() for name, agg in aggregates.items()}
        )
    group_totals = df.groupBy(*by).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return lookup_join(df, group_totals, by, null_is_key=True)
