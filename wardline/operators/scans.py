"""Ordered window functions for groups of any size.

A plain window sorts a whole group in one task, and adaptive execution cannot split it. A
placeholder patient id with a third of all visits would stall the job. `scan` therefore
range-partitions skewed groups into consecutive *slices* of their sort order, runs the window
inside each slice, and carries one value across slice boundaries. Other groups use a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from wardline.operators import sizing
from wardline.operators.lookups import join_on


@dataclass(frozen=True)
class Scan:
    """A window function and the logic to combine its results across slices.

    `over(value, window)` applies the function. `summary(value, local)` reduces the first and last
    row of a slice to one value, so that `over` on the summaries yields each slice's carry value.
    `resume(local, carry)` combines the slice-local result with that carry value.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summary: Callable[[Column | str, Column], Column]
    resume: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column | str) -> Scan:
    """Build a scan for the previous row's `value` (lag)."""
    return Scan(
        value,
        over=lambda column, window: lag(column).over(window),
        summary=lambda column, _: max_by(column, "_is_last"),
        resume=lambda local, carry: when(col("_is_first"), carry).otherwise(local),
    )


def lead(value: Column | str) -> Scan:
    """Build a scan for the next row's `value`."""
    return Scan(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summary=lambda column, _: max_by(column, "_is_first"),
        resume=lambda local, carry: when(col("_is_last"), carry).otherwise(local),
    )


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the sum of `value` over all preceding rows, or 0 if there are none."""
    return Scan(
        value,
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows(window)), lit(0)
        ),
        summary=lambda column, local: max_by(
            local + coalesce(column, lit(0)), "_is_last"
        ),
        resume=lambda local, carry: local + carry,
    )


def count_before() -> Scan:
    """Build a scan for the number of preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum non-null `value` over all preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows(window)),
        summary=lambda column, local: F.max(greatest(local, column)),
        resume=greatest,
    )


def scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    spread_like: DataFrame | None = None,
    second_pass: Mapping[str, Scan] | None = None,
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Add one window column per entry of `scans`, partitioned by `by` and sorted by `order`.

    The sort is ascending with nulls first, and null keys form their own group. The order of tied
    rows is nondeterministic, so they must agree in the values that `previous` and `lead` read.
    The scans in `second_pass` may read the columns that `scans` add, and reuse their shuffle. The
    left join to `lookup_df` reuses it too. That table has at most one row per group, its columns
    are added last, and its null keys match nothing.

    Hot keys are detected by sampling `df`, which is materialized first if it is large and derived,
    or `spread_like`: a cheaper DataFrame with the same key distribution.
    """
    if spread_like is None:
        df = spread_like = sizing.ensure_small_or_materialized(df)
    hot_keys = sizing.hot_key_hashes(spread_like, by)
    passes = [scans, second_pass] if second_pass else [scans]

    def apply_plain_windows(subset: DataFrame) -> DataFrame:
        for pass_scans in passes:
            subset = subset.withColumns(
                _over(pass_scans, Window.partitionBy(*by).orderBy(*order))
            )
        return (
            subset
            if lookup_df is None
            else join_on(subset, lookup_df.hint("merge"), by, "left")
        )

    if not hot_keys:
        return apply_plain_windows(df)

    df = sizing.ensure_rescannable(df)
    is_hot = sizing.key_hash(by).isin(hot_keys)
    hot_df = sizing.ensure_materialized(df.filter(is_hot))
    if second_pass:
        # Tied rows must have the same order in both passes.
        hot_df = _scan_in_slices(
            hot_df, by, order, {**scans, "_position": count_before()}
        )
        hot_df = _scan_in_slices(
            sizing.ensure_materialized(hot_df), by, ["_position"], second_pass
        ).drop("_position")
    else:
        hot_df = _scan_in_slices(hot_df, by, order, scans)
    if lookup_df is not None:
        hot_df = join_on(hot_df, broadcast(lookup_df.filter(is_hot)), by, "left")
    return apply_plain_windows(df.filter(~is_hot)).unionByName(hot_df)


def _over(scans: Mapping[str, Scan], window: WindowSpec) -> dict[str, Column]:
    return {name: spec.over(spec.value, window) for name, spec in scans.items()}


def _scan_in_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Apply `scans` with every group range-partitioned into slices. `df` must be a file scan."""
    num_slices = sizing.shuffle_partitions(df)
    slice_key = [*by, "_slice"]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    boundary_flags = {
        "_is_first": isnull(lag("_slice").over(slice_window)),
        "_is_last": isnull(F.lead("_slice").over(slice_window)),
    }
    # The row position is a tiebreaker that lets a range boundary fall between equal rows. Spark
    # resamples the boundaries for every job and the slices are read twice, so materialize them.
    sliced = sizing.materialize(
        df.withColumn("_place", monotonically_increasing_id())
        .repartitionByRange(num_slices, *by, *order, "_place")
        .select(*df.columns, spark_partition_id().alias("_slice"))
        .repartitionById(num_slices, "_slice")
        .withColumns({**_over(scans, slice_window), **boundary_flags})
    )

    summaries = (
        sliced.filter("_is_first OR _is_last")
        .groupBy(*slice_key)
        .agg(
            *[
                spec.summary(spec.value, col(name)).alias(name)
                for name, spec in scans.items()
            ]
        )
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    carry_values = summaries.select(
        *slice_key,
        *[
            spec.over(name, group_window).alias(f"_{name}")
            for name, spec in scans.items()
        ],
    )
    # Safe to broadcast: the row count is at most the number of slices plus the number of hot keys.
    joined = join_on(
        sliced, broadcast(carry_values), slice_key, "inner", null_is_key=True
    )
    result_cols = {
        name: spec.resume(col(name), col(f"_{name}")) for name, spec in scans.items()
    }
    return joined.withColumns(result_cols).select(*df.columns, *scans)
