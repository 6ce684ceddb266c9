"""Size estimation, skew detection and materialization of intermediate results.

Operators that shuffle by key check their input size first. Input that fits in a single task uses
the plain plan. Larger input is sampled, and its hot keys are split across tasks. Both plans
return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from wardline.sources.files import OwnedFolder, write_options
from wardline.sources.scratch import create_scratch_folder, short_lived_scratch

SMALL_INPUT_BYTES = "spark.wardline.smallInputBytes"
BROADCAST_BYTES = "spark.wardline.broadcastBytes"
MIN_TASK_ROWS = "spark.wardline.minTaskRows"
BUCKET_BYTES = "spark.wardline.bucketBytes"
TASK_BYTES = "spark.wardline.taskBytes"

_DEFAULTS = {
    SMALL_INPUT_BYTES: 24 << 20,
    BROADCAST_BYTES: 8 << 20,
    MIN_TASK_ROWS: 200_000,
    BUCKET_BYTES: 64 << 20,
    TASK_BYTES: 4 << 20,
}

# Rows to sample per task load (the target row count of one task), for at most MAX_TASK_LOADS loads.
SAMPLES_PER_LOAD = 20
MAX_TASK_LOADS = 20_000

_ROW_WISE_PLAN_NODES = ("Project", "Filter", "SubqueryAlias")
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = (
    WeakKeyDictionary()
)


def limit(df: DataFrame, config_key: str) -> int:
    """Return one of the size settings above from the session of `df`, or its default."""
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all sources of `df` from plan statistics, without running a job.

    Spark reports a source of unknown size as huge, which errs on the safe side.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input of `df` fits comfortably in a single task."""
    return input_bytes(df) <= limit(df, SMALL_INPUT_BYTES)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks the input of `df` needs for each partition to fit in memory.

    Rows take about twenty times their on-disk size in memory, so the partitions are small.
    """
    size_bytes = input_bytes(df)
    if size_bytes >= 2**62:
        return shuffle_partitions(df)
    return max(math.ceil(size_bytes / limit(df, TASK_BYTES)), 1)


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large `df` by `keys` to a target partition size. The keys must not be skewed.

    Intended for aggregations with nearly one group per row. By default, their hash tables hold a
    whole input split or shuffle partition.
    """
    return df if is_small(df) else df.repartition(estimate_task_count(df), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared scratch folder and read it back.

    This truncates the lineage, survives executor loss, freezes nondeterministic values, and gives
    downstream steps accurate size statistics and column pruning.
    """
    return _write(df, create_scratch_folder(df.sparkSession, "step"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    folder = create_scratch_folder(spark, "step")
    with short_lived_scratch():
        return _write(build(), folder)


class IterationCheckpointer:
    """Checkpoints each iteration, deleting the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession, "step")
        checkpoint = _write(df, folder)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpoint


def _write(df: DataFrame, folder: OwnedFolder) -> DataFrame:
    df.write.options(**write_options(df)).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def ensure_small_or_materialized(df: DataFrame) -> DataFrame:
    """Make `df` cheap to read repeatedly by materializing it, unless it is small or a file scan."""
    return df if is_small(df) else ensure_materialized(df)


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is already a plain file scan."""
    return df if _is_file_scan(df, _ROW_WISE_PLAN_NODES) else materialize(df)


def ensure_rescannable(df: DataFrame) -> DataFrame:
    """Like `ensure_materialized`, but allow broadcast joins and anti-joins (as in keyed tables)."""
    allowed_types = (*_ROW_WISE_PLAN_NODES, "LeftAnti", "BroadcastJoin")
    return df if _is_file_scan(df, allowed_types) else materialize(df)


def _is_file_scan(df: DataFrame, allowed_types: Sequence[str]) -> bool:
    return (
        _skip_plan_nodes(df._jdf.queryExecution().analyzed(), allowed_types).nodeName()
        == "LogicalRelation"
    )


def _skip_plan_nodes(node, node_types: Sequence[str]):
    while _plan_node_type(node) in node_types:
        node = node.children().head()
    return node


def _plan_node_type(node) -> str:
    if node.nodeName() != "Join":
        return node.nodeName()
    right = _skip_plan_nodes(node.right(), _ROW_WISE_PLAN_NODES)
    if right.nodeName() == "ResolvedHint" and "broadcast" in right.hints().toString():
        return "BroadcastJoin"
    return node.joinType().toString()


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. A key that collides with a hot key is harmlessly treated as hot too."""
    return xxhash64(lit(0), *keys)


def hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the `key_hash` of each key that exceeds one task load; at most MAX_TASK_LOADS keys.

    A task load is a quarter of an average shuffle partition, so that keys of that size still
    distribute evenly under hash partitioning. Results are cached per DataFrame and keys.
    """
    if is_small(df):
        return []
    cache = _hot_key_cache.setdefault(df, {})
    cache_key = (*keys, shuffle_partitions(df), limit(df, MIN_TASK_ROWS))
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(df, keys)
    return cache[cache_key]


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    row_count = df.count()
    num_loads = min(4 * shuffle_partitions(df), MAX_TASK_LOADS)
    rows_per_load = max(limit(df, MIN_TASK_ROWS), row_count // num_loads)
    if row_count <= rows_per_load:
        return []
    sample = df.sample(min(1.0, SAMPLES_PER_LOAD / rows_per_load), seed=0)
    counts = sample.groupBy(key_hash(keys).alias("key")).count()
    return [row.key for row in counts.filter(col("count") > SAMPLES_PER_LOAD).collect()]
