"""Column profiling and hot key detection for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    length,
    when,
    xxhash64,
)

from wardline.feeds import FEEDS, VISIT, Feed
from wardline.functions.values import is_unparseable
from wardline.operators import sizing
from wardline.operators.reshaping import union_by_name
from wardline.sources.datasets import open_dataset

# Expected sample count for a key at the reporting threshold. Keys become candidates at half this
# count, which is ten standard deviations lower.
HOT_KEY_SAMPLE_HITS = 400


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw table column, counting null, distinct, padded and unparseable values."""
    dataset = open_dataset(spark, data_dir)
    columns = [(feed, name) for feed in FEEDS for name in feed.columns]

    def count_feed_values(feed: Feed) -> DataFrame:
        column_ids = {name: columns.index((feed, name)) for name in feed.columns}
        return _value_counts(dataset.raw(feed), column_ids)

    value = col("value")
    has_parse_error = coalesce(
        *[
            when(col("id") == column_id, is_unparseable("value", feed.types[name]))
            for column_id, (feed, name) in enumerate(columns)
            if feed.types[name] != "string"
        ]
    )
    # Aggregate first so that each distinct value is checked only once.
    value_counts = union_by_name(map(count_feed_values, FEEDS))
    count_exprs = {
        "row_count": F.sum("count"),
        "null_values": F.expr("sum(if(value IS NULL, count, 0))"),
        "distinct_values": count(value),
        "padded_values": F.expr("sum(if(value <> trim(value), count, 0))"),
        "unreadable_values": F.sum(when(has_parse_error, col("count"))),
    }
    profiles = value_counts.groupBy("id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.max(length(value)).alias("max_length"),
    )
    values_sql = ", ".join(
        f"({column_id}, '{feed.raw_table}', '{name}')"
        for column_id, (feed, name) in enumerate(columns)
    )
    column_lookup = spark.sql(f"VALUES {values_sql} AS (id, table_name, column_name)")
    return (
        column_lookup.join(profiles, "id", "left")
        .drop("id")
        .fillna(0, subset=list(count_exprs))
    )


def _value_counts(df: DataFrame, column_ids: Mapping[str, int]) -> DataFrame:
    """Return exact value counts as (id, value, count) for the columns in `column_ids`.

    Map-side aggregation suits low-cardinality columns, but would hold every distinct id of an
    input split in memory. High-cardinality columns are therefore repartitioned before
    aggregation, except for their hot keys.
    """

    def unpivot_columns(source_df: DataFrame, *names: str) -> DataFrame:
        stack_args = ", ".join(f"{column_ids[name]}, {name}" for name in names)
        return source_df.selectExpr(f"stack({len(names)}, {stack_args}) AS (id, value)")

    high_cardinality = []
    if not sizing.is_small(df):
        cardinalities = zip(
            column_ids, df.agg(*map(approx_count_distinct, column_ids)).first()
        )
        high_cardinality = [
            name
            for name, n in cardinalities
            if n > sizing.limit(df, sizing.MIN_TASK_ROWS)
        ]
    low_cardinality = [name for name in column_ids if name not in high_cardinality]
    parts = [unpivot_columns(df, *low_cardinality)] if low_cardinality else []
    for name in high_cardinality:
        is_hot_key = sizing.key_hash([name]).isin(sizing.hot_key_hashes(df, [name]))
        parts.append(unpivot_columns(df.filter(is_hot_key), name))
        parts.append(
            sizing.repartition_by_size(
                unpivot_columns(df.filter(~is_hot_key), name), ["value"]
            )
        )
    return union_by_name(part.groupBy("id", "value").count() for part in parts)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find hot keys, such as placeholder ids, that occur in at least `share` of raw visit rows.

    A fixed-size sample selects candidates and a second scan counts only those, so the billions
    of other ids are never shuffled. The returned counts are exact.
    """
    id_columns = [feed.key for feed in FEEDS]
    raw_keys = open_dataset(spark, data_dir).raw(VISIT).select(*id_columns)
    min_count = share * raw_keys.count()
    sample_fraction = HOT_KEY_SAMPLE_HITS / max(min_count, HOT_KEY_SAMPLE_HITS)

    def unpivot_and_hash_keys(df: DataFrame) -> DataFrame:
        unpivoted = df.unpivot([], id_columns, "column_name", "key_value")
        return unpivoted.withColumn("cell", xxhash64("column_name", "key_value"))

    sample_counts = (
        unpivot_and_hash_keys(raw_keys.sample(sample_fraction, seed=0))
        .groupBy("cell")
        .count()
    )
    # At most about 2 / share values per column can pass this filter.
    candidates = sample_counts.filter(col("count") >= min_count * sample_fraction / 2)
    return (
        unpivot_and_hash_keys(raw_keys)
        .join(broadcast(candidates), "cell", "left_semi")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("rows_estimate"))
        .filter(col("rows_estimate") >= min_count * (1 - 1e-12))
    )
