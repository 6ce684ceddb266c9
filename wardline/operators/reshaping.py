"""Union DataFrames and unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def empty_dataframe(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return spark.range(0).selectExpr(
        *[f"cast(NULL AS {schema[name]}) AS {name}" for name in schema]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_fields(versions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compare the struct columns `old` and `new` field by field, using null-safe equality.

    Returns one row per changed field, with `field`, `old_value` and `new_value` added. Rows without
    an old record are dropped.
    """
    stack_args = ", ".join(f"'{field}', old.{field}, new.{field}" for field in fields)
    return (
        versions.filter("old <> new")
        .selectExpr(
            "*", f"stack({len(fields)}, {stack_args}) AS (field, old_value, new_value)"
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
