"""Row-level and referential integrity checks: invalid visits, orphan keys and duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, isnull, when

from wardline.feeds import DIMENSION_FEEDS, VISIT
from wardline.functions.values import read_date, cast_exprs, parse_error_flags
from wardline.operators.reshaping import union_by_name
from wardline.operators.sizing import repartition_by_size, hot_key_hashes, key_hash
from wardline.session import run_concurrently
from wardline.sources.datasets import Dataset, open_dataset


class UnparseableValueError(ValueError):
    """Raised in strict mode when a delivered date or cost cannot be parsed."""


def with_failed_checks(raw_visits: DataFrame) -> DataFrame:
    """Add a `reasons` column of comma-separated failed checks, empty for valid visits."""
    admission_date = read_date("admission_date")
    discharge_date = read_date("discharge_date")
    failure_conditions = {
        "no_visit_id": isnull("visit_id"),
        "no_patient_id": isnull("patient_id"),
        **{
            f"bad_{name}": condition
            for name, condition in parse_error_flags(VISIT).items()
        },
        "discharge_before_admission": discharge_date < admission_date,
    }
    failure_reasons = [
        when(condition, name) for name, condition in failure_conditions.items()
    ]
    return raw_visits.withColumn("reasons", concat_ws(",", *failure_reasons))


def validate_parseable(raw_visits: DataFrame) -> None:
    """Raise `UnparseableValueError` with the file and line if a date or cost cannot be parsed."""
    unparseable_visits = with_failed_checks(raw_visits).filter(
        col("reasons").contains("bad_")
    )
    if line := unparseable_visits.select("file_id", "line_no", "reasons").first():
        raise UnparseableValueError(
            f"File {line.file_id}, line {line.line_no}: {line.reasons}"
        )


def visit_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate every delivered visit line and quarantine invalid ones with their failure reasons.

    Invalid rows are written as text to `silver.visit_quarantine`, which is returned. Valid rows
    are cast and written to `silver.visit_clean`. With `strict`, an unparseable value fails the
    job before anything is written.
    """
    dataset = open_dataset(spark, data_dir)
    lines = dataset.raw(VISIT).select("file_id", "line_no", *VISIT.columns)
    if strict:
        validate_parseable(lines)
    checked_lines = with_failed_checks(lines)
    line_keys = ["file_id", "line_no"]
    is_hot_key = key_hash(line_keys).isin(hot_key_hashes(lines, line_keys))

    def deduplicate(df: DataFrame) -> DataFrame:
        non_hot_rows = repartition_by_size(df.filter(~is_hot_key), line_keys)
        return non_hot_rows.distinct().unionByName(df.filter(is_hot_key).distinct())

    invalid_visits = deduplicate(checked_lines.filter("reasons <> ''"))
    valid_visits = deduplicate(checked_lines.filter("reasons = ''").drop("reasons"))
    publish = dataset.warehouse.publish
    quarantined, _ = run_concurrently(
        spark,
        [
            partial(publish, "silver.visit_quarantine", invalid_visits),
            partial(
                publish,
                "silver.visit_clean",
                valid_visits.withColumns(cast_exprs(VISIT)),
            ),
        ],
    )
    return quarantined


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visit foreign keys missing from their dimension, with visit count and total cost."""
    dataset = open_dataset(spark, data_dir)
    stack_args = ", ".join(f"'{feed.name}', {feed.key}" for feed in DIMENSION_FEEDS)
    referenced_keys = (
        dataset.visits()
        .selectExpr(
            f"stack({len(DIMENSION_FEEDS)}, {stack_args}) AS (dimension, key_value)",
            "cost",
            "admission_date",
        )
        .groupBy("dimension", "key_value")
        .agg(
            count("*").alias("visits"),
            F.sum("cost").alias("total_cost"),
            F.min("admission_date").alias("first_admission"),
        )
    )
    return referenced_keys.join(
        _dimension_keys(dataset).distinct(), ["dimension", "key_value"], "left_anti"
    )


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan keys to dimension keys, ignoring case and surrounding spaces.

    If several dimension keys match, the uppercase, trimmed one is preferred.
    """
    normalized_key_sql = "upper(trim(key_value))"
    canonical_keys = (
        _dimension_keys(open_dataset(spark, data_dir))
        .groupBy("dimension", expr(f"{normalized_key_sql} AS folded"))
        .agg(
            expr(
                f"min_by(key_value, (key_value <> {normalized_key_sql}, key_value)) AS known_key"
            )
        )
    )
    orphans = orphan_keys(spark, data_dir).withColumn(
        "folded", expr(normalized_key_sql)
    )
    return orphans.join(canonical_keys, ["dimension", "folded"]).select(
        "dimension", "key_value", "known_key", "visits", "total_cost"
    )


def _dimension_keys(dataset: Dataset) -> DataFrame:
    return union_by_name(
        dataset.raw(feed).selectExpr(
            f"'{feed.name}' AS dimension", f"{feed.key} AS key_value"
        )
        for feed in DIMENSION_FEEDS
    )


def double_entered_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays duplicated under multiple visit ids, which produce false readmissions."""
    required_columns = ["patient_id", "hospital_id", "admission_date"]
    return (
        open_dataset(spark, data_dir)
        .visits()
        .dropna(subset=required_columns)
        .groupBy(*required_columns, "discharge_date", "diagnosis_code")
        .agg(
            count("*").alias("visits"),
            F.min("visit_id").alias("first_visit_id"),
            F.max("visit_id").alias("last_visit_id"),
            F.sum("cost").alias("total_cost"),
        )
        .filter("visits > 1")
    )
