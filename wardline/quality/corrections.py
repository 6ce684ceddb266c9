"""Audits of corrections in redelivered records and of visit delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
)

from wardline.feeds import DIMENSION_FEEDS, VISIT, Feed
from wardline.functions.dates import utc_day
from wardline.functions.values import read_date
from wardline.operators.arrivals import ARRIVAL_ORDER, arrival_sort_key
from wardline.operators.reshaping import diff_fields, union_by_name
from wardline.operators.scans import previous, scan
from wardline.sources.datasets import open_dataset


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level corrections ignored because dimensions keep the first record per key."""
    dataset = open_dataset(spark, data_dir)

    def find_corrections(feed: Feed) -> DataFrame:
        record = struct(*feed.attributes)
        versions = (
            dataset.raw(feed)
            .filter(isnotnull(feed.key))
            .groupBy(col(feed.key).alias("key_value"))
            .agg(
                min_by(record, arrival_sort_key()).alias("old"),
                max_by(record, arrival_sort_key()).alias("new"),
            )
        )
        return diff_fields(versions, feed.attributes).selectExpr(
            f"'{feed.name}' AS dimension",
            "key_value",
            "field",
            "old_value AS kept_value",
            "new_value AS latest_value",
        )

    return union_by_name(map(find_corrections, DIMENSION_FEEDS))


def visit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the field-level change history of each visit, which the upsert overwrites."""
    raw_visits = open_dataset(spark, data_dir).raw(VISIT).filter("visit_id IS NOT NULL")
    record = struct(*VISIT.attributes)
    versions = scan(raw_visits, [VISIT.key], ARRIVAL_ORDER, {"old": previous(record)})
    return diff_fields(versions.withColumn("new", record), VISIT.attributes).select(
        "visit_id", "file_id", "line_no", "landed_at", "field", "old_value", "new_value"
    )


def delivery_lag(
    spark: SparkSession, data_dir: str, late_after_days: int = 30
) -> DataFrame:
    """Measure the lag in days from discharge to a visit's first delivery, per hospital.

    Metrics for a period are reliable once this lag has elapsed.
    """
    visits = (
        open_dataset(spark, data_dir)
        .raw(VISIT)
        .filter("visit_id IS NOT NULL")
        .groupBy(VISIT.key)
        .agg(
            max_by(struct("hospital_id", "discharge_date"), arrival_sort_key()).alias(
                "latest"
            ),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    lag_days = datediff(utc_day("first_landed_at"), read_date("latest.discharge_date"))
    clamped_lag = greatest("days", lit(0))
    return (
        visits.select("latest.hospital_id", lag_days.alias("days"))
        .filter("days IS NOT NULL")
        .groupBy("hospital_id")
        .agg(
            count("*").alias("visits"),
            avg(clamped_lag).alias("avg_lag_days"),
            F.max(clamped_lag).alias("max_lag_days"),
            count_if(clamped_lag > late_after_days).alias("late_visits"),
        )
    )
