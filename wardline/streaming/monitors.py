"""Tables maintained by streaming aggregations of the visit feed.

No watermarks are used, because a visit may be resent or arrive arbitrarily late. Partial
aggregation runs before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    isnull,
    max_by,
    struct,
    when,
    window,
)

from wardline.feeds import VISIT
from wardline.functions.values import read_date, parse_error_flags
from wardline.operators.arrivals import arrival_sort_key
from wardline.sources.datasets import open_dataset
from wardline.streaming.runner import BatchListener, process_aggregate_batches


def stream_resend_filter(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    on_batch: BatchListener | None = None,
) -> DataFrame:
    """Deduplicate the visit stream and append each distinct version to `silver.visit_versions`.

    A version is new when its first-seen and last-seen batches are the same.
    `dropDuplicates` would give the same result, but would shuffle every duplicate to one task.
    """
    dataset = open_dataset(spark, data_dir)
    table = dataset.warehouse.append_table("silver.visit_versions", VISIT.text_types)
    versions = (
        dataset.stream(VISIT, files_per_batch)
        # In a streaming query this is the batch start time, which is preserved on replay.
        .withColumn("seen", current_timestamp())
        .groupBy(*VISIT.columns)
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    )

    def append_new_versions(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df.filter("first_seen = last_seen"), batch_id)

    process_aggregate_batches(versions, table, append_new_versions, on_batch)
    return table.read()


def stream_open_stays(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    on_batch: BatchListener | None = None,
) -> DataFrame:
    """Maintain `gold.open_stays`: visits whose latest version has an admission but no discharge.

    Any non-null discharge value closes a stay, even if it is not a valid date. A later version
    with a null discharge reopens it.
    """
    dataset = open_dataset(spark, data_dir)
    admission_date = read_date("admission_date")
    stay_details = struct(
        "patient_id",
        "hospital_id",
        "diagnosis_code",
        admission_date.alias("admission_date"),
        col("landed_at").alias("last_landed_at"),
    )
    # For a closed stay, the state stores only the arrival sort key of its latest version.
    open_stay = when(
        isnull("discharge_date") & admission_date.isNotNull(), stay_details
    )
    stays = (
        dataset.stream(VISIT, files_per_batch)
        .filter("visit_id IS NOT NULL")
        .groupBy(VISIT.key)
        .agg(max_by(open_stay, arrival_sort_key()).alias("entry"))
        .select(VISIT.key, "entry.*")
    )
    table = dataset.warehouse.keyed_table(
        "gold.open_stays", dict(stays.dtypes), [VISIT.key]
    )
    upsert = partial(table.merge, remove_if="admission_date IS NULL")
    process_aggregate_batches(stays, table, upsert, on_batch)
    return table.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    on_batch: BatchListener | None = None,
) -> DataFrame:
    """Maintain `gold.feed_quality`: total, missing-ID and parse-error row counts per hospital.

    Rows are counted by landing time, in 28-day windows that slide every 7 days.
    """
    dataset = open_dataset(spark, data_dir)
    counts = (
        dataset.stream(VISIT, files_per_batch)
        .withColumn(
            "unreadable", reduce(operator.or_, parse_error_flags(VISIT).values())
        )
        .groupBy(window("landed_at", "28 days", "7 days"), "hospital_id")
        .agg(
            count("*").alias("rows_received"),
            expr("count_if(visit_id IS NULL OR patient_id IS NULL) AS missing_id_rows"),
            count_if("unreadable").alias("unreadable_rows"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    table = dataset.warehouse.keyed_table(
        "gold.feed_quality",
        dict(counts.dtypes),
        ["window_start", "hospital_id"],
        null_is_key=True,
    )
    process_aggregate_batches(counts, table, table.merge, on_batch)
    return table.read()
