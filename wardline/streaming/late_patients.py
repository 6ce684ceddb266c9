"""Join the visit and patient streams to detect late-arriving patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros

from wardline.feeds import PATIENT, VISIT
from wardline.operators.lookups import lookup_join
from wardline.operators.reshaping import union_by_name
from wardline.sources.datasets import open_dataset
from wardline.streaming.runner import BatchListener, process_available_batches

_MICROS_PER_HOUR = 3_600_000_000
_LINE_KEY = ["is_visit", "file_id", "line_no"]


def stream_late_patient_match(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    on_batch: BatchListener | None = None,
    hours: int = 720,
) -> DataFrame:
    """Append matches between visit rows and patient records that landed up to `hours` later.

    Late data must never lose a match, so a stream-stream join would need unbounded state. It would
    also skew a placeholder patient's rows into one partition. Rows are stored in a history table
    instead, and each batch is joined with those that landed within `hours` (default 30 days) of it.
    """
    dataset = open_dataset(spark, data_dir)
    max_lag_us = hours * _MICROS_PER_HOUR
    base_cols = ["patient_id", "file_id", "line_no", "unix_micros(landed_at) AS landed"]
    stream = union_by_name(
        [
            dataset.stream(VISIT, files_per_batch).selectExpr(
                "true AS is_visit", *base_cols, "visit_id"
            ),
            dataset.stream(PATIENT, files_per_batch).selectExpr(
                "false AS is_visit", *base_cols, "city"
            ),
        ]
    ).filter("patient_id IS NOT NULL")
    schema = dict(stream.dtypes)
    history_table = dataset.warehouse.append_table("silver.late_patient_lines", schema)
    matches_table = dataset.warehouse.append_table(
        "gold.late_patient_matches", _pair_types(schema["file_id"])
    )

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        if matches_table.has_batch(batch_id):
            return
        deduplicated = batch_df.distinct()
        if batch_id == 0:
            history_table.append(deduplicated, batch_id)
            new_rows = history_table.read_batch(batch_id)
            matches_table.append(
                _join_visits_to_patients(new_rows, new_rows, max_lag_us), batch_id
            )
            return
        min_landed, max_landed = (
            batch_df.agg(F.min("landed"), F.max("landed")).fillna(0).first()
        )
        in_join_window = col("landed").between(
            min_landed - max_lag_us, max_landed + max_lag_us
        )
        prior_rows = history_table.read_before(batch_id).filter(in_join_window)
        history_table.append(
            deduplicated.join(prior_rows, _LINE_KEY, "left_anti"), batch_id
        )
        new_rows = history_table.read_batch(batch_id)
        matches = [
            _join_visits_to_patients(
                new_rows, new_rows.unionByName(prior_rows), max_lag_us
            ),
            _join_visits_to_patients(prior_rows, new_rows, max_lag_us),
        ]
        matches_table.append(union_by_name(matches), batch_id)

    process_available_batches(stream, matches_table, append_matches, on_batch)
    return matches_table.read()


def _pair_types(file_id_type: str) -> dict[str, str]:
    return {
        "visit_file_id": file_id_type,
        "visit_line_no": "int",
        "patient_file_id": file_id_type,
        "patient_line_no": "int",
        "visit_id": "string",
        "patient_id": "string",
        "visit_landed_at": "timestamp",
        "patient_landed_at": "timestamp",
        "patient_city": "string",
    }


def _join_visits_to_patients(
    visit_rows: DataFrame, patient_rows: DataFrame, max_lag_us: int
) -> DataFrame:
    """Range join on patient ID and time buckets of `max_lag_us` microseconds.

    Each patient record is matched against visits in its own bucket and the previous one.
    """

    def prefix_columns(prefix: str) -> list[str]:
        return [
            f"{name} AS {prefix}_{name}" for name in ("file_id", "line_no", "landed")
        ]

    bucket_expr = f"landed div {max_lag_us}"
    visits = visit_rows.filter("is_visit").selectExpr(
        "patient_id", f"{bucket_expr} AS period", "visit_id", *prefix_columns("visit")
    )
    patients = patient_rows.filter("NOT is_visit").selectExpr(
        "patient_id",
        f"explode(array({bucket_expr} - 1, {bucket_expr})) AS period",
        "city AS patient_city",
        *prefix_columns("patient"),
    )
    return (
        lookup_join(visits, patients, ["patient_id", "period"], "inner")
        .filter(f"patient_landed - visit_landed BETWEEN 1 AND {max_lag_us}")
        .withColumn("visit_landed_at", timestamp_micros("visit_landed"))
        .withColumn("patient_landed_at", timestamp_micros("patient_landed"))
    )
