"""Streaming readmission alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from wardline.core.timelines import READMISSION_FLAG_COLUMN, GAP_DAYS_COLUMN, Timelines
from wardline.feeds import VISIT
from wardline.operators.scans import previous
from wardline.sources.datasets import open_dataset
from wardline.streaming.revisions import Revision, process_timeline_changes
from wardline.streaming.runner import BatchListener

_DETAIL_TYPES = {
    "patient_id": "string",
    "hospital_id": "string",
    "admission_date": "date",
    "previous_visit_id": "string",
    "previous_discharge": "date",
    GAP_DAYS_COLUMN: "int",
}
ALERT_TYPES = {VISIT.key: "string", **_DETAIL_TYPES}


def stream_readmission_alerts(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    on_batch: BatchListener | None = None,
) -> DataFrame:
    """Maintain `gold.readmission_alerts`, withdrawing alerts invalidated by later records.

    Each batch's new, updated and withdrawn alerts are also appended to
    `gold.readmission_alert_changes`, which can be read as a stream to send notifications.
    """
    dataset = open_dataset(spark, data_dir)
    alerts = dataset.warehouse.keyed_table(
        "gold.readmission_alerts", ALERT_TYPES, [VISIT.key]
    )
    changelog = dataset.warehouse.append_table(
        "gold.readmission_alert_changes", {**ALERT_TYPES, "withdrawn": "boolean"}
    )
    process_timeline_changes(
        dataset,
        files_per_batch,
        on_batch,
        visits_table="silver.alert_visits",
        journal=changelog,
        effect=lambda revision, _: alert_changes(revision),
        target=alerts,
        publish=partial(alerts.merge, remove_if="withdrawn"),
    )
    changelog.register()
    return alerts.read()


def alert_changes(revision: Revision) -> DataFrame:
    """Return new, updated and withdrawn alerts. Withdrawn alerts keep their last values."""
    return (
        _build_alerts(revision.before, "old")
        .join(_build_alerts(revision.after, "new"), VISIT.key, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            VISIT.key, "coalesce(new, old) AS alert", "new IS NULL AS withdrawn"
        )
        .select(VISIT.key, "alert.*", "withdrawn")
    )


def _build_alerts(visits: DataFrame, struct_name: str) -> DataFrame:
    flagged = (
        Timelines(visits).identified().flagged(previous_visit_id=previous(VISIT.key))
    )
    alerts = flagged.filter(f"{READMISSION_FLAG_COLUMN} = 1 AND visit_id IS NOT NULL")
    return alerts.select(VISIT.key, struct(*_DETAIL_TYPES).alias(struct_name))
