"""Identify the patient timeline segments affected by a batch of visits.

A visit's readmission flag depends only on that visit and the preceding one. A batch therefore
affects only the timelines in which it adds or removes a visit, starting from the earliest
admission date involved. The difference between results computed on those segments before and
after the batch is exactly the batch's delta.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from wardline.core.conform import get_latest_visits
from wardline.core.timelines import TIMELINE_ORDER
from wardline.feeds import VISIT
from wardline.operators.lookups import lookup_join
from wardline.operators.reshaping import union_by_name
from wardline.operators.sizing import materialize
from wardline.sources.datasets import Dataset
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.tables import AppendTable, Table
from wardline.streaming.runner import (
    BatchListener,
    BatchWriter,
    process_available_batches,
)

# Maximum number of affected patient IDs to push down to the scan for data skipping.
MAX_PUSHDOWN_PATIENTS = 1000


@dataclass(frozen=True)
class Revision:
    """Affected segments before and after a batch. Both start with the same preceding visits."""

    before: DataFrame
    after: DataFrame


def process_timeline_changes(
    dataset: Dataset,
    files_per_batch: int | None,
    on_batch: BatchListener | None,
    *,
    visits_table: str,
    journal: AppendTable,
    effect: Callable[[Revision, int], DataFrame],
    target: Table,
    publish: BatchWriter,
) -> None:
    """Incrementally update `target` from the visit stream.

    For each batch, append the result of `effect` on its revision to `journal`, update the job's
    copy of the visits, then call `publish` to apply the journal entry to `target`. The entry is
    written first and only once, because a replay cannot read the old visits after they are updated.
    """
    visits = dataset.warehouse.keyed_table(
        visits_table, VISIT.types, [VISIT.key], keep="last", sorted_by="patient_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits.recover()
        if not visits.has_batch(batch_id):
            changes = materialize(
                visits.match(get_latest_visits(batch_df), with_old_rows=True)
            )
            if not journal.has_batch(batch_id):
                journal.append(
                    effect(build_revision(visits, changes), batch_id), batch_id
                )
            visits.apply(changes, batch_id)
        publish(journal.read_batch(batch_id), batch_id)

    process_available_batches(
        dataset.stream(VISIT, files_per_batch), target, process_batch, on_batch
    )


def build_revision(visits: KeyedTable, changes: DataFrame) -> Revision:
    """Build a revision of `visits` from `changes`, which must include the matched old rows."""
    new_rows = changes.selectExpr(*VISIT.columns)
    if visits.newest_batch() is None:
        return Revision(new_rows.limit(0), new_rows)

    old_rows = changes.filter("old_row IS NOT NULL").select("old_row.*")
    before = _affected_visits(visits, old_rows.unionByName(new_rows))
    unchanged = before.filter("visit_id IS NOT NULL").join(
        old_rows, VISIT.key, "left_anti"
    )
    return Revision(
        before, union_by_name([unchanged, before.filter("visit_id IS NULL"), new_rows])
    )


def _affected_visits(visits: KeyedTable, changes: DataFrame) -> DataFrame:
    """Return each affected patient's visits from the earliest changed date, plus the one before."""
    # Wrap the date in a struct so that nulls sort first, matching the timeline order.
    date_key = struct("admission_date")
    patients = materialize(
        changes.groupBy("patient_id").agg(F.min(date_key).alias("since"))
    )
    timelines = lookup_join(
        visits.read().filter(_patient_pushdown_filter(patients)),
        patients,
        ["patient_id"],
        "inner",
        null_is_key=True,
        spread_like=visits.read_versions(),
    )
    is_unaffected = (date_key < col("since")).alias("settled")
    timelines = materialize(timelines.select(*VISIT.columns, is_unaffected))
    preceding_visits = (
        timelines.filter("settled")
        .groupBy("patient_id")
        .agg(F.max(struct(*TIMELINE_ORDER)).alias("visit"))
        .select("patient_id", "visit.*")
    )
    return timelines.filter("NOT settled").drop("settled").unionByName(preceding_visits)


def _patient_pushdown_filter(patients: DataFrame) -> Column:
    """Build a Parquet pushdown predicate for `patients`, matching all rows if there are too many."""
    patient_ids = [row.patient_id for row in patients.take(MAX_PUSHDOWN_PATIENTS + 1)]
    if len(patient_ids) > MAX_PUSHDOWN_PATIENTS:
        return lit(True)
    predicate = col("patient_id").isin([pid for pid in patient_ids if pid is not None])
    return predicate | isnull("patient_id") if None in patient_ids else predicate
