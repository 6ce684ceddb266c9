"""Incrementally maintain a KPI table from the visit stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardline.core.kpi import (
    AGGREGATE_GRAIN,
    AGGREGATE_TYPES,
    build_kpi_from_aggregates,
    aggregate_visits,
)
from wardline.core.timelines import Timelines
from wardline.feeds import DIAGNOSIS, HOSPITAL, KPI_TYPES
from wardline.operators.reshaping import union_by_name
from wardline.operators.sizing import materialize
from wardline.sources.datasets import open_dataset
from wardline.streaming.revisions import Revision, process_timeline_changes
from wardline.streaming.runner import BatchListener


def stream_kpi_upkeep(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    on_batch: BatchListener | None = None,
) -> DataFrame:
    """Maintain `gold.live_kpi`, recomputing only the timelines affected by each batch.

    Running totals are updated by subtracting the affected segments' old aggregates and adding
    their new ones. Names are looked up in the dimensions as of the time the batch is published.
    """
    dataset = open_dataset(spark, data_dir)
    kpi_table = dataset.warehouse.snapshot_table("gold.live_kpi", KPI_TYPES)
    totals_table = dataset.warehouse.append_table(
        "silver.live_kpi_tallies",
        {**dict.fromkeys(AGGREGATE_GRAIN, "string"), **AGGREGATE_TYPES},
    )

    def compute_running_totals(revision: Revision, batch_id: int) -> DataFrame:
        aggregates = [
            aggregate_visits(Timelines(revision.after).flagged(), *AGGREGATE_GRAIN)
        ]
        if batch_id > 0:
            old_agg = aggregate_visits(
                Timelines(revision.before).flagged(), *AGGREGATE_GRAIN
            )
            aggregates.append(
                old_agg.withColumns({name: -col(name) for name in AGGREGATE_TYPES})
            )
            aggregates.append(totals_table.read_batch(batch_id - 1))
        sums = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in AGGREGATE_TYPES.items()
        ]
        return (
            union_by_name(aggregates)
            .groupBy(*AGGREGATE_GRAIN)
            .agg(*sums)
            .filter("visits > 0")
        )

    def publish_kpi(totals: DataFrame, _: int) -> None:
        hospitals = dataset.dimension(HOSPITAL)
        diagnoses = dataset.dimension(DIAGNOSIS)
        # Materialize first so the table stays readable while the computation runs or if it fails.
        kpi_table.overwrite(
            materialize(build_kpi_from_aggregates(totals, hospitals, diagnoses))
        )

    process_timeline_changes(
        dataset,
        files_per_batch,
        on_batch,
        visits_table="silver.live_kpi_visits",
        journal=totals_table,
        effect=compute_running_totals,
        target=kpi_table,
        publish=publish_kpi,
    )
    return kpi_table.read()
