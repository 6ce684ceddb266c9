"""End-to-end pipeline: one incremental run from landed files to the KPI table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import FEEDS, VISIT, Feed
from wardline.plans.bronze import load_bronze
from wardline.plans.gold import rebuild_kpi
from wardline.plans.silver import load_dimension, load_fact
from wardline.session import run_concurrently
from wardline.sources.datasets import StoredDataset
from wardline.sources.files import Location
from wardline.sources.warehouse import Warehouse
from wardline.streaming.runner import BatchListener


def refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    *,
    prefix: str | None = None,
    files_per_batch: int | None = 1,
    by_name: bool = False,
    infer: bool = False,
    on_batch: BatchListener | None = None,
) -> DataFrame:
    """Load new files from the landing folders, rebuild gold, and return the KPIs.

    `landing_dir` has a folder for each feed that has sent files: `visit`, `patient`, `hospital`
    and `diagnosis`. The feeds load concurrently, and the fact table loads after all dimensions. If
    a run is interrupted at any point, the next one resumes from the checkpoints. `on_batch` is
    called after each batch is written and before its progress is committed. See `load_bronze` for
    `files_per_batch`, `by_name` and `infer`.
    """
    landing = Location(spark, landing_dir)
    if not landing.exists():
        raise FileNotFoundError(f"There is no landing folder at {landing_dir}.")
    warehouse = Warehouse(spark, warehouse_dir, prefix)

    def load_feed(feed: Feed) -> None:
        folder = landing / feed.name
        if folder.exists():
            load_bronze(
                warehouse, feed, folder.path, files_per_batch, on_batch, by_name, infer
            )
        else:
            warehouse.bronze_as_delivered(feed).register()
        if feed is not VISIT:
            load_dimension(
                warehouse, feed, warehouse.bronze(feed).stream(), on_batch=on_batch
            )

    run_concurrently(spark, [partial(load_feed, feed) for feed in FEEDS])
    load_fact(warehouse, warehouse.bronze(VISIT).stream(), on_batch)
    return rebuild_kpi(StoredDataset(warehouse.root))
