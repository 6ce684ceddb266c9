"""Job input datasets, backed by a warehouse or an extract of raw tables.

Every job takes a directory and opens it with `open_dataset`, so the same code runs against the
warehouse in production and a read-only extract in analysis.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardline.core.conform import (
    get_latest_visits,
    build_dimension,
    dimension_types,
    enrich,
    fact_column_names,
)
from wardline.core.kpi import (
    AGGREGATE_GRAIN,
    build_kpi_from_fact,
    build_kpi_from_aggregates,
    aggregate_visits,
)
from wardline.core.timelines import Timelines
from wardline.feeds import (
    CATEGORY_TYPES,
    DIAGNOSIS,
    DIMENSION_FEEDS,
    FACT_TYPES,
    FEEDS,
    HOSPITAL,
    PATIENT,
    VISIT,
    Feed,
    to_ddl,
)
from wardline.operators.arrivals import HISTORY_EPOCH
from wardline.operators.lookups import lookup_join
from wardline.operators.reshaping import empty_dataframe
from wardline.sources.files import Location
from wardline.sources.landing import LINE_TYPES, read_lines
from wardline.sources.tables import stream_files
from wardline.sources.warehouse import Warehouse

_DELIVERY_TYPES = {"file_id": "bigint", "line_no": "int", "landed_at": "timestamp"}


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open `data_dir` as a warehouse if it contains one, otherwise as an extract."""
    location = Location(spark, data_dir)
    return (
        StoredDataset(location) if Warehouse.exists_at(location) else Extract(location)
    )


class Dataset(ABC):
    """Common interface to the input tables used by jobs."""

    def __init__(self, folder: Location) -> None:
        self.spark = folder.spark
        self.folder = folder

    @property
    @abstractmethod
    def warehouse(self) -> Warehouse:
        """The warehouse where jobs on this dataset store their tables, checkpoints and models."""

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return all raw rows of a feed as strings, with the ingestion metadata columns."""

    @abstractmethod
    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Return the rows of `raw` as a streaming DataFrame."""

    @abstractmethod
    def dimension(self, feed: Feed) -> DataFrame:
        """Return the feed's dimension table, with the first record received for each key."""

    @abstractmethod
    def visits(self, *attributes: str) -> DataFrame:
        """Return current visits with their seven typed base columns and the given fact columns."""

    @abstractmethod
    def fact(self) -> DataFrame:
        """Return current visits enriched with all dimension attributes."""

    @abstractmethod
    def categories(self) -> DataFrame:
        """Return the lookup table from diagnosis description to disease category."""

    @abstractmethod
    def compute_kpi(self) -> DataFrame:
        """Compute the gold KPI rows from the current data."""

    @abstractmethod
    def _visit_keys(self) -> DataFrame:
        """Return stored rows that approximate the visits' key distribution, for hot key sampling."""

    def timelines(self, *attributes: str) -> Timelines:
        """Build patient timelines from the current visits, including the given fact columns."""
        return Timelines(self.visits(*attributes), self._visit_keys(), ties=attributes)

    def attach(self, df: DataFrame, feed: Feed, *attributes: str) -> DataFrame:
        """Join current dimension attributes onto `df`, using their fact table column names.

        A stored visit may lack these attributes if its dimension row arrived late.
        """
        lookup_df = self._attributes(feed, *attributes)
        return lookup_join(df, lookup_df, [feed.key], spread_like=self._visit_keys())

    def attach_category(self, df: DataFrame) -> DataFrame:
        """Add the `diagnosis_category` of each row's `diagnosis_desc`."""
        return lookup_join(df, self.categories(), ["diagnosis_desc"])

    def _attributes(self, feed: Feed, *attributes: str) -> DataFrame:
        fact_to_dim_names = {
            fact_name: dim_name
            for dim_name, fact_name in fact_column_names(feed).items()
        }
        select_exprs = [f"{fact_to_dim_names[name]} AS {name}" for name in attributes]
        return self.dimension(feed).selectExpr(feed.key, *select_exprs)


class StoredDataset(Dataset):
    """A warehouse-backed dataset. Jobs read its silver tables and write their output to it."""

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder.path)

    def raw(self, feed: Feed) -> DataFrame:
        return self.warehouse.bronze(feed).read()

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        return self.warehouse.bronze(feed).stream(files_per_batch)

    def dimension(self, feed: Feed) -> DataFrame:
        return self.warehouse.dimension(feed).read().drop("load_timestamp")

    def visits(self, *attributes: str) -> DataFrame:
        return self.fact().selectExpr(*VISIT.columns, *attributes)

    def fact(self) -> DataFrame:
        return self.warehouse.fact().read()

    def categories(self) -> DataFrame:
        return self.warehouse.categories().read()

    def compute_kpi(self) -> DataFrame:
        return build_kpi_from_fact(self.fact(), self._visit_keys())

    def _visit_keys(self) -> DataFrame:
        return self.warehouse.fact().read_versions()


class Extract(Dataset):
    """A read-only Parquet extract. Jobs derive silver on the fly and write to temporary storage.

    It contains `<feed>_raw.parquet` (the feed's columns as strings, with file_id, line_no and
    landed_at), `diagnosis_categories.parquet` and, for unparsed source files, either the archive
    `<feed>_csv.parquet` (one row per line) or a landing directory named `<feed>`.
    """

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.temporary(self.spark)

    def raw(self, feed: Feed) -> DataFrame:
        return _as_history(
            self._table(feed.raw_table, {**feed.text_types, **_DELIVERY_TYPES})
        )

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        # Use a glob pattern so that the path can match either a directory or a single file.
        source = self.folder / f"{{{feed.raw_table}.parquet}}"
        schema = to_ddl({**feed.text_types, **_DELIVERY_TYPES})
        return _as_history(stream_files(source, "parquet", schema, files_per_batch))

    def lines(self, feed: Feed) -> DataFrame:
        """Return a feed's unparsed source files as (file_id, line_no, landed_at, line_text)."""
        if (self.folder / feed.name).exists():
            return read_lines(self.folder / feed.name)
        if (self.folder / f"{feed.name}_csv.parquet").exists():
            return self._table(
                f"{feed.name}_csv", {**_DELIVERY_TYPES, "line_text": "string"}
            )
        if not any((self.folder / other_feed.name).exists() for other_feed in FEEDS):
            raise FileNotFoundError(
                f"{self.folder.path} holds no deliveries of {feed.name} files."
            )
        # A feed has no landing subdirectory until its first file arrives.
        return empty_dataframe(self.spark, LINE_TYPES)

    def dimension(self, feed: Feed) -> DataFrame:
        return build_dimension(self.raw(feed), feed).selectExpr(*dimension_types(feed))

    def visits(self, *attributes: str) -> DataFrame:
        visits = get_latest_visits(self.raw(VISIT))
        for feed in DIMENSION_FEEDS:
            if feed_attributes := [
                name for name in attributes if name in fact_column_names(feed).values()
            ]:
                visits = self.attach(visits, feed, *feed_attributes)
        return visits.selectExpr(*VISIT.columns, *attributes)

    def timelines(self, *attributes: str) -> Timelines:
        # Patient attributes are constant within a timeline, so they can reuse its shuffle.
        patient_attributes = [
            name for name in attributes if name in fact_column_names(PATIENT).values()
        ]
        timelines = super().timelines(
            *(name for name in attributes if name not in patient_attributes)
        )
        if not patient_attributes:
            return timelines
        return replace(
            timelines, patients=self._attributes(PATIENT, *patient_attributes)
        )

    def fact(self) -> DataFrame:
        dimensions = {feed: self.dimension(feed) for feed in DIMENSION_FEEDS}
        return enrich(self.visits(), dimensions, self.raw(VISIT)).selectExpr(
            *FACT_TYPES
        )

    def categories(self) -> DataFrame:
        return self._table("diagnosis_categories", CATEGORY_TYPES)

    def compute_kpi(self) -> DataFrame:
        aggregates = aggregate_visits(self.timelines().flagged(), *AGGREGATE_GRAIN)
        return build_kpi_from_aggregates(
            aggregates, self.dimension(HOSPITAL), self.dimension(DIAGNOSIS)
        )

    def _visit_keys(self) -> DataFrame:
        return self.raw(VISIT)

    def _table(self, name: str, column_types: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(column_types)).parquet(
            (self.folder / f"{name}.parquet").path
        )


def _as_history(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{HISTORY_EPOCH} AS epoch")
