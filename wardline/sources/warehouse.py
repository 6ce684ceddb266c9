"""Warehouse directory of bronze, silver and gold tables, with one SQL namespace per layer."""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardline.core.conform import dimension_types, found_flag
from wardline.feeds import (
    CATEGORY_TYPES,
    DIMENSION_FEEDS,
    FACT_TYPES,
    FEEDS,
    HOSPITAL,
    KPI_TYPES,
    VISIT,
    Feed,
)
from wardline.operators.arrivals import ARRIVAL_TYPES, Keep
from wardline.operators.reshaping import union_by_name
from wardline.sources.files import Location
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.landing import BLOCK_TYPES, SCHEMA_FILE, load_schema
from wardline.sources.scratch import register_exit_cleanup, create_scratch_folder
from wardline.sources.tables import BATCH, REWRITTEN, AppendTable, SnapshotTable, Table

SETTINGS_FILE = "warehouse.json"
LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """Open the warehouse at `root`, creating it if it does not exist.

    The `bronze`, `silver` and `gold` namespaces use the `prefix` set when the warehouse was
    created. Warehouses that share a catalog need different prefixes.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w*", prefix or "", re.ASCII):
            raise ValueError(
                f"A namespace prefix has only letters, digits and '_': {prefix!r}"
            )
        self.spark = spark
        self.root = Location(spark, root)
        self._namespaces: set[str] = set()
        self._lock = threading.Lock()

        settings_file = self.root / SETTINGS_FILE
        if not settings_file.exists():
            settings_file.create_text(json.dumps({"prefix": prefix or ""}))
        self.prefix: str = json.loads(settings_file.read_text())["prefix"]
        if prefix not in (None, self.prefix):
            raise ValueError(
                f"The warehouse at {root} was started with prefix {self.prefix!r}."
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space that is removed when the process exits."""
        prefix = f"tmp_{uuid4().hex[:12]}_"
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse").path, prefix)

        def drop_namespaces() -> None:
            for layer in LAYERS:
                spark.sql(f"DROP SCHEMA IF EXISTS {prefix}{layer} CASCADE")

        # A persistent metastore would otherwise keep entries pointing to deleted directories.
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            register_exit_cleanup(drop_namespaces, f"the namespaces {prefix}*")
        return warehouse

    @staticmethod
    def exists_at(root: Location) -> bool:
        return (root / SETTINGS_FILE).exists()

    def bronze(self, feed: Feed) -> AppendTable:
        """Return the bronze table holding a feed's raw rows and their arrival order."""
        return self.append_table(
            f"bronze.{feed.raw_table}", {**feed.text_types, **ARRIVAL_TYPES}
        )

    def bronze_as_delivered(self, feed: Feed) -> AppendTable:
        """Return the bronze table with its ingested schema, which may be site-specific."""
        schema = dict.fromkeys(self.delivered_columns(feed).values(), "string")
        return self.append_table(
            f"bronze.{feed.raw_table}", {**schema, **ARRIVAL_TYPES}
        )

    def delivered_columns(self, feed: Feed) -> dict[str, str]:
        """Map a feed's ingested source columns to their bronze column names.

        Names that collide with bronze metadata columns are suffixed with underscores until unique.
        """
        columns = (
            load_schema(self.bronze(feed).home / SCHEMA_FILE).fieldNames()
            or feed.columns
        )
        reserved = {*ARRIVAL_TYPES, BATCH, REWRITTEN}
        column_mapping = {}
        for name in columns:
            column_mapping[name] = name
            while column_mapping[name] in reserved | set(columns) - {name}:
                column_mapping[name] += "_"
        return column_mapping

    def file_log(self, feed: Feed) -> AppendTable:
        """Return a feed's ingestion log: the blocks and load status of each landed file."""
        return self.append_table(
            f"bronze.{feed.name}_files", {**BLOCK_TYPES, "loaded": "boolean"}
        )

    def dimension(self, feed: Feed, keep: Keep = "first") -> KeyedTable:
        """Return the dimension with the first or latest record per key, each a separate table."""
        name = f"silver.dim_{feed.name}" + ("" if keep == "first" else "_latest")
        schema = {**dimension_types(feed), "load_timestamp": "timestamp"}
        return self.keyed_table(
            name, schema, [feed.key], keep=keep, null_is_key=keep == "first"
        )

    def fact(self) -> KeyedTable:
        """Return the fact table: each visit's latest version, with attributes as of load time."""
        flag_types = dict.fromkeys(map(found_flag, DIMENSION_FEEDS), "boolean")
        return self.keyed_table(
            "silver.fact_visit",
            FACT_TYPES,
            [VISIT.key],
            keep="last",
            private_types=flag_types,
        )

    def categories(self) -> SnapshotTable:
        """Return the analysts' lookup table from diagnosis description to disease category."""
        return self.snapshot_table("silver.diagnosis_categories", CATEGORY_TYPES)

    def kpi(self) -> SnapshotTable:
        """Return the KPI table of visits, readmissions and cost per hospital and diagnosis."""
        schema = {**KPI_TYPES, "gold_load_timestamp": "timestamp"}
        return self.snapshot_table("gold.hospital_disease_kpi", schema)

    def standard_tables(self) -> list[Table]:
        """Return the tables common to every warehouse."""
        return [
            *map(self.bronze_as_delivered, FEEDS),
            *map(self.file_log, FEEDS),
            *map(self.dimension, DIMENSION_FEEDS),
            self.fact(),
            self.categories(),
            self.kpi(),
        ]

    def other_tables(self) -> list[Location]:
        """Return the locations of job-specific tables, which their jobs can rebuild."""
        standard_paths = {table.home.path for table in self.standard_tables()}
        locations = (
            location for layer in LAYERS for location in (self.root / layer).children()
        )
        return [
            location for location in locations if location.path not in standard_paths
        ]

    def register(self) -> None:
        """Make the standard tables known to this session's SQL, such as `silver.fact_visit`."""
        for table in self.standard_tables():
            table.register()

    def table_counts(self) -> DataFrame:
        """Return row, null-key and distinct-key counts for each table that a refresh maintains."""
        keyed_tables = [
            *[(self.bronze(feed), feed.key) for feed in FEEDS],
            *[(self.dimension(feed), feed.key) for feed in DIMENSION_FEEDS],
            (self.fact(), VISIT.key),
            (self.kpi(), HOSPITAL.key),
        ]
        return union_by_name(
            table.read().selectExpr(
                f"'{table.name.removeprefix(self.prefix)}' AS table_name",
                "count(*) AS row_count",
                f"count_if({key} IS NULL) AS null_key_rows",
                f"count(DISTINCT {key}) AS distinct_keys",
            )
            for table, key in keyed_tables
        )

    def compact(self) -> None:
        """Compact the fact and dimensions: drop superseded rows and merge batch directories."""
        for table in (self.fact(), *map(self.dimension, DIMENSION_FEEDS)):
            table.compact()
            table.register()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` (`layer.table`) with `df` and return the stored rows."""
        return self.snapshot_table(name, dict(df.dtypes)).overwrite(df)

    def snapshot_table(self, name: str, schema: Mapping[str, str]) -> SnapshotTable:
        return SnapshotTable(*self._place(name), schema)

    def append_table(self, name: str, schema: Mapping[str, str]) -> AppendTable:
        return AppendTable(*self._place(name), schema)

    def keyed_table(
        self, name: str, schema: Mapping[str, str], keys: Sequence[str], **options: Any
    ) -> KeyedTable:
        return KeyedTable(*self._place(name), schema, keys, **options)

    def _place(self, name: str) -> tuple[str, Location]:
        """Resolve `layer.table` to a catalog name and location, creating its namespace if needed."""
        layer, table = name.split(".")
        with self._lock:
            if layer not in self._namespaces:
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{layer} LOCATION :path",
                    args={"path": (self.root / layer).absolute},
                )
                self._namespaces.add(layer)
        return self.prefix + name, self.root / layer / table
