"""Parquet tables that are fully overwritten or appended to one batch at a time.

A table's folder contains both its `data` and the `checkpoint` of the stream that feeds it, so the
two are moved and restored together. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Any, ClassVar

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, count, explode, isnull, lit

from wardline.feeds import to_ddl, quoted
from wardline.operators.reshaping import empty_dataframe
from wardline.sources.files import SUCCESS_MARKER, Location, write_options

BATCH = "load_batch"
PUBLISHED_MARKER = "_PUBLISHED"
PENDING_DELETE = "_doomed"

# The column flags rewritten rows. The marker file flags consumers that have already processed them.
REWRITTEN = "_rewritten"
CAUGHT_UP_MARKER = "caught_up"

# File streams skip files over a week older than the newest. Raise maxFileAge to avoid data loss.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def stream_files(
    source: Location,
    file_format: str,
    schema: str,
    files_per_batch: int | None,
    **options: str,
) -> DataFrame:
    """Stream the files under `source`. Without a limit, all new files form one micro-batch."""
    reader = (
        source.spark.readStream.format(file_format)
        .schema(schema)
        .options(**STREAM_OPTIONS)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(**options).load(source.path)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target folder."""
    writer = df.write.mode("overwrite")
    return writer.options(partitionOverwriteMode="static", **write_options(df))


class Table:
    """A named Parquet table. The library reads it by path; `register` adds it to the catalog."""

    partition_types: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self, name: str, home: Location, column_types: Mapping[str, str]
    ) -> None:
        self.spark = home.spark
        self.name = name
        self.home = home
        self.types = column_types
        self.data = home / "data"
        self.checkpoint = home / "checkpoint"

    def read(self) -> DataFrame:
        """Read the table with a fresh file listing. The result is empty before the first write."""
        return self._scan(self.types).selectExpr(*map(quoted, self.types))

    def has_lost_progress(self) -> bool:
        """Return whether the stream's checkpoint is missing while the table needs its batch IDs."""
        return False

    def unseen(self, stream_df: DataFrame) -> DataFrame:
        """Filter out rewritten rows that this table already consumed from their original files."""
        if (
            REWRITTEN in stream_df.columns
            and (self.checkpoint / CAUGHT_UP_MARKER).exists()
        ):
            return stream_df.filter(isnull(REWRITTEN))
        return stream_df

    def register(self) -> None:
        """Create or refresh the table's catalog entry."""
        self._register_files(self.name, self.types)

    def _register_files(
        self, name: str, column_types: Mapping[str, str], bucket_clause: str = ""
    ) -> None:
        self.data.make_folder()
        partition_cols = ", ".join(self.partition_types)
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        columns_ddl = to_ddl({**column_types, **self.partition_types})
        layout = f"({columns_ddl}) USING parquet {partition_clause} {bucket_clause}"
        checksum = zlib.crc32(layout.encode())
        if self._registered(name).get("table_properties", {}).get("layout") != str(
            checksum
        ):
            # The table is external, so dropping it keeps the files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(
                f"CREATE TABLE {name} {layout} LOCATION :path TBLPROPERTIES (layout = '{checksum}')",
                args={"path": self.data.absolute},
            )
        if self.partition_types:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(name)

    def _scan(self, column_types: Mapping[str, str]) -> DataFrame:
        column_types = {**column_types, **self.partition_types}
        if not self.data.exists():
            return empty_dataframe(self.spark, column_types)
        return self.spark.read.schema(to_ddl(column_types)).parquet(self.data.path)

    def _registered(self, name: str) -> dict[str, Any]:
        """Return any catalog metadata for `name`. Raise if it points to a different location."""
        if not self.spark.catalog.tableExists(name):
            return {}
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        catalog_location = Location(self.spark, metadata["location"])
        if catalog_location.absolute != self.data.absolute:
            raise ValueError(
                f"{name} already names the table at {catalog_location.path}. "
                "Give this warehouse a namespace prefix of its own."
            )
        return metadata


class SnapshotTable(Table):
    """A table that is fully overwritten on every run."""

    def exists(self) -> bool:
        return self.data.is_complete()

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        overwrite_writer(df).parquet(self.data.path)
        self.register()
        return self.read()


class BatchedTable(Table):
    """A table with one partition folder for each batch that added rows."""

    partition_types: ClassVar[Mapping[str, str]] = {BATCH: "bigint"}

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of all batches that have a partition folder."""
        partition_specs = (child.name.partition("=") for child in self.data.children())
        return sorted(
            int(value) for column, _, value in partition_specs if column == BATCH
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been fully written."""
        # Only the latest batch is ever replayed. An older ID means checkpoint progress was lost.
        if 0 <= batch_id < self._highest_batch:
            raise ValueError(
                f"{self.name} already holds batch {self._highest_batch}, but was given batch "
                f"{batch_id}. Restore the table and its checkpoint together."
            )
        self._highest_batch = max(self._highest_batch, batch_id)
        return self._batch_folder(batch_id).is_complete()

    def has_lost_progress(self) -> bool:
        return not self.checkpoint.exists() and any(
            batch_id >= 0 for batch_id in self.batch_ids()
        )

    def newest_batch(self) -> int | None:
        """Return the ID of the latest fully written batch, if any."""
        ids = reversed(self.batch_ids())
        return next(
            (
                batch_id
                for batch_id in ids
                if self._batch_folder(batch_id).is_complete()
            ),
            None,
        )

    def recover(self) -> None:
        """Publish any data that an earlier run fully staged but did not mark as published."""
        for staging_dir in self._unpublished():
            self._publish(staging_dir)
            (staging_dir / PUBLISHED_MARKER).create_text("")

    def leftovers(self) -> list[Location]:
        """List the staging folders left by interrupted runs. Later runs never remove them."""
        return (self.home / "staging").children()

    @cached_property
    def _highest_batch(self) -> int:
        """The highest batch ID. Safe to cache because the table's only writer keeps it current."""
        return max(self.batch_ids(), default=0)

    def _batch_folder(self, batch_id: int) -> Location:
        return self.data / f"{BATCH}={batch_id}"

    def _rewrite(self, prefix: str, df: DataFrame) -> None:
        """Stage `df`, then publish it. If interrupted after staging, `recover` finishes the job."""
        staging_dir = (self.home / "staging").new_folder(prefix)
        overwrite_writer(df).parquet(staging_dir.path)
        self._publish(staging_dir)
        staging_dir.remove()

    def _publish(self, staging_dir: Location) -> None:
        raise NotImplementedError

    def _unpublished(self) -> list[Location]:
        return [
            staging_dir
            for staging_dir in self.leftovers()
            if staging_dir.is_complete()
            and not (staging_dir / PUBLISHED_MARKER).exists()
        ]

    def _check_published(self) -> None:
        if self._unpublished():
            raise RuntimeError(
                f"Rewriting {self.name} stopped half-way. Run its job again."
            )


class AppendTable(BatchedTable):
    """An append-only table that writes each batch exactly once, even if it is replayed."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, overwriting any partial attempt."""
        if not self.has_batch(batch_id):
            self.replace_batch(df, batch_id)

    def replace_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt. Unsafe for tables read as streams."""
        output_df = df.selectExpr(*map(quoted, self.types))
        overwrite_writer(output_df).parquet(self._batch_folder(batch_id).path)

    def delete(
        self, flag_rows: Callable[[DataFrame], DataFrame], consumers: Sequence[Table]
    ) -> None:
        """Delete rows where `flag_rows` sets PENDING_DELETE, rewriting only the affected batches.

        Streams treat rewritten files as new data. `consumers` must list every table that streams
        from this one, and each must be fully caught up. They are marked to skip the rewritten rows.
        """
        self.recover()
        flagged_df = flag_rows(self._scan(self.types))
        affected_batches = [
            row[0]
            for row in flagged_df.filter(PENDING_DELETE)
            .select(BATCH)
            .distinct()
            .collect()
        ]
        if not affected_batches:
            return
        for consumer in consumers:
            if not (consumer.checkpoint / CAUGHT_UP_MARKER).exists():
                (consumer.checkpoint / CAUGHT_UP_MARKER).create_text("")
        retained_df = flagged_df.filter(
            col(BATCH).isin(affected_batches) & ~col(PENDING_DELETE)
        )
        retained_df = retained_df.selectExpr(
            *map(quoted, self.types), BATCH, f"true AS {REWRITTEN}"
        )
        # Add a placeholder row per batch so that batches with no remaining rows are rewritten too.
        placeholders = self.spark.range(1).select(
            explode(lit(affected_batches)).alias(BATCH)
        )
        self._rewrite(
            "kept", retained_df.unionByName(placeholders, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        self._check_published()
        return super().read()

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.types)).parquet(
            self._batch_folder(batch_id).path
        )

    def read_before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before `batch_id`."""
        return self._scan(self.types).filter(f"{BATCH} < {batch_id}").drop(BATCH)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream. A checkpointed consumer sees each row once."""
        self._check_published()
        batch_ids = self.batch_ids()
        for batch_id in {*batch_ids[:1], *batch_ids[-1:]}:
            if not self._batch_folder(batch_id).is_complete():
                raise RuntimeError(
                    f"Batch {batch_id} of {self.name} is unfinished. Load it first."
                )
        self.data.make_folder()
        schema = to_ddl({**self.types, REWRITTEN: "boolean"})
        return stream_files(self.data, "parquet", schema, files_per_batch)

    def _publish(self, staging_dir: Location) -> None:
        """Overwrite the partitions of the staged batches."""
        df = self.spark.read.parquet(staging_dir.path)
        writer = overwrite_writer(df.filter(REWRITTEN)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(BATCH).parquet(self.data.path)
        for batch_id, retained_count in (
            df.groupBy(BATCH).agg(count(REWRITTEN)).collect()
        ):
            if not retained_count:
                self.replace_batch(empty_dataframe(self.spark, self.types), batch_id)
            elif not self._batch_folder(batch_id).is_complete():
                (self._batch_folder(batch_id) / SUCCESS_MARKER).create_text("")
