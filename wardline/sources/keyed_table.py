"""Merge-on-read upserts on plain Parquet, writing only the rows in each batch.

Corrections can affect rows of any age, so rewriting the affected partitions would rewrite most of
the table on every batch. Instead, a batch is matched against the stored keys and appended as one
folder of inserts, updates and deletes, where each update or delete references the stored row that
it supersedes. The current table consists of all rows that have not been superseded. `compact`
physically deletes superseded rows, and a merge triggers it once enough have accumulated.

A table that is too large for one task is bucketed by a hash of its key. All versions of a row share
a bucket, so neither reading the table nor matching a batch shuffles the stored rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from wardline.feeds import to_ddl
from wardline.operators import sizing
from wardline.operators.arrivals import (
    ARRIVAL_TYPES,
    Keep,
    arrival_sort_key,
    deduplicate_by_key,
    with_text_file_ids,
    deduplicate_hot_keys,
)
from wardline.operators.lookups import join_on
from wardline.operators.reshaping import union_by_name
from wardline.sources.files import SUCCESS_MARKER, Location
from wardline.sources.tables import BATCH, BatchedTable, overwrite_writer

ACTION = "action"
BUCKETS_FILE = "_BUCKETS"
MAX_BUCKETS = 100_000

# Compaction thresholds: the fraction of table bytes taken up by updates and deletes, the number of
# batch folders, and the ratio of the estimated bucket count to the current one.
MAX_REPLACED_SHARE = 0.2
MAX_BATCH_FOLDERS = 1000
MAX_BUCKET_GROWTH = 4

# Approximate size ratio of stored rows to raw rows, due to digests, attributes and row references.
RAW_ROW_GROWTH = 4

# Column holding the ID of the task that writes each row of a large batch.
TASK = "_task"
# Maximum number of write tasks whose key lookups are served by a single bucket read task.
MAX_TASKS_PER_BUCKET = 32

# A stored row is identified by its batch ID and row number. In a bucketed table it also has a slot,
# the hash that determines its bucket.
ROW_POSITION_COLUMNS = (BATCH, "row_no", "slot")
_LINK_TYPES = {
    "slot": "bigint",
    "row_no": "bigint",
    "old_batch": "bigint",
    "old_row_no": "bigint",
}
_ROW_NUMBER = "monotonically_increasing_id() AS row_no"
_OLD_ROW_REF = (f"{BATCH} AS old_batch", "row_no AS old_row_no")
_NULL_OLD_ROW_REF = ("bigint(NULL) AS old_batch", "bigint(NULL) AS old_row_no")
_ROW_JOIN_CONDITION = f"new.old_batch = old.{BATCH} AND new.old_row_no = old.row_no"
# Compare by subtraction so that slot is the only join key and Spark can use a bucketed join.
_SLOT_ROW_JOIN_CONDITION = f"new.slot = old.slot AND new.old_batch - old.{BATCH} = 0 AND new.old_row_no - old.row_no = 0"

Transform = Callable[[DataFrame], DataFrame]


class KeyedTable(BatchedTable):
    """A table with one row per key.

    `keep` retains the first or last row in arrival order, making the result independent of batch
    boundaries. Without it, the later batch takes precedence. Unless `null_is_key` is set, rows with
    a null key never match and are always inserted. `private_types` defines internal columns that
    are stored but excluded from `read`. `sorted_by` optionally sorts files by a filter column.
    """

    partition_types: ClassVar[Mapping[str, str]] = {BATCH: "bigint", ACTION: "string"}

    def __init__(
        self,
        name: str,
        home: Location,
        column_types: Mapping[str, str],
        keys: Sequence[str],
        *,
        keep: Keep | None = None,
        null_is_key: bool = False,
        private_types: Mapping[str, str] | None = None,
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(name, home, column_types)
        self.keys = list(keys)
        self.keep = keep
        self.null_is_key = null_is_key
        self._sorted_by = sorted_by
        self._versions = f"{name}_versions"
        self._has_key = " AND ".join(
            f"({null_is_key} OR isnotnull({key}))" for key in keys
        )
        self._key_slot = f"xxhash64({', '.join(keys)})"
        self._new_slot = f"coalesce(_spare_slot, {self._key_slot})"
        self._row_types = {**column_types, **(private_types or {})}
        if keep:
            self._row_types["arrival"] = f"struct<{to_ddl(ARRIVAL_TYPES)}>"
        self._stored_types = {**self._row_types, **_LINK_TYPES}

    def read(self) -> DataFrame:
        return self.read_stored().selectExpr(*self.types)

    def read_versions(self) -> DataFrame:
        """Return all stored row versions. Unlike `read`, this is always a plain scan."""
        return self._scan(self._stored_types)

    def read_stored(self) -> DataFrame:
        """Return current rows with private and metadata columns, ignoring an incomplete batch."""
        self._check_published()
        latest_batch_id = self.newest_batch()
        is_committed = (
            "false" if latest_batch_id is None else f"{BATCH} <= {latest_batch_id}"
        )
        if self.bucket_count() > 1:
            # Spark only reads bucketing metadata from the catalog.
            self._register_versions()
            return self.spark.sql(self._current_rows("*", is_committed))
        df = self.read_versions().filter(f"{is_committed} AND {ACTION} <> 'removed'")
        replacements = self._replacements()
        if replacements is None:
            return df
        superseded_refs = replacements.filter(is_committed).select(
            "old_batch", "old_row_no"
        )
        return join_on(
            df, superseded_refs.toDF(BATCH, "row_no"), [BATCH, "row_no"], "left_anti"
        )

    def read_with_actions(self, batch_id: int) -> DataFrame:
        """Return current rows with their action in the latest batch: inserted, updated or kept."""
        action = f"if({BATCH} = {batch_id}, {ACTION}, 'kept') AS {ACTION}"
        return self.read_stored().selectExpr(*self.types, action)

    def bucket_count(self) -> int:
        file = self.data / BUCKETS_FILE
        return int(file.read_text()) if file.exists() else 1

    def merge(
        self,
        df: DataFrame,
        batch_id: int,
        *,
        remove_if: str = "false",
        extend: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert a batch, replacing matched rows in full. Replaying a batch is a no-op.

        `df` must have at most one row per key and, if `keep` is set, the arrival columns. A row
        that satisfies `remove_if` deletes its key from the table. `extend` can add columns after
        matching, which keeps them out of the join's shuffle.
        """
        self.recover()
        if not self.has_batch(batch_id):
            changes = self.match(df)
            self.apply(extend(changes) if extend else changes, batch_id, remove_if)

    def merge_arrivals(
        self,
        raw_df: DataFrame,
        batch_id: int,
        prepare: Transform,
        extend: Transform,
        lookups: Mapping[KeyedTable, Sequence[str]] | None = None,
    ) -> None:
        """Deduplicate and upsert raw rows read directly from files. Requires a single key column.

        A large batch uses one shuffle for deduplication, matching and bucketing. `prepare` runs
        before that shuffle. `extend` adds columns after it and must not shuffle. `lookups` maps
        tables referenced by the rows to SQL expressions for the columns to select from them. These
        columns are sent directly to the write tasks and are null for unmatched keys.
        """
        (key,) = self.keys
        if sizing.is_small(raw_df) and not lookups:
            df = deduplicate_by_key(
                raw_df, key, self.keep, null_is_key=self.null_is_key
            )
            self.merge(df, batch_id, extend=lambda changes: extend(prepare(changes)))
            return
        self.recover()
        if self.has_batch(batch_id):
            return
        has_rows = self.newest_batch() is not None
        if has_rows and self._needs_compacting():
            self.compact()
        self._choose_buckets(raw_df, RAW_ROW_GROWTH)
        num_tasks = _write_task_count(raw_df, self.bucket_count())
        assigned_df = self._with_tasks(raw_df, num_tasks)
        raw_df = deduplicate_hot_keys(
            assigned_df, key, self.keep, null_is_key=self.null_is_key
        )
        df = self._winners_by_task(prepare(raw_df), num_tasks)
        if has_rows:
            candidates = self._rivals(
                self.read_stored(), raw_df.filter(self._has_key)
            ).selectExpr(
                f"{_task_id_sql(self._key_slot, num_tasks)} AS old_task",
                f"{key} AS old_key",
                "arrival AS old_arrival",
                *_OLD_ROW_REF,
            )
            equality_op = "<=>" if self.null_is_key else "="
            condition = F.expr(f"{TASK} = old_task AND {key} {equality_op} old_key")
            df = self._beating(
                df.join(
                    _repartition_by_task(candidates, "old_task", num_tasks),
                    condition,
                    "left",
                )
            )
        else:
            df = df.selectExpr("*", *_NULL_OLD_ROW_REF)
        for table, columns in (lookups or {}).items():
            lookup_df = _repartition_by_task(
                table._answers(assigned_df, columns), "asking_task", num_tasks
            )
            condition = F.expr(f"{TASK} = asking_task AND {table.keys[0]} = asked_key")
            df = df.join(lookup_df, condition, "left").drop("asking_task", "asked_key")
        self._add_batch(extend(df), batch_id, "false", dealt=True)

    def match(self, df: DataFrame, with_old_rows: bool = False) -> DataFrame:
        """Match each incoming row to the stored row it supersedes (the first phase of a merge).

        Rows rejected by the `keep` policy are dropped. If the table already has rows,
        `with_old_rows` includes the superseded row as `old_row`.
        """
        if self.keep:
            df = with_text_file_ids(df).withColumn("arrival", arrival_sort_key())
        if self.newest_batch() is None:
            return df.selectExpr("*", *_NULL_OLD_ROW_REF)
        if self._needs_compacting():
            self.compact()

        old_cols = [*self.keys, *_OLD_ROW_REF]
        old_cols += ["arrival AS old_arrival"] if self.keep else []
        old_cols += (
            [f"struct({', '.join(self.types)}) AS old_row"] if with_old_rows else []
        )
        stored_df = self.read_stored()
        if sizing.is_small(stored_df) and sizing.is_small(df):
            joined_df = self._left_join(df, stored_df.selectExpr(*old_cols))
        else:
            # Rows with null keys bypass the join to avoid skewing them into a single task.
            df = sizing.materialize(df)
            keyed_df = df.filter(self._has_key)
            null_key_df = df.filter(f"NOT ({self._has_key})")
            candidates = self._rivals(stored_df, keyed_df)
            joined_df = union_by_name(
                [
                    self._left_join(keyed_df, candidates.selectExpr(*old_cols)),
                    null_key_df,
                ]
            )
        return self._beating(joined_df) if self.keep else joined_df

    def apply(
        self, changes: DataFrame, batch_id: int, remove_if: str = "false"
    ) -> None:
        """Write the changes returned by `match` (the second phase of a merge)."""
        self._choose_buckets(changes)
        effective_changes = changes.filter(
            f"old_row_no IS NOT NULL OR NOT ({remove_if})"
        )
        self._add_batch(effective_changes, batch_id, remove_if)

    def update(
        self,
        updates: DataFrame,
        remove_if: str = "false",
        extend: Transform | None = None,
    ) -> None:
        """Replace stored rows with `updates`, which must be modified rows from `read_stored`.

        `extend` adds columns after the rows are repartitioned by bucket and must not shuffle.
        """
        df = updates.drop("old_batch", "old_row_no").selectExpr("*", *_OLD_ROW_REF)
        df = self._deal(df, self.bucket_count())
        # Negative batch IDs cannot collide with those of the stream that feeds the table.
        batch_id = min([0, *self.batch_ids()]) - 1
        self._add_batch(extend(df) if extend else df, batch_id, remove_if, dealt=True)

    def compact(
        self, row_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Rewrite the table without superseded rows, rebucketing it for its current size.

        If `row_filter` is given, the rows it excludes are physically deleted from all files.
        """
        self.recover()
        latest_batch_id = self.newest_batch()
        if latest_batch_id is not None:
            df = row_filter(self.read_stored()) if row_filter else self.read_stored()
            self._rewrite(str(latest_batch_id), df.selectExpr(*self._row_types))

    def register(self) -> None:
        """Register the current rows as a view and all row versions as `<name>_versions`."""
        self._register_versions()
        query = self._current_rows(", ".join(self.types), "true")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _register_versions(self) -> None:
        num_buckets = self.bucket_count()
        bucket_clause = (
            f"CLUSTERED BY (slot) INTO {num_buckets} BUCKETS" if num_buckets > 1 else ""
        )
        self._register_files(self._versions, self._stored_types, bucket_clause)

    def _current_rows(self, columns: str, predicate: str) -> str:
        versions_sql = f"SELECT * FROM {self._versions} WHERE {predicate}"
        is_bucketed = self.bucket_count() > 1
        return f"""
            SELECT {"/*+ SHUFFLE_HASH(new) */" if is_bucketed else ""} {columns}
            FROM ({versions_sql} AND {ACTION} <> 'removed') old
            ANTI JOIN ({versions_sql} AND {ACTION} <> 'inserted') new
                ON {_SLOT_ROW_JOIN_CONDITION if is_bucketed else _ROW_JOIN_CONDITION}
        """

    def _left_join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return join_on(
            left_df, right_df, self.keys, "left", null_is_key=self.null_is_key
        )

    def _rivals(self, stored_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
        """Return the stored rows whose slot matches a key hash in `keyed_df`."""
        stored_slot = "slot" if self.bucket_count() > 1 else self._key_slot
        lookup_slots = keyed_df.selectExpr(f"{self._key_slot} AS wanted")
        return stored_df.join(
            lookup_slots, F.expr(f"{stored_slot} = wanted"), "left_semi"
        )

    def _beating(self, joined_df: DataFrame) -> DataFrame:
        comparison_op = "<" if self.keep == "first" else ">"
        return joined_df.filter(
            f"old_row_no IS NULL OR arrival {comparison_op} old_arrival"
        )

    def _answers(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Look up `columns` for each distinct (key, TASK) pair in `df`.

        Keys are shuffled to the buckets as hashes only. A hot key is looked up once per task.
        """
        (key,) = self.keys
        lookup_keys = df.select(key, TASK).filter(isnotnull(key))
        if hot_keys := sizing.hot_key_hashes(lookup_keys, [key]):
            is_hot = sizing.key_hash([key]).isin(hot_keys)
            lookup_keys = lookup_keys.filter(~is_hot).unionByName(
                lookup_keys.filter(is_hot).distinct()
            )
        stored_df = self.read_stored()
        num_buckets = self.bucket_count()
        num_partitions = max(
            num_buckets,
            math.ceil(sizing.estimate_task_count(df) / MAX_TASKS_PER_BUCKET),
        )
        if num_buckets == 1 or num_partitions > num_buckets:
            stored_df = stored_df.withColumn(
                "slot", F.expr(self._key_slot)
            ).repartition(num_partitions, "slot")
        lookup_slots = lookup_keys.selectExpr(
            f"{self._key_slot} AS wanted", f"{TASK} AS asking_task"
        )
        lookup_slots = lookup_slots.repartition(num_partitions, "wanted").distinct()
        matched_df = stored_df.join(lookup_slots.hint("merge"), F.expr("slot = wanted"))
        return matched_df.selectExpr("asking_task", f"{key} AS asked_key", *columns)

    def _with_tasks(self, raw_df: DataFrame, num_tasks: int) -> DataFrame:
        """Assign each row a TASK by slot. Rows without a key are salted by source position."""
        salt = f"xxhash64(spark_partition_id(), {', '.join(ARRIVAL_TYPES)})"
        salted_df = raw_df.selectExpr(
            "*", f"if({self._has_key}, NULL, {salt}) AS _spare_slot"
        )
        return salted_df.withColumn(
            TASK, F.expr(_task_id_sql(self._new_slot, num_tasks))
        )

    def _winners_by_task(self, df: DataFrame, num_tasks: int) -> DataFrame:
        """Repartition by TASK and keep the first or last row per key, plus all keyless rows."""
        partitioned_df = df.repartitionById(num_tasks, TASK).withColumn(
            "slot", F.expr(self._new_slot)
        )
        direction = "ASC" if self.keep == "first" else "DESC"
        order_by = ", ".join(f"{name} {direction}" for name in ARRIVAL_TYPES)
        partition_by = ", ".join([*self.keys, "slot", TASK])
        rank_sql = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        )
        ranked_df = partitioned_df.drop("_spare_slot").selectExpr(
            "*", f"{rank_sql} AS _place"
        )
        deduplicated_df = ranked_df.filter(f"_place = 1 OR NOT ({self._has_key})").drop(
            "_place"
        )
        return with_text_file_ids(deduplicated_df).withColumn(
            "arrival", arrival_sort_key()
        )

    def _slot_of(self, df: DataFrame) -> str:
        """Return SQL for the slot. New rows without a key hash their partition ID and values."""
        if "slot" in df.columns:
            return "slot"
        salt = f"xxhash64(spark_partition_id(), {', '.join(self._row_types)})"
        return f"if({self._has_key}, {self._key_slot}, {salt})"

    def _add_batch(
        self, df: DataFrame, batch_id: int, remove_if: str, dealt: bool = False
    ) -> None:
        action = (
            f"if(old_row_no IS NULL, 'inserted', if({remove_if}, 'removed', 'updated'))"
        )
        num_buckets = self.bucket_count()
        df = df if dealt else self._deal(df, num_buckets)
        self._write(df, self._batch_folder(batch_id), {ACTION: action}, num_buckets)

    def _deal(self, df: DataFrame, num_buckets: int) -> DataFrame:
        if num_buckets == 1:
            return df
        hashed_df = df.withColumn("slot", F.expr(self._slot_of(df)))
        return hashed_df.repartition(_write_task_count(df, num_buckets), "slot")

    def _write(
        self,
        df: DataFrame,
        folder: Location,
        partition_exprs: Mapping[str, str],
        num_buckets: int,
    ) -> None:
        columns = [*self._row_types, "old_batch", "old_row_no", _ROW_NUMBER]
        columns += [f"{expr} AS {name}" for name, expr in partition_exprs.items()]
        if num_buckets == 1:
            df = df.selectExpr(*columns)
            if self._sorted_by:
                df = df.sortWithinPartitions(*partition_exprs, self._sorted_by)
            overwrite_writer(df).partitionBy(*partition_exprs).parquet(folder.path)
            return
        writer = overwrite_writer(df.selectExpr(*columns, "slot")).partitionBy(
            *partition_exprs
        )
        # Rows compress better when sorted by key than by hash.
        writer = writer.bucketBy(num_buckets, "slot").sortBy(
            self._sorted_by or self.keys[0]
        )
        # Bucketed writes require a named table. It is external, so dropping it keeps the files.
        name = f"{self.name}_{uuid4().hex}"
        writer.saveAsTable(name, format="parquet", path=folder.absolute)
        self.spark.sql(f"DROP TABLE {name}")

    def _choose_buckets(
        self, first_batch_df: DataFrame, growth_factor: int = 1
    ) -> None:
        if not self.batch_ids() and self.bucket_count() == 1:
            self._record_buckets(_estimate_bucket_count(first_batch_df, growth_factor))

    def _record_buckets(self, num_buckets: int) -> None:
        if num_buckets > 1:
            (self.data / BUCKETS_FILE).create_text(str(num_buckets))

    def _replacements(self) -> DataFrame | None:
        """Read the row references of updates and deletes separately, so their size is known."""
        folders = self.data / f"{BATCH}=*" / f"{ACTION}={{updated,removed}}"
        if not folders.matches_anything():
            return None
        reader = self.spark.read.schema(to_ddl({**_LINK_TYPES, **self.partition_types}))
        return reader.option("basePath", self.data.path).parquet(folders.path)

    def _needs_compacting(self) -> bool:
        versions = self.read_versions()
        replacements = self._replacements()
        needs_rebucketing = (
            _estimate_bucket_count(versions) >= MAX_BUCKET_GROWTH * self.bucket_count()
        )
        if needs_rebucketing or len(self.batch_ids()) >= MAX_BATCH_FOLDERS:
            return True
        if replacements is None or sizing.is_small(replacements):
            return False
        return sizing.input_bytes(
            replacements
        ) > MAX_REPLACED_SHARE * sizing.input_bytes(versions)

    def _publish(self, staging_dir: Location) -> None:
        """Overwrite the table with the staged rows, taking the batch ID from the folder name."""
        batch_id = int(staging_dir.name.rpartition("-")[0])
        df = self.spark.read.schema(to_ddl(self._row_types)).parquet(staging_dir.path)
        num_buckets = _estimate_bucket_count(df)
        df = self._deal(df.selectExpr("*", *_NULL_OLD_ROW_REF), num_buckets)
        self._write(
            df, self.data, {BATCH: str(batch_id), ACTION: "'inserted'"}, num_buckets
        )
        self._record_buckets(num_buckets)
        (self._batch_folder(batch_id) / SUCCESS_MARKER).create_text("")


def _task_id_sql(slot_sql: str, num_tasks: int) -> str:
    """Return SQL that maps a slot to a task ID, using the same hash as bucketing."""
    return f"pmod(hash({slot_sql}), {num_tasks})"


def _repartition_by_task(df: DataFrame, task_col: str, num_tasks: int) -> DataFrame:
    """Repartition `df` by write task so it can be joined without shuffling the other side."""
    return df.repartitionById(num_tasks, task_col).hint("shuffle_hash")


def _write_task_count(df: DataFrame, num_buckets: int) -> int:
    """Round the task count up to a multiple of `num_buckets`, so each task writes to one bucket."""
    return num_buckets * math.ceil(sizing.estimate_task_count(df) / num_buckets)


def _estimate_bucket_count(df: DataFrame, growth_factor: int = 1) -> int:
    """Return the bucket count for the input size times `growth_factor`, or 1 if it is unknown."""
    size_bytes = growth_factor * sizing.input_bytes(df)
    num_buckets = (
        math.ceil(size_bytes / sizing.limit(df, sizing.BUCKET_BYTES))
        if size_bytes < 2**62
        else 1
    )
    return min(max(num_buckets, 1), MAX_BUCKETS)
