"""Corpus-wide lookups for every word position, without one Spark row per position.

Documents are hash-partitioned by id into shards of bounded size. Each shard pre-aggregates its
positions and sends one request per hash to that hash's bucket. A bucket receives all requests for
its hashes and responds only to the relevant ones. Records are shuffled as arrays, one row per shard
and bucket. Pre-aggregation prevents bucket skew, even if one passage makes up a third of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from wardline.llm.arrays import RaggedArray, release_memory, run_starts
from wardline.llm.frames import settled
from wardline.operators import sizing
from wardline.operators.lookups import lookup_join

SHARD_BYTES = 8 << 20
# Estimated per-row overhead, excluding the text.
ROW_BYTES = 64

# Equal-length columns. Records sent or received by a shard include a `bucket` column.
Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Documents with a `shard` column. `count` is the number of shards and also of buckets."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        reduce_skewed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Shards:
        """Partition `docs` (doc_id, text, ...) into shards.

        Rows with the same id are colocated unless they would exceed the shard size. Such skewed
        rows are passed through `reduce_skewed`, if provided, and then distributed individually.
        """
        row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
        is_skewed = (F.count("*") > 1) & (F.sum(row_size) > SHARD_BYTES)
        doc_sizes = docs.groupBy("doc_id").agg(
            F.sum(row_size).alias("size"), is_skewed.alias("heavy")
        )
        total_bytes, has_skew = doc_sizes.agg(F.sum("size"), bool_or("heavy")).first()
        num_partitions = sizing.shuffle_partitions(docs)
        num_shards = num_partitions * max(
            math.ceil((total_bytes or 0) / SHARD_BYTES / num_partitions), 1
        )

        def assign_shards(rows: DataFrame, key: Column | str) -> DataFrame:
            return rows.withColumn(
                "shard", pmod(xxhash64(key), lit(num_shards)).cast("int")
            )

        if not has_skew:
            return cls(assign_shards(docs, "doc_id"), num_shards)
        flagged_df = lookup_join(
            docs, doc_sizes.filter("heavy").drop("size"), ["doc_id"], null_is_key=True
        )
        regular_df, skewed_df = (
            flagged_df.filter(condition).drop("heavy")
            for condition in ("heavy IS NULL", "heavy")
        )
        # Materialize so that each row is assigned to the same shard on every pass.
        rebalanced_df = settled(
            assign_shards(
                reduce_skewed(skewed_df) if reduce_skewed else skewed_df,
                monotonically_increasing_id(),
            )
        )
        return cls(
            assign_shards(regular_df, "doc_id").unionByName(rebalanced_df), num_shards
        )

    def each(
        self,
        func: Callable[[pa.Table, Records], pa.Table],
        schema: StructType | str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each shard's documents, sorted by id, and that shard's `responses`."""

        def process_shard(docs: pa.Table, shard_responses: Records) -> pa.Table:
            release_memory()
            return func(_sort_documents(docs), shard_responses)

        grouped = self._by("shard", self.rows)
        if responses is None:
            return grouped.applyInArrow(lambda docs: process_shard(docs, {}), schema)
        return grouped.cogroup(self._by("shard", responses)).applyInArrow(
            lambda docs, packed: process_shard(docs, _unpack(packed, "bucket")), schema
        )

    def ask(
        self,
        build_requests: Callable[[pa.Table, Records], Records],
        fields: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Run `build_requests` on each shard and pack its records, with `fields`, by bucket."""

        def pack_requests(docs: pa.Table, shard_responses: Records) -> pa.Table:
            return _pack(
                build_requests(docs, shard_responses),
                "bucket",
                "shard",
                docs["shard"][0],
            )

        return self.each(pack_requests, _packed_schema(fields), responses)

    def answer(
        self, requests: DataFrame, resolve: Callable[[Records], Records], fields: str
    ) -> DataFrame:
        """Resolve each bucket's requests to responses with `fields`. Both include the `shard`."""

        def resolve_bucket(packed: pa.Table) -> pa.Table:
            return _pack(
                resolve(_unpack(packed, "shard")),
                "shard",
                "bucket",
                packed["bucket"][0],
            )

        return self._by("bucket", requests).applyInArrow(
            resolve_bucket, _packed_schema(fields)
        )

    def _by(self, id_col: str, rows: DataFrame) -> GroupedData:
        """Group by shard or bucket, partitioned round-robin. Hashing so few keys causes skew."""
        return rows.repartitionById(sizing.shuffle_partitions(rows), id_col).groupBy(
            id_col
        )


def hashes_to_addresses(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each hash to an address: a bucket id and a 32-bit code packed into one integer.

    The bucket count scales with the corpus, so the collision rate stays at about one hash in
    3,000. Use addresses only for lookups where a collision just causes extra work.
    """
    return ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def split_addresses(addresses: np.ndarray) -> Records:
    return {
        "bucket": (addresses >> 32).astype(np.int32),
        "code": addresses.astype(np.int32),
    }


def combine_addresses(records: Records) -> np.ndarray:
    return records["bucket"].astype(np.int64) << 32 | records["code"].view(np.uint32)


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.take(
        pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "descending")])
    )


def _packed_schema(fields: str) -> StructType:
    routing_fields = [StructField(name, IntegerType()) for name in ("shard", "bucket")]
    array_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in StructType.fromDDL(fields)
    ]
    return StructType(routing_fields + array_fields)


def _pack(
    records: Records, target_col: str, source_col: str, source_id: pa.Scalar
) -> pa.Table:
    order = np.argsort(records[target_col], kind="stable")
    target_ids = records[target_col][order]
    starts = np.flatnonzero(run_starts(target_ids))
    offsets = np.append(starts, len(order))
    routing_cols = {
        target_col: target_ids[starts],
        source_col: pa.repeat(source_id, len(starts)),
    }
    array_cols = {
        name: RaggedArray(values[order], offsets).to_lists()
        for name, values in records.items()
        if name != target_col
    }
    return pa.table(
        {"shard": routing_cols["shard"], "bucket": routing_cols["bucket"], **array_cols}
    )


def _unpack(packed: pa.Table, source_col: str) -> Records:
    array_cols = {
        name: packed[name].combine_chunks() for name in packed.column_names[2:]
    }
    lengths = next(iter(array_cols.values())).value_lengths().to_numpy()
    records = {
        name: column.flatten().to_numpy(zero_copy_only=False)
        for name, column in array_cols.items()
    }
    return {source_col: np.repeat(packed[source_col].to_numpy(), lengths), **records}
