"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardline.llm.arrays import release_memory, slice_by_size
from wardline.operators import sizing
from wardline.session import scoped_settings

Kernel = Callable[[pa.Array], Iterable[pa.Array | np.ndarray]]


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def annotate(
    rows: DataFrame,
    source: Column,
    fields: str,
    kernel: Kernel,
    size: Column | None = None,
) -> DataFrame:
    """Add the columns in the DDL string `fields` by applying `kernel` to arrays of `source` values.

    Existing columns with the same names are replaced and all others pass through, with no shuffle.
    Batches are sliced by each row's `size`, which defaults to the byte length of `source`, so the
    kernel's intermediate arrays stay small regardless of Spark's batch size.
    """
    added_schema = StructType.fromDDL(fields)
    size = octet_length(source) if size is None else size
    input_df = rows.select(
        "*", source.alias(uuid4().hex), size.alias(uuid4().hex)
    ).drop(*added_schema.names)
    positional_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    schema = StructType(positional_df.schema.fields[:-2] + added_schema.fields)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch.columns[-1].to_numpy()):
                *passthrough, values, _ = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough, *kernel(values)], names=schema.names
                )
            release_memory()

    return positional_df.mapInArrow(apply_kernel, schema).toDF(
        *input_df.columns[:-2], *added_schema.names
    )


def settled(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared working directory and clean up its shuffle files."""
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with scoped_settings(rows.sparkSession, shuffle_cleanup_conf):
        return sizing.materialize(rows)


def hash_fraction(*columns: str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / (1 << 53)
