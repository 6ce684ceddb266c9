"""Read the CSV files in a landing folder as numbered lines.

Deduplication depends on line order and file validation depends on the header, but Spark reads a
large file in independent blocks. A first pass therefore counts the lines in each block and captures
the header. Line numbers are then assigned by joining to that small index, so the lines themselves
are never sorted or grouped by file.

A file is identified by its relative path. Its landing time is its modification time, unless the
path contains a `landed=<epoch microseconds>` timestamp, which is preserved when the file is copied.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    count,
    first,
    instr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    split,
    struct,
    substr,
    timestamp_micros,
    transform,
)
from pyspark.sql.types import StructType

from wardline.functions.csv_text import unquote_field, split_fields
from wardline.operators.lookups import lookup_join
from wardline.operators.sizing import materialize
from wardline.sources.files import Location
from wardline.sources.tables import stream_files

STAMP = "landed"
SCHEMA_FILE = "schema.json"
MAX_COLUMNS = 1000

LINE_TYPES = {
    "file_id": "string",
    "line_no": "int",
    "landed_at": "timestamp",
    "line_text": "string",
}
BLOCK_TYPES = {
    "path": "string",
    "block_start": "bigint",
    "file_id": "string",
    "landed_at": "timestamp",
    "header": "string",
    "line_count": "bigint",
    "line_shift": "bigint",
}

_LINES_AND_ORIGIN = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS block_start",
    "_metadata.file_modification_time AS modified_at",
)


def stream_text(folder: Location, files_per_batch: int | None) -> DataFrame:
    """Stream lines from unprocessed files, along with their file and block metadata."""
    text_df = stream_files(
        folder, "text", "value string", files_per_batch, lineSep="\n"
    )
    return text_df.selectExpr(*_LINES_AND_ORIGIN)


def with_positions(text_df: DataFrame) -> DataFrame:
    """Add a `position` that is consecutive within each block. Apply directly after the scan."""
    return text_df.withColumn("position", monotonically_increasing_id())


def index_blocks(text_df: DataFrame, folder: Location) -> DataFrame:
    """Return one row per block with its file header and the offset from position to line number."""
    blocks = text_df.groupBy("path", "block_start", "modified_at").agg(
        count("*").alias("line_count"),
        F.min("position").alias("first_position"),
        min_by("line_text", "position").alias("first_line"),
    )
    file_window = Window.partitionBy("path").orderBy("block_start")
    lines_before = F.sum("line_count").over(file_window) - col("line_count")
    prefix = folder.uri_path.rstrip("/") + "/"
    file_id = substr("path", instr("path", prefix) + len(prefix))
    landed_micros = regexp_extract(file_id, rf"(?:^|/){STAMP}=(-?\d+)", 1).try_cast(
        "bigint"
    )
    return blocks.select(
        "path",
        "block_start",
        file_id.alias("file_id"),
        coalesce(timestamp_micros(landed_micros), "modified_at").alias("landed_at"),
        first("first_line").over(file_window).alias("header"),
        "line_count",
        (lines_before + 1 - col("first_position")).alias("line_shift"),
    )


def number_lines(text_df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Inner join the lines to the block index and compute `line_no`."""
    lines = lookup_join(text_df, blocks, ["path", "block_start"], "inner")
    return lines.selectExpr("*", "int(position + line_shift) AS line_no")


def read_lines(folder: Location) -> DataFrame:
    """Read all files in a landing folder as numbered lines."""
    text_df = folder.spark.read.text(
        folder.path, lineSep="\n", recursiveFileLookup=True
    )
    # Both passes must see the same blocks, but a batch scan recomputes its splits for every job.
    text_df = materialize(with_positions(text_df.selectExpr(*_LINES_AND_ORIGIN)))
    return number_lines(text_df, index_blocks(text_df, folder)).select(*LINE_TYPES)


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and lines that are empty or contain only spaces."""
    return lines.filter("line_no > 1 AND trim(line_text) <> ''")


def column_indices(columns: list[str], names: Column) -> Column:
    """Return the first zero-based index of each column in the header `names`, or -1 if absent."""
    return transform(
        lit(columns), lambda name: array_position(names, name).cast("int") - 1
    )


def normalized_header_names() -> Column:
    """Return the `header` fields, lowercased and stripped of surrounding quotes and spaces."""
    return transform(split_fields("header"), lambda name: lower(btrim(name, lit(' "'))))


def header_names() -> Column:
    """Lowercase `header` and split it on every comma."""
    return split(lower("header"), ",")


def has_valid_header(key: str) -> Column:
    """Check that `header` contains `key` and has no empty or duplicate column names."""
    names = header_names()
    return array_contains(names, key) & (
        array_distinct(array_remove(names, "")) == names
    )


def infer_columns(folder: Location, key: str) -> list[str]:
    """Return the distinct column names from all valid headers, in order of first arrival."""
    text_df = folder.spark.read.text(
        folder.path, lineSep="\n", recursiveFileLookup=True
    )
    # Read only the first block of each file, regardless of file size.
    first_blocks = text_df.filter("_metadata.file_block_start = 0").selectExpr(
        *_LINES_AND_ORIGIN
    )
    names = (
        index_blocks(with_positions(first_blocks), folder)
        .filter(has_valid_header(key))
        .select(
            "landed_at", "file_id", posexplode(header_names()).alias("place", "name")
        )
        .groupBy("name")
        .agg(F.min(struct("landed_at", "file_id", "place")).alias("first_seen"))
        .orderBy("first_seen")
        .select("name")
        .take(MAX_COLUMNS + 1)
    )
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"The files in {folder.path} name more than {MAX_COLUMNS} columns."
        )
    return [row.name for row in names]


def parse_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Parse data lines into lineage and string columns, using the field indices in `places`.

    Missing fields are null, and extra fields are dropped.
    """
    fields_df = data_lines(lines).withColumn("fields", split_fields("line_text"))
    values = [unquote_field(f"get(fields, places[{i}])") for i in range(len(columns))]
    lineage_cols = ["file_id", "line_no", "landed_at"]
    return fields_df.select(*lineage_cols, *values).toDF(*lineage_cols, *columns)


def save_schema_if_absent(
    file: Location, schema_factory: Callable[[], StructType | None]
) -> None:
    """Save the schema returned by `schema_factory`, if any, unless `file` already exists."""
    if not file.exists() and (schema := schema_factory()) is not None:
        file.create_text(schema.json())


def load_schema(file: Location) -> StructType:
    """Load the schema from `file`, or return an empty schema if the file does not exist."""
    return (
        StructType.fromJson(json.loads(file.read_text()))
        if file.exists()
        else StructType()
    )
