"""Restore archived source files, stored as one row per line, to a landing directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lag,
    lit,
    lpad,
    min_by,
    regexp_replace,
    repeat,
    unix_micros,
)

from wardline.operators.arrivals import file_id_as_number, file_id_as_text
from wardline.operators.lookups import lookup_join
from wardline.operators.sizing import shuffle_partitions
from wardline.sources.files import Location
from wardline.sources.landing import STAMP

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINES_PER_FILE = 500_000
_LINE_END = "\r\n"


def land_files(
    lines: DataFrame, landing_dir: Location, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write (file_id, line_no, landed_at, line_text) rows as CSV files, preserving each line.

    Each path includes the landing time and file ID to preserve the original load order. Each file
    is written by a single task, so large files are split into consecutive chunks with the same header.
    """

    def chunk_index_sql(line_no_column: str) -> str:
        return f"greatest({line_no_column} - 2, 0) div {lines_per_file}"

    file_metadata = lines.groupBy("file_id").agg(
        unix_micros(min_by("landed_at", "line_no")).alias("stamp"),
        expr("max(if(line_no = 1, line_text, ''))").alias("header"),
        expr(f"max({chunk_index_sql('line_no')})").alias("last_piece"),
    )
    # Readers strip a leading BOM as the encoding signature, so double one that is part of the header.
    header = regexp_replace("header", f"^{BYTE_ORDER_MARK}", BYTE_ORDER_MARK * 2)
    header_lines = file_metadata.withColumn("line_text", header).selectExpr(
        "file_id",
        "stamp",
        "explode(sequence(0, last_piece)) AS piece",
        "1 AS line_no",
        "line_text",
    )
    data_lines = lookup_join(
        lines.filter("line_no > 1"),
        file_metadata.select("file_id", "stamp"),
        ["file_id"],
    )
    data_lines = data_lines.selectExpr(
        "file_id",
        "stamp",
        f"{chunk_index_sql('line_no')} AS piece",
        "line_no",
        "line_text",
    )

    # Fill gaps in the archive with blank lines to preserve the original line numbers.
    previous_line_no = greatest(
        lag("line_no").over(Window.partitionBy(STAMP).orderBy("line_no")),
        col("piece") * lines_per_file + 1,
    )
    blank_lines = repeat(
        lit(_LINE_END), (col("line_no") - previous_line_no - 1).cast("int")
    )
    chunk_suffix = lpad(col("piece").cast("string"), 10, "0")
    partition_value = concat_ws("_", "stamp", file_id_as_text(), chunk_suffix)
    (
        header_lines.unionByName(data_lines)
        .withColumn(STAMP, partition_value)
        .repartition(shuffle_partitions(lines), STAMP)
        .withColumn("line_text", concat(blank_lines, "line_text"))
        .sortWithinPartitions(STAMP, "line_no")
        .select(STAMP, "line_text")
        .write.mode("append")
        .partitionBy(STAMP)
        .text(landing_dir.path, lineSep=_LINE_END)
    )


def archived_origin(lines_per_file: int = LINES_PER_FILE) -> tuple[Column, Column]:
    """Return the archive file ID and line number for a bronze row loaded from a restored file."""
    chunk_index = expr("int(regexp_extract(file_id, '_([0-9]+)/'))")
    return (
        file_id_as_number("split(file_id, '_')[1]"),
        col("line_no") + chunk_index * lines_per_file,
    )
