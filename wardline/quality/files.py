"""Audits of delivered CSV files: header drift, malformed lines and type mismatches.

Each job takes a directory containing a landing folder or a line archive for every feed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from wardline.feeds import FEEDS, Feed
from wardline.functions.csv_text import unquote_field, has_stray_quote, split_fields
from wardline.functions.values import NUMBER_PATTERN, INTEGER_PATTERN
from wardline.operators.lookups import lookup_join
from wardline.operators.reshaping import union_by_name
from wardline.session import run_concurrently
from wardline.sources.datasets import Extract
from wardline.sources.files import Location
from wardline.sources.landing import data_lines, save_schema_if_absent, load_schema
from wardline.sources.warehouse import Warehouse

# Candidate types in inference order, each mapped to the regex its untrimmed values must match.
INFERRED_TYPES = {
    "int": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}


def csv_header_drift(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Classify each file's header as 'ok', 'reordered', 'changed' or 'no_header'.

    Only the 'ok' files are loaded into bronze.
    """
    deliveries = Extract(Location(spark, deliveries_dir))
    files = (
        _all_lines(deliveries)
        .groupBy("folder", "file_id")
        .agg(
            expr(
                "coalesce(split(max(if(line_no = 1, line_text, NULL)), ','), array()) AS names"
            ),
            count("*").alias("line_count"),
        )
    )
    return files.withColumn("expected", split(_expected_header(), ",")).selectExpr(
        "folder",
        "file_id",
        """
        CASE
            WHEN names = expected THEN 'ok'
            WHEN sort_array(names) = sort_array(expected) THEN 'reordered'
            WHEN arrays_overlap(names, expected) THEN 'changed'
            ELSE 'no_header'
        END AS status
        """,
        "array_join(array_except(expected, names), ',') AS missing_columns",
        "size(filter(names, name -> NOT array_contains(expected, name))) AS extra_columns",
        "line_count",
    )


def csv_rescued_lines(
    spark: SparkSession, deliveries_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write lines that the bronze load pads, truncates or misparses to `bronze.rescued_lines`."""
    deliveries = Extract(Location(spark, deliveries_dir))
    lines = data_lines(_files_with_header(_all_lines(deliveries), _expected_header()))
    text_column = "line_text"
    field_count = col("field_count")
    expected_count = size(split(_expected_header(), ","))
    problem = (
        when(field_count.isNull(), "stray_quote")
        .when(field_count < expected_count, "too_few_fields")
        .otherwise("too_many_fields")
    )
    rescued_lines = (
        lines.withColumn(
            "field_count",
            when(~has_stray_quote(text_column), size(split_fields(text_column))),
        )
        .filter(~field_count.eqNullSafe(expected_count))
        .select(
            "folder",
            "file_id",
            "line_no",
            problem.alias("problem"),
            field_count,
            text_column,
        )
    )
    return _resolve_warehouse(deliveries, warehouse_dir).publish(
        "bronze.rescued_lines", rescued_lines
    )


def csv_schema_inference(
    spark: SparkSession, deliveries_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Infer each feed's schema once and count the type mismatches in later values.

    The schema is inferred from the earliest file and saved in the warehouse. Subsequent runs
    reuse the saved schema, regardless of which files have landed since.
    """
    deliveries = Extract(Location(spark, deliveries_dir))
    schema_dir = _resolve_warehouse(deliveries, warehouse_dir).root / "inferred_schemas"

    def audit_feed(feed: Feed) -> DataFrame:
        lines = deliveries.lines(feed)
        schema_file = schema_dir / f"{feed.name}.json"
        save_schema_if_absent(schema_file, partial(infer_schema, lines))
        mismatch_counts = count_type_mismatches(lines, load_schema(schema_file))
        return mismatch_counts.selectExpr(f"'{feed.name}' AS folder", "*")

    return union_by_name(
        run_concurrently(spark, [partial(audit_feed, feed) for feed in FEEDS])
    )


def infer_schema(lines: DataFrame) -> StructType | None:
    """Infer a schema from the earliest file, or return None if there are no files.

    Each column gets the first type that matches all its values, falling back to string.
    """
    earliest_header = (
        lines.filter("line_no = 1").orderBy("landed_at", "file_id").first()
    )
    if earliest_header is None:
        return None
    column_names = earliest_header.line_text.split(",")
    type_candidates = [
        when(bool_and(_matches_type(name)), name) for name in INFERRED_TYPES
    ]
    types_by_index = dict(
        _explode_values(
            lines.filter(col("file_id") == earliest_header.file_id), len(column_names)
        )
        .groupBy("index")
        .agg(coalesce(*type_candidates))
        .collect()
    )
    return StructType(
        [
            StructField(name, DataType.fromDDL(types_by_index.get(index) or "string"))
            for index, name in enumerate(column_names)
        ]
    )


def count_type_mismatches(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count type mismatches per column in the files whose header matches `schema`."""
    column_names = lit(schema.fieldNames()).cast("array<string>")
    column_types = lit([field.dataType.simpleString() for field in schema]).cast(
        "array<string>"
    )
    expected_type = get(column_types, "index")
    matching_lines = _files_with_header(lines, array_join(column_names, ","))
    is_mismatch = coalesce(
        *[when(expected_type == name, ~_matches_type(name)) for name in INFERRED_TYPES]
    )
    mismatch_counts = (
        _explode_values(matching_lines, len(schema))
        .filter(is_mismatch)
        .groupBy("index")
        .count()
    )
    column_indexes = lines.sparkSession.range(len(schema), numPartitions=1).selectExpr(
        "int(id) AS index"
    )
    return column_indexes.join(mismatch_counts, "index", "left").select(
        (col("index") + 1).alias("position"),
        get(column_names, "index").alias("column_name"),
        expected_type.alias("data_type"),
        coalesce("count", lit(0)).alias("misfit_values"),
    )


def _matches_type(sql_type: str) -> Column:
    value = col("value")
    return (
        value.rlike(rf"\A{INFERRED_TYPES[sql_type]}\z")
        & value.try_cast(sql_type).isNotNull()
    )


def _explode_values(lines: DataFrame, num_fields: int) -> DataFrame:
    """Explode the first `num_fields` fields of each data line into (index, value) rows.

    Null values and lines with stray quotes are skipped.
    """
    return (
        data_lines(lines)
        .filter(~has_stray_quote("line_text"))
        .select(posexplode(split_fields("line_text")).alias("index", "field"))
        .select("index", unquote_field("field").alias("value"))
        .filter(f"index < {num_fields} AND value IS NOT NULL")
    )


def _all_lines(deliveries: Extract) -> DataFrame:
    return union_by_name(
        deliveries.lines(feed).selectExpr(f"'{feed.name}' AS folder", "*")
        for feed in FEEDS
    )


def _expected_header() -> Column:
    when_clauses = " ".join(
        f"WHEN '{feed.name}' THEN '{feed.header}'" for feed in FEEDS
    )
    return expr(f"CASE folder {when_clauses} END")


def _files_with_header(lines: DataFrame, header: Column) -> DataFrame:
    """Return all lines of the files whose first line equals `header`."""
    join_keys = [name for name in ("folder", "file_id") if name in lines.columns]
    matching_headers = lines.filter(
        (col("line_no") == 1) & (col("line_text") == header)
    )
    return lookup_join(
        lines,
        matching_headers.select(*join_keys).distinct(),
        join_keys,
        "inner",
        spread_like=lines,
    )


def _resolve_warehouse(deliveries: Extract, warehouse_dir: str | None) -> Warehouse:
    return (
        Warehouse(deliveries.spark, warehouse_dir)
        if warehouse_dir
        else deliveries.warehouse
    )
