"""Transform raw string rows into dimension tables and the visit fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from wardline.feeds import NAME_DIGEST, PATIENT, VISIT, Feed
from wardline.functions.measures import name_digest
from wardline.functions.values import cast_exprs
from wardline.operators.arrivals import Keep, deduplicate_by_key
from wardline.operators.lookups import lookup_join


def dimension_types(feed: Feed) -> dict[str, str]:
    """Return the column names and SQL types of a feed's dimension table."""
    return (
        {**feed.types, NAME_DIGEST: "string"} if feed is PATIENT else dict(feed.types)
    )


def build_dimension(raw_df: DataFrame, feed: Feed, keep: Keep = "first") -> DataFrame:
    """Deduplicate raw rows by business key and cast them to the dimension's types.

    With `keep="first"`, corrections are ignored and null keys are treated as equal. With
    `keep="last"`, corrections apply and all null-key rows are kept, as they cannot update a row.
    """
    deduplicated = deduplicate_by_key(
        raw_df, feed.key, keep, null_is_key=keep == "first"
    )
    return with_name_digest(cast_columns(deduplicated, feed), feed)


def cast_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's date and numeric columns from raw strings."""
    casts = cast_exprs(feed)
    return raw_df.withColumns(casts) if casts else raw_df


def with_name_digest(df: DataFrame, feed: Feed, condition: str = "true") -> DataFrame:
    """Add the name digest to patient rows matching `condition`. Other feeds are unchanged."""
    if feed is not PATIENT:
        return df
    digest = name_digest("first_name", "last_name")
    return df.withColumn(NAME_DIGEST, when(expr(condition), digest))


def get_latest_visits(raw_df: DataFrame) -> DataFrame:
    """Cast raw visits and keep the latest version of each, plus all rows with a null visit id."""
    # Cast first to reduce shuffle size: typed values are smaller than their raw strings.
    return deduplicate_by_key(
        cast_columns(raw_df, VISIT), VISIT.key, "last", null_is_key=False
    )


def fact_column_names(feed: Feed) -> dict[str, str]:
    """Map dimension attributes to fact column names, prefixing `city` since two feeds have it."""
    attributes = [name for name in dimension_types(feed) if name != feed.key]
    return {
        name: f"{feed.name}_city" if name == "city" else name for name in attributes
    }


def found_flag(feed: Feed) -> str:
    """Return the name of the fact column that flags whether a visit matched this dimension."""
    return f"{feed.name}_found"


def fact_attribute_exprs(feed: Feed, columns: Sequence[str]) -> list[str]:
    """Return SQL aliasing the attributes in `columns` to their fact names, plus the found flag."""
    aliases = fact_column_names(feed)
    exprs = [f"{name} AS {aliases[name]}" for name in aliases if name in columns]
    return [*exprs, f"true AS {found_flag(feed)}"]


def enrich(
    visits: DataFrame,
    dimensions: Mapping[Feed, DataFrame],
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each dimension's attributes to the visits and flag whether the join matched.

    Null join keys never match, and all visits are preserved. See `lookup_join` for `spread_like`.
    """
    for feed, dimension in dimensions.items():
        attributes = dimension.selectExpr(
            feed.key, *fact_attribute_exprs(feed, dimension.columns)
        )
        visits = lookup_join(visits, attributes, [feed.key], spread_like=spread_like)
        visits = visits.withColumn(found_flag(feed), isnotnull(found_flag(feed)))
    return visits
