"""Parse individual CSV lines.

Spark's CSV reader silently pads, truncates and repairs malformed lines. Splitting with column
expressions ensures that the loader and the file audits parse every line the same way. Each
function takes a column name or any SQL expression that evaluates to a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_VALID_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^,"]*+)'
_VALID_LINE_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"


def has_stray_quote(line: str) -> Column:
    """Return true if a double quote neither encloses a field nor is escaped inside a quoted one."""
    return expr(
        f"""contains({line}, '"') AND {line} NOT RLIKE r'{_VALID_LINE_PATTERN}'"""
    )


def split_fields(line: str) -> Column:
    """Split a line into raw fields, preserving quotes. Commas inside quotes are not delimiters."""
    quote_aware_split = (
        f"regexp_extract_all({line} || ',', r'({_QUOTED_FIELD_PATTERN}|[^,]*+),')"
    )
    return expr(
        f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""
    )


def unquote_field(field: str) -> Column:
    """Unquote and unescape a field. An empty field, quoted or not, becomes null."""
    return expr(f"""
        CASE
            WHEN {field} IN ('', '""') THEN NULL
            WHEN {field} LIKE '"%"' THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
            ELSE {field}
        END
        """)
