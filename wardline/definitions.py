"""Reference SQL definitions for validating job results with DuckDB.

A job's definition is `sql/<job>.sql` in the job's package. It is written for clarity, not scale,
and builds on the shared CTEs in `core/sql`, which derive everything from an extract's tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "core" / "sql"
_SHARED_CTE_FILES = ("landed_rows.sql", "silver_and_gold.sql")


def has_sql_definition(job: Callable) -> bool:
    """Return whether the job has a SQL definition of its exact result."""
    return _get_sql_path(job).exists()


def build_duckdb_sql(job: Callable) -> str:
    """Build a single DuckDB statement that computes the job's result from an extract's tables."""
    return prepend_shared_ctes(_get_sql_path(job).read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that `query` may reference."""
    ctes = ",\n".join(
        (_SHARED_SQL_DIR / name).read_text(encoding="utf-8")
        for name in _SHARED_CTE_FILES
    )
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{query})"


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
