"""Compare Spark results with DuckDB's."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from wardline.definitions import build_duckdb_sql, prepend_shared_ctes


def run_sql(sql: str, extract_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(extract_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(file_glob)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def query_rows(sql: str, extract_dir: str) -> list[tuple]:
    """Run a query against the shared CTEs, such as `visits` and `patients`, and return sorted rows."""
    return _sorted_rows(run_sql(prepend_shared_ctes(sql), extract_dir))


def query_pandas(sql: str, extract_dir: str):
    """Run a query against the shared CTEs and return a pandas DataFrame."""
    return run_sql(prepend_shared_ctes(sql), extract_dir).to_pandas()


def assert_matches_sql_definition(result_df, job, extract_dir: str) -> None:
    """Assert that `result_df` has the same schema and rows as the SQL definition of `job`."""
    assert_tables_equal(
        result_df.toArrow(), run_sql(build_duckdb_sql(job), extract_dir)
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return _sorted_rows(df.select(*columns or ["*"]).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        rounded = (
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-14)
    return actual == expected
