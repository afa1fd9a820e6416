"""Compare Spark results with DuckDB or plain Python results for the same landing folder."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tillwatch.definitions import expand

TABLES = (
    "shop_dimensions",
    "till_transactions",
    "test_purchases",
    "transaction_amendments",
    "csv_deliveries",
    "training_sessions",
)


def run_sql(data_dir: str, query: str, **filters: str) -> tuple[list[str], list[tuple]]:
    """Return a DuckDB query's column names and rows. ``filters`` maps tables to SQL predicates."""
    with duckdb.connect() as connection:
        for table in TABLES:
            source = f"'{data_dir}/{table}.parquet' WHERE {filters.get(table, 'true')}"
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM {source}")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def query_definition_rows(
    data_dir: str, definitions: str, query: str = "", **filters: str
) -> list[tuple]:
    """Return the rows of ``query`` over the named definitions (default: the definition's rows)."""
    return run_sql(
        data_dir,
        expand(f"-- uses: {definitions}\n{query or f'FROM {definitions}'}"),
        **filters,
    )[1]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that ``df`` has the same columns and rows as ``query``, and return the row count."""
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, expected)
    return len(expected)


def assert_same_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use ``tolerance``."""
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if not all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict from ``key``, which must be unique, to a column value or tuple of values."""
    rows = df.select(key, *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows)
    return values


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
