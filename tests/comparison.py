"""Compare results with floating-point tolerance, ignoring row order."""

import math
from pathlib import Path

import duckdb


def run_sql(query: str, data_dir: str):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path_glob}'")
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(query, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(list(got), list(wanted)), f"{tuple(got)} != {tuple(wanted)}"


def _sort_key(row):
    """Return a sort key that uses floating-point values only as tiebreakers."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted
