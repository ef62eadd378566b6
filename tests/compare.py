"""Run a DuckDB statement over a folder of extracts and compare it with a Spark result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.sources.layouts import LAYOUTS


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in LAYOUTS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first so that rounding errors do not reorder them."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_indices]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance, as summation order can vary."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    pairs = zip(sorted_rows(actual), sorted_rows(expected))
    mismatches = [pair for pair in pairs if not all(map(_values_match, *pair))]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    assert_same_table(result, run_sql(statement, folder))


def data_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a folder."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}
