"""Helpers for comparing Spark and DuckDB results by schema and data, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.sources.dataset import SCHEMAS, get_parquet_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{get_parquet_path(data_dir, name)}'")
        return conn.sql(query).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, allowing a small tolerance for doubles only."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: f.type == "double")
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name].cast(
            field.type
        )
        if not actual_col.equals(expected_col):
            mismatch_indices = [
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if not _is_close(*pair)
            ][:2]
            assert not mismatch_indices, [
                table.take(mismatch_indices).to_pylist() for table in (actual, expected)
            ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _is_close(a: pa.Scalar, b: pa.Scalar) -> bool:
    if a.type == "double" and a.is_valid and b.is_valid:
        return math.isclose(a.as_py(), b.as_py(), rel_tol=1e-9, abs_tol=1e-9)
    return a == b
