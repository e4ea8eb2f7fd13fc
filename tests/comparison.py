"""Helpers for comparing query results with their reference SQL definitions."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from wattweave.queries.definitions import build_sql_definition
from wattweave.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error from summation order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _cast_maps_to_string(actual)
    expected = _cast_maps_to_string(expected)
    fields_floats_last = sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{field.name} is {actual_col.type}, not {expected_col.type}"
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(field.type):
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches &= (
                actual_col.to_numpy() == expected_col.to_numpy()
            ) | expected_col.is_null().to_numpy()
        mismatches = np.flatnonzero(~matches)
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()} instead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_reference_sql(name: str, actual: pa.Table, data_dir: str) -> None:
    """Assert that ``actual`` matches the output of the named SQL definition on the same data."""
    assert_tables_equal(actual, run_sql(build_sql_definition(name), data_dir))


def _cast_maps_to_string(table: pa.Table) -> pa.Table:
    columns = [
        pa.array(map(str, col.to_pylist())) if pa.types.is_map(col.type) else col
        for col in table.columns
    ]
    return pa.table(columns, table.column_names)
