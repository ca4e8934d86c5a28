"""Compare query results with reference results that DuckDB computes from the same input directory."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velotally.plans.expected import build_expected_sql
from velotally.sources.schemas import TABLE_SCHEMAS

TOLERANCE = 1e-9

# Percentages in these columns are rounded to two decimal places, and ties may round either way.
_ROUNDED_PREFIX = "pct_change_since_"
_ROUNDED_TOLERANCE = 0.0100001


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            if table_path.exists():
                conn.read_parquet(
                    str(table_path / "*.parquet" if table_path.is_dir() else table_path)
                ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def expected_table(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL file, stored alongside the queries, and return its result."""
    return run_sql(data_dir, build_expected_sql(query_name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(name, actual[name], expected[name]))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()} instead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding errors do not change the order."""
    columns = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in columns])


def _values_match(
    column_name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if not pa.types.is_floating(actual.type):
        return (
            both_null
            | pc.equal(actual, expected.cast(actual.type)).fill_null(False).to_numpy()
        )
    abs_tolerance = (
        _ROUNDED_TOLERANCE if column_name.startswith(_ROUNDED_PREFIX) else TOLERANCE
    )
    return both_null | np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=TOLERANCE, atol=abs_tolerance
    )
