"""Helpers for comparing tables regardless of row order, with floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricecast.sources.inputs import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            right = right.cast(pa.float64())
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-8, err_msg=field.name
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:3], field.name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with float columns last so that rounding error cannot reorder rows."""
    exact_keys, float_keys = [], []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            float_keys.append(pc.round(column, 6))
        elif pa.types.is_nested(column.type):
            exact_keys.append(pa.array(map(repr, column.to_pylist()), pa.string()))
        else:
            exact_keys.append(column)
    sort_keys = pa.table(
        exact_keys + float_keys, names=[str(i) for i in range(table.num_columns)]
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
