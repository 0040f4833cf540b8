"""Check each built-in query against its reference SQL, where defined, on real, edge-case and empty tables."""

import inspect

import pytest

from pricecast.plans.catalogue import QUERIES
from tests.compare import assert_same_rows, run_sql

SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        QUERIES[name](spark, data_dir).toArrow(), run_sql(SQL[name], data_dir)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL and "model_run" not in name]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
