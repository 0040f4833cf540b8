"""Tests for product name normalization with small and large spelling lookup tables."""

import pytest

from pricecast.operators.live import explode_prices
from pricecast.operators.names import normalize_spellings
from pricecast.providers import A
from pricecast.sources.inputs import TABLE_SCHEMAS
from pricecast.sources.schemas import PRODUCT_SPELLINGS, TEXT, struct_of
from pricecast.sources.scratch import create_literal_df
from tests.builders import make_document_a, make_df, make_polls


def test_explode_prices_avoids_broadcast_for_small_spelling_lookup(spark):
    polls = make_df(spark, make_polls([make_document_a()]), TABLE_SCHEMAS["polls_a"])
    prices = explode_prices(
        polls, A, create_literal_df(spark, [("orvoGO", "Standard")], PRODUCT_SPELLINGS)
    )
    assert [row.product for row in prices.collect()] == ["standard"]
    assert "Exchange" not in prices._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("spellings", "expected"),
    [
        ([], ["a", "b"]),
        ([("a", "b"), ("b", "c")], ["b", "c"]),
        ([("a", None), (None, "c")], ["a", "b"]),
        ([("a", "c"), ("a", "d")], ["b", "c", "d"]),
        ([*((str(number), "c") for number in range(100)), ("a", "d")], ["b", "d"]),
    ],
)
def test_normalize_spellings_has_left_join_semantics(spark, spellings, expected):
    df = create_literal_df(spark, [("a",), ("b",), (None,)], struct_of(name=TEXT))
    normalized_df = normalize_spellings(
        df, create_literal_df(spark, spellings, PRODUCT_SPELLINGS), "name"
    )
    assert [row.name for row in normalized_df.orderBy("name").collect()] == [
        None,
        *expected,
    ]
