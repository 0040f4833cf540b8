from pricecast.operators.extracts import union_all
from pricecast.sources.schemas import PRODUCT_SPELLINGS
from tests.builders import collect_sorted_tuples


def test_union_all_resolves_columns_by_name(spark):
    old_df = spark.createDataFrame([(1, "x")], "a int, b string")
    new_df = spark.createDataFrame([(2.5, 1)], "c double, a int")
    assert collect_sorted_tuples(union_all(old_df, new_df, old_df), "a", "b", "c") == [
        (1, None, 2.5),
        (1, "x", None),
        (1, "x", None),
    ]
