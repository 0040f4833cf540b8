"""Test operators on skewed data, where one key or one group of duplicates makes up at least a third of the rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from pricecast.jobs.history import DeduplicatedHistory
from pricecast.operators import extracts, summaries
from pricecast.operators.extracts import deduplicate_by_key
from pricecast.operators.joins import KeyFilter, broadcast_if_small, lookup_join
from pricecast.operators.ordering import (
    BLOCK_COLUMN,
    with_row_numbers,
    sort_into_blocks,
)
from pricecast.operators.quality import weekly_coverage
from pricecast.sources.schemas import QUOTES_A
from tests.builders import make_df, make_quote, to_pandas, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and two thirds of those also share a value."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 7 > 0, (row_id % 50).cast("string")
    )
    value = when(row_id % 6 < 4, 5.0).otherwise(F.hash(row_id) % 1000 / 8)
    return spark.range(0, 6000, 1, 5).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_fraction(df, partition_column):
    return (
        df.groupBy(partition_column).count().agg(F.max("count")).first()[0] / df.count()
    )


def test_duplicates_are_distributed_evenly_across_blocks(skewed):
    assert (
        max_partition_fraction(
            sort_into_blocks(skewed.drop("id"), ["key", "value"], split_copies=True),
            BLOCK_COLUMN,
        )
        < 0.2
    )


def test_rows_are_numbered_across_blocks(skewed):
    partition_keys = {"overall": [], "in_key": ["key"]}
    numbered = to_pandas(
        with_row_numbers(
            skewed.drop("id"), ["key", desc("value")], partition_keys, split_copies=True
        ),
        "overall",
    )
    expected = numbered.sort_values(
        ["key", "value"], ascending=[True, False], na_position="first", kind="stable"
    )
    assert expected["overall"].tolist() == list(range(1, 6001))
    assert (
        numbered["in_key"].tolist()
        == (numbered.groupby("key", dropna=False).cumcount() + 1).tolist()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_key_above_broadcast_limit(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), ("unused", 4), (None, 5)],
        "key string, n int",
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], "id", how, broadcast_limit=0)
    assert collect_sorted_tuples(salted_df, "id", "n") == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how), "id", "n"
    )
    hot_key_df = salted_df.select("key", spark_partition_id().alias("task")).where(
        col("key") == "hot"
    )
    assert max_partition_fraction(hot_key_df, "task") < 0.6


def test_broadcast_hint_is_added_only_within_size_limit(skewed, capsys):
    for limit, expect_hint in [(10**9, True), (1000, False)]:
        broadcast_if_small(skewed, limit).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


@pytest.mark.parametrize("broadcast_limit", [0, 10**9])
def test_deduplication_keeps_max_row_per_key_with_or_without_broadcast(
    spark, broadcast_limit
):
    quotes = [
        *[make_quote(0, 10.0)] * 50,
        make_quote(0, None),
        make_quote(0, 12.0),
        make_quote(1, None),
        make_quote(2, 7.0),
    ]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, quotes, QUOTES_A), broadcast_limit
    )
    assert deduplicated_df.columns == QUOTES_A.names
    assert collect_sorted_tuples(deduplicated_df, "avg_price_est") == [
        (None,),
        (7,),
        (12,),
    ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    key_hash = xxhash64("id")
    matched_df, unmatched_df = KeyFilter.of(
        df.where("id < 200"), key_hash, broadcast_limit=1600
    ).split(df, key_hash)
    assert matched_df.where("id < 200").count() == 200
    assert 20_000 - unmatched_df.count() == matched_df.count() < 300


def test_unique_quotes_skip_shuffle_when_duplicate_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    shuffled_counts = []
    original_greatest_per_key = extracts.greatest_per_key
    monkeypatch.setattr(
        extracts,
        "greatest_per_key",
        lambda df: shuffled_counts.append(df.count()) or original_greatest_per_key(df),
    )
    quotes = [make_quote(hour, 10.0) for hour in range(1000)] + [
        make_quote(hour, 12.0) for hour in range(20)
    ]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, quotes, QUOTES_A), broadcast_limit=400
    )
    assert (
        collect_sorted_tuples(deduplicated_df, "avg_price_est")
        == [(10,)] * 980 + [(12,)] * 20
    )
    assert sum(shuffled_counts) < 50


def test_upsert_handles_key_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extracts, "key_hash", lambda: xxhash64("city"))
    history = DeduplicatedHistory(spark, str(tmp_path))
    history.upsert(
        make_df(spark, [make_quote(0, 10.0), make_quote(1, 11.0)], QUOTES_A), "initial"
    )
    history.upsert(
        make_df(
            spark,
            [make_quote(1, 5.0), make_quote(2, 6.0), make_quote(2, 7.0)],
            QUOTES_A,
        ),
        "next",
    )
    assert collect_sorted_tuples(history.read(), "avg_price_est") == [(5,), (7,), (10,)]


def test_numeric_summary_is_exact_across_blocks(skewed):
    df = skewed.withColumns(
        {"nothing": lit(None).cast("double"), "once": when(col("id") == 3, 1e9 + 0.1)}
    )
    expected = df.toArrow().to_pandas().describe().T.sort_index()
    result = to_pandas(summaries.describe(df), "column_name").set_index("column_name")
    np.testing.assert_allclose(
        result.to_numpy(float), expected.to_numpy(float), rtol=1e-12
    )


def test_approximate_quartiles_stay_within_rank_error(spark):
    row_id = col("id")
    df = spark.range(0, 200_000, 1, 8).select(
        when(row_id == 0, "single")
        .when(row_id % 3 > 0, "hot")
        .when(row_id % 2 == 0, "other")
        .alias("city"),
        exp(F.hash(row_id) / 2**30).alias("price"),
        lit(None).cast("int").alias("nothing"),
    )
    prices_by_city = to_pandas(df, "price").groupby("city")["price"]
    result = summaries.approximate_quartiles(
        df, "city", ["price", "nothing"], rank_error=0.001
    ).collect()
    assert sorted((row.city, row.measure) for row in result) == [
        (city, "price") for city in ("hot", "other", "single")
    ]
    for row in result:
        prices = prices_by_city.get_group(row.city).to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for name, quantile in summaries.QUARTILES.items():
            assert (
                abs(np.searchsorted(prices, row[name]) - quantile * row.n)
                <= 0.001 * row.n + 1
            )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    row_id = col("id")
    quotes_df = spark.range(0, 150_000, 1, 4).select(
        (
            expr("TIMESTAMP_NTZ '2021-01-04'") + row_id * expr("INTERVAL 3 SECONDS")
        ).alias("record_time"),
        when(row_id < 5, "small").when(row_id > 9, "large").alias("city"),
        when(row_id > 4, (row_id % 100).cast("string")).alias("price_estimate"),
    )
    coverage = to_pandas(weekly_coverage(quotes_df), "city")
    estimate_columns = ["approx_polls", "approx_minutes", "approx_prices"]
    np.testing.assert_allclose(
        coverage[estimate_columns], [[149_990, 7500, 100], [5, 1, 0]], rtol=0.02
    )
    coverage_with_duplicates = to_pandas(
        weekly_coverage(quotes_df.union(quotes_df).repartition(7)), "city"
    )
    pd.testing.assert_frame_equal(
        coverage_with_duplicates[estimate_columns], coverage[estimate_columns]
    )
