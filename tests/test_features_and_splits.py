from datetime import date

import pytest
from pyspark.sql.functions import col

from pricecast.operators import splits
from pricecast.operators.features import FeatureFrame
from pricecast.providers import A
from tests.builders import (
    make_df,
    generate_market_quotes,
    to_pandas,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def frame(spark):
    return FeatureFrame.build(
        make_df(spark, generate_market_quotes(), A.quote_schema), A
    )


@pytest.mark.parametrize(
    ("city", "product"), [("ash", "orvoGO"), ("ash", "orvoMAX"), ("oak", "orvoGO")]
)
def test_indicator_filter_selects_series_including_reference_levels(
    frame, city, product
):
    encoded = frame.encoding.encode(frame.rows)
    by_indicators = encoded.drop("city", "product").where(
        frame.encoding.selects(city=city, product=product)
    )
    by_name = encoded.where((col("city") == city) & (col("product") == product))
    assert (
        collect_sorted_tuples(by_indicators, "hour_start", "price")
        == collect_sorted_tuples(by_name, "hour_start", "price")
        != []
    )


def test_week_53_is_followed_by_week_1(frame):
    shifted_frame = frame.only([date(2020, 12, 28)]).one_week_later()
    assert shifted_frame.weeks == [date(2021, 1, 4)]
    assert set(
        collect_sorted_tuples(shifted_frame.rows, "week_start", "weekofyear")
    ) == {(date(2021, 1, 4), 1)}
    assert "price" not in shifted_frame.rows.columns


def test_weekly_summaries_give_mse_of_constant_prediction(frame):
    subset = frame.only(frame.weeks[1:])
    prices = to_pandas(subset.rows)["price"]
    assert (subset.n_rows, subset.mean_price) == (
        len(prices),
        pytest.approx(prices.mean()),
    )
    assert subset.mse_of(20) == pytest.approx(((prices - 20) ** 2).mean())


def test_holdout_uses_latest_weeks():
    assert splits.holdout([3, 1, 2, 4]) == ([1, 2, 3], [4])
    assert splits.holdout([1, 2, 3, 4], n_weeks=2, drop_last=True) == ([1], [2, 3])
    assert splits.holdout([1], drop_last=True) == ([], [])


def test_sliding_folds_are_truncated_at_boundaries():
    assert splits.sliding_folds([1, 2, 3, 4], lag=2, ahead=2) == [
        ([1], [2, 3]),
        ([1, 2], [3, 4]),
        ([2, 3], [4]),
    ]
    assert splits.sliding_folds([1, 2, 3, 4], lag=None)[-1] == ([1, 2, 3], [4])
    assert splits.sliding_folds([1]) == []
    with pytest.raises(ValueError, match="at least one"):
        splits.sliding_folds([1, 2], lag=0)


def test_folds_have_no_temporal_leakage(frame):
    folds = splits.sliding_folds(frame.weeks, lag=2, ahead=2)
    hours_by_split = to_pandas(splits.assign_folds(frame.rows, folds)).groupby(
        ["fold", "role"]
    )["hour_start"]
    for fold_index, fold in enumerate(folds):
        train = hours_by_split.get_group((fold_index, "train"))
        test = hours_by_split.get_group((fold_index, "test"))
        assert train.max() < test.min()
        assert (len(train), len(test)) == (
            frame.only(fold.train).n_rows,
            frame.only(fold.test).n_rows,
        )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("n_rows", "lag", "ahead"), [(103, 2, 1), (100, None, 2), (9, 2, 1), (3, 2, 1)]
)
def test_positional_folds_match_slices_of_sorted_rows(frame, n_rows, lag, ahead):
    sort_columns = ["hour_start", "city", "product"]
    df = frame.rows.orderBy(sort_columns).limit(n_rows)
    blocks, folds = splits.positional_split(df, 5, lag, ahead)
    sorted_rows = collect_sorted_tuples(df, *sort_columns)
    block_size = n_rows // 5
    expected = []
    for fold in range(5):
        split_index = block_size * (fold + 1)
        expected += [
            (fold, "test", *row)
            for row in sorted_rows[split_index : split_index + block_size * ahead]
        ]
        expected += [
            (fold, "train", *row)
            for row in sorted_rows[
                max(0, split_index - block_size * (lag or 5)) : split_index
            ]
        ]
    assert (
        collect_sorted_tuples(
            splits.assign_folds(blocks, folds, "block"), "fold", "role", *sort_columns
        )
        == expected
    )
