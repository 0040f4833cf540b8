import numpy as np
import pandas as pd
import pytest

from pricecast.operators import series
from pricecast.plans import series as queries
from pricecast.providers import A
from tests.builders import make_df, make_quote, to_pandas, write_tables


def make_hourly_series(spark, prices):
    """Build a single hourly time series, where NaN in ``prices`` marks an hour with no data."""
    quotes = [
        make_quote(hour, None if np.isnan(price) else price)
        for hour, price in enumerate(prices)
    ]
    priced_or_boundary_quotes = [
        row
        for n, row in enumerate(quotes)
        if row["avg_price_est"] or n in (0, len(quotes) - 1)
    ]
    return series.resample(
        make_df(spark, priced_or_boundary_quotes, A.quote_schema),
        ["city"],
        A.price_column,
    )


def reference_acf(values, max_lag):
    centred = np.asarray(values) - np.mean(values)
    lags = range(min(max_lag, len(centred) - 1) + 1)
    return np.array([centred[lag:] @ centred[: len(centred) - lag] for lag in lags]) / (
        centred @ centred
    )


def reference_pacf(acf):
    toeplitz = acf[np.abs(np.subtract.outer(np.arange(len(acf)), np.arange(len(acf))))]
    return [
        1.0,
        *(
            np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1]
            for k in range(1, len(acf))
        ),
    ]


@pytest.mark.parametrize("half_life", [12, 0.5])
def test_smoothing_matches_pandas_ewm_on_multi_year_series_with_long_gaps(
    spark, half_life
):
    rng = np.random.default_rng(0)
    prices = np.where(rng.random(30_000) < 0.3, rng.uniform(5, 90, 30_000), np.nan)
    prices[:3] = prices[9000:24_000] = np.nan
    smoothed = to_pandas(
        series.smooth(make_hourly_series(spark, prices), ["city"], half_life),
        "hour_start",
    )
    np.testing.assert_array_equal(smoothed["price"], prices)
    np.testing.assert_allclose(
        smoothed["smoothed"],
        pd.Series(prices).ewm(halflife=half_life).mean(),
        rtol=1e-10,
    )


@pytest.mark.parametrize("period", [24, 7])
def test_decomposition_recovers_linear_trend_and_seasonality(spark, period):
    position = np.arange(5 * period + 3)
    trend = 50 + 0.1 * position
    seasonal = 4 * np.sin(2 * np.pi * position / period)
    components = to_pandas(
        series.decompose(make_hourly_series(spark, trend + seasonal), ["city"], period),
        "position",
    )
    interior = slice(period // 2, -(period // 2))
    assert components["trend"].isna().sum() == 2 * (period // 2)
    np.testing.assert_allclose(components["trend"][interior], trend[interior])
    np.testing.assert_allclose(components["seasonal"], seasonal, atol=1e-10)
    np.testing.assert_allclose(components["residual"][interior], 0, atol=1e-10)


def test_hourly_partial_autocorrelation_solves_yule_walker(spark, tmp_path):
    rng = np.random.default_rng(2)
    prices = {
        "long": 30 + 5 * np.sin(np.arange(400) / 4) + rng.normal(size=400),
        "pair": np.array([1.0, 2.0]),
    }
    quotes = [
        make_quote(2 * hour, price, city)
        for city, values in prices.items()
        for hour, price in enumerate(values)
    ]
    quotes += [make_quote(n / 7, 0.1, "flat") for n in range(45)] + [
        make_quote(0, 5.0, "single"),
        make_quote(1, None, "long"),
        {},
    ]
    result = to_pandas(
        queries.hourly_pacf(spark, write_tables(tmp_path, quotes_a=quotes)), "lag"
    )
    assert set(result["city"]) == set(prices)
    for city, lags in result.groupby("city"):
        np.testing.assert_allclose(
            lags["pacf"], reference_pacf(reference_acf(prices[city], 336)), atol=1e-9
        )
        np.testing.assert_allclose(
            lags["band"],
            np.where(lags["lag"] > 0, 1.96 / np.sqrt(len(prices[city])), 0),
        )


@pytest.mark.usefixtures("many_partitions")
def test_quote_acf_pacf_matches_reference_across_blocks_batches_and_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    quotes = [
        make_quote(n // 2 / 60, price)
        for n, price in enumerate(40 + rng.normal(size=70_000).cumsum() / 50)
    ]
    quotes += [make_quote(100, 41.0)] * 35_000 + [
        make_quote(n, 2.0 + n % 3, "short") for n in range(7)
    ]
    quotes += [make_quote(n, 0.1, "flat") for n in range(99)] + [
        make_quote(1, None),
        make_quote(1, 3.0, product=None),
        {},
    ]
    data_dir = write_tables(
        tmp_path, quotes_a=[quotes[n] for n in rng.permutation(len(quotes))]
    )
    result = to_pandas(queries.quote_acf_pacf(spark, data_dir), "lag")

    sorted_quotes_by_city = (
        pd.DataFrame(quotes)
        .dropna()
        .sort_values(["record_time", "avg_price_est"])
        .groupby("city")
    )
    assert set(result["city"]) == {"elm", "short"}
    for city, lags in result.groupby("city"):
        prices = sorted_quotes_by_city.get_group(city)["avg_price_est"]
        assert set(lags["n"]) == {len(prices)}
        np.testing.assert_allclose(lags["acf"], reference_acf(prices, 60), atol=1e-11)
        np.testing.assert_allclose(
            lags["pacf"], reference_pacf(reference_acf(prices, 60)), atol=1e-8
        )
