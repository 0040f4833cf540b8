"""Test the per-series models against reference implementations and synthetic series with known ground truth."""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pricecast.models import calendar_kernel
from pricecast.operators.splits import holdout
from pricecast.plans import models as queries
from pricecast.plans.shared import build_feature_frame
from pricecast.providers import A, B
from tests.builders import (
    FIRST_MONDAY,
    generate_market_quotes,
    make_quote,
    to_pandas,
    write_tables,
)

SERIES = ["city", "product"]


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    wave_quotes = [
        make_quote(hour, 30 + 5 * np.sin(hour / 3) + hour * 7 % 5 / 10, "wave")
        for hour in range(672)
    ]
    short_quotes = [
        make_quote(hour, 9.0 + hour % 2, "short") for hour in range(600, 605)
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        quotes_a=[
            *generate_market_quotes(),
            *wave_quotes,
            *short_quotes,
            make_quote(1, None),
            {},
        ],
    )


@pytest.fixture(scope="module")
def frame(spark, market_dir):
    return build_feature_frame(spark, market_dir)


def fit_reference_autoregressions(series):
    """Return (AIC, order, residual variance, intercept, weights) for each AR order from 0 to 5."""
    price, fits = series["price"].to_numpy(), []
    for order in range(6):
        x = np.column_stack(
            [
                series[list(A.covariates)][5:],
                *(price[5 - k : -k] for k in range(1, order + 1)),
            ]
        )
        x_centred = x - x.mean(axis=0)
        y = price[5:] - price[5:].mean()
        weights = np.linalg.solve(
            x_centred.T @ x_centred + 0.001 * np.eye(x.shape[1]), x_centred.T @ y
        )
        sigma2 = max(np.mean((y - x_centred @ weights) ** 2), 1e-6)
        intercept = price[5:].mean() - x.mean(axis=0) @ weights
        fits.append(
            (
                len(y) * np.log(sigma2) + 2 * (order + 6),
                order,
                sigma2,
                intercept,
                weights,
            )
        )
    return fits


def test_arx_order_selection_matches_reference_fits(spark, market_dir, frame):
    series_groups = to_pandas(frame.rows, "hour_start").groupby(SERIES)
    report = to_pandas(queries.arx_order_selection(spark, market_dir), "ar_order")
    assert len(report) == 6 * (series_groups.ngroups - 1)
    for key, orders in report.groupby(SERIES):
        fits = fit_reference_autoregressions(series_groups.get_group(key))
        np.testing.assert_allclose(
            orders[["aic", "ar_order", "sigma2"]], [fit[:3] for fit in fits], rtol=1e-7
        )
        assert orders[orders["is_best"]]["ar_order"].tolist() == [min(fits)[1]]


def recursive_filter(numerator, denominator, values):
    result = np.convolve(values, numerator)[: len(values)]
    for t in range(len(values)):
        result[t] -= sum(
            weight * result[t - k] for k, weight in enumerate(denominator) if 0 < k <= t
        )
    return result


def test_provider_a_arima_forecast_tracks_last_week_price(spark, market_dir, frame):
    forecast = to_pandas(queries.arima_run_a(spark, market_dir)).query("city != 'wave'")
    joined = forecast.merge(
        to_pandas(frame.one_week_later().rows), on=[*SERIES, "hour_start"]
    )
    assert len(joined) == len(forecast) > 0
    assert (
        (joined["y_forecast"] - joined["last_week_price"]) ** 2
    ).mean() < 0.01 * joined["last_week_price"].var()


def test_arima_orders_are_searched_per_series_and_fold(spark, market_dir):
    fits = to_pandas(queries.arima_order_search(spark, market_dir))
    assert not fits.duplicated([*SERIES, "fold"]).any() and set(fits["fold"]) == {0, 1}
    assert (fits["test_week"] - fits["train_week"] == timedelta(days=7)).all()
    assert (fits[fits["city"] == "wave"]["p"] >= 2).all()
    tariff_fits = fits[(fits["city"] != "wave") & (fits["product"] != "orvoPEAK")]
    assert (tariff_fits["mse"] < 0.1 * tariff_fits["baseline_mse"]).all()


def test_provider_b_arima_forecast_beats_mean_baseline_on_holdout_week(
    spark, small_dir
):
    frame = build_feature_frame(spark, small_dir, B)
    forecast = to_pandas(queries.arima_run_b(spark, small_dir))
    assert (
        forecast.eval("lower_95 < y_forecast < upper_95").all()
        and forecast["n_fit"].min() >= 10
    )
    joined = forecast.merge(to_pandas(frame.rows), on=[*SERIES, "hour_start"])
    baseline_mse = (
        (joined["price"] - frame.only(frame.weeks[-2:-1]).mean_price) ** 2
    ).mean()
    assert ((joined["price"] - joined["y_forecast"]) ** 2).mean() < baseline_mse


def reference_svr_predictions(kernel, price, train_indices, cost, epsilon):
    """Solve the SVR dual problem with SMO (maximal violating pair selection) and return predictions for all rows."""
    sign = np.repeat([1.0, -1.0], len(train_indices))
    row_indices = np.tile(train_indices, 2)
    alpha = np.zeros(len(row_indices))
    fitted = np.zeros(len(price))
    while True:
        intercepts = (price - fitted)[row_indices] - sign * epsilon
        max_step_up = np.where(sign > 0, cost - alpha, alpha)
        max_step_down = np.where(sign > 0, alpha, cost - alpha)
        up_idx = np.where(max_step_up > 1e-12, intercepts, -np.inf).argmax()
        down_idx = np.where(max_step_down > 1e-12, intercepts, np.inf).argmin()
        if intercepts[up_idx] - intercepts[down_idx] < 1e-5:
            return fitted + intercepts[up_idx]
        direction = kernel[row_indices[up_idx]] - kernel[row_indices[down_idx]]
        curvature = max(
            direction[row_indices[up_idx]] - direction[row_indices[down_idx]], 1e-12
        )
        step = min(
            (intercepts[up_idx] - intercepts[down_idx]) / curvature,
            max_step_up[up_idx],
            max_step_down[down_idx],
        )
        alpha[up_idx] += sign[up_idx] * step
        alpha[down_idx] -= sign[down_idx] * step
        fitted += step * direction


@pytest.mark.parametrize(
    ("kernel", "gamma", "cost"),
    [("rbf", 0.1, 100), ("rbf", 0, 10), ("sigmoid", 0.1, 1)],
)
def test_svr_fit_matches_reference_dual_solver(kernel, gamma, cost):
    rng = np.random.default_rng(2)
    slot = rng.integers(60, size=91)
    price = 30 + 8 * np.sin(slot / 4) + rng.exponential(2, 91)
    matrix = calendar_kernel.kernel_matrix(
        calendar_kernel.indicators(slot), kernel, gamma
    )
    (fitted,), converged = calendar_kernel.fit_slots(
        matrix[None], np.array([cost]), 0.1, slot, price
    )
    assert converged
    expected = reference_svr_predictions(
        matrix[np.ix_(slot, slot)], price, np.arange(91), cost, 0.1
    )
    np.testing.assert_allclose(fitted[slot], expected, atol=0.005)


@pytest.mark.parametrize("cost", [1, 10, 100])
def test_sigmoid_fit_mse_matches_reference_tanh_kernel(cost):
    """Compare MSE only: the tanh kernel is indefinite, so two solvers may converge to nearby local optima."""
    slot = np.arange(400) % 168
    price = (
        30 + 8 * np.sin(slot % 24 / 4) + np.random.default_rng(2).exponential(2, 400)
    )
    features = calendar_kernel.indicators(slot)
    matrix = calendar_kernel.kernel_matrix(features, "sigmoid", 0.1)
    (fitted,), _ = calendar_kernel.fit_slots(
        matrix[None], np.array([cost]), 0.1, slot, price
    )
    expected = reference_svr_predictions(
        np.tanh(0.1 * features[slot] @ features[slot].T),
        price,
        np.arange(400),
        cost,
        0.1,
    )
    assert np.mean((fitted[slot] - price) ** 2) == pytest.approx(
        np.mean((expected - price) ** 2), rel=0.02
    )


def reference_calendar_search(slot, price):
    """Run a grid search with the reference dual solver and return the best parameters and their train and test MSE."""
    features = calendar_kernel.indicators(slot)
    train_indices = np.arange(len(price) // 2)

    def compute_squared_errors(params, fit_indices):
        kernel = calendar_kernel.kernel_matrix(features, *params[1:])[
            np.ix_(slot, slot)
        ]
        return (
            reference_svr_predictions(kernel, price, fit_indices, params[0], 0.1)
            - price
        ) ** 2

    def compute_cv_loss(params):
        folds = np.array_split(train_indices, 3)
        return sum(
            compute_squared_errors(params, np.delete(train_indices, fold))[fold].mean()
            / price[fold].var()
            for fold in folds
        )

    best_params = min(
        product([1, 10, 100], ["rbf", "sigmoid"], [0, 0.1]), key=compute_cv_loss
    )
    return best_params, [
        errors.mean()
        for errors in np.split(
            compute_squared_errors(best_params, train_indices), [len(train_indices)]
        )
    ]


def test_calendar_search_matches_reference_without_test_set_leakage(
    spark, tmp_path_factory
):
    hours = np.arange(601)
    rush_hour_prices = 20.0 + 9 * np.isin(hours % 24, [8, 17])

    def run_search(prices):
        edge_case_quotes = [make_quote(h, 35.1, "flat") for h in range(24)] + [
            make_quote(h, 5.0 + h, "short") for h in range(23)
        ]
        quotes = [
            *(make_quote(hour, price) for hour, price in enumerate(prices)),
            *edge_case_quotes,
            make_quote(700, None),
        ]
        data_dir = write_tables(tmp_path_factory.mktemp("rush"), quotes_a=quotes)
        return to_pandas(
            queries.kernel_calendar_search(spark, data_dir), "city"
        ).set_index("city")

    baseline = run_search(rush_hour_prices)
    perturbed = run_search(
        np.where(hours < 300, rush_hour_prices, 2 * rush_hour_prices)
    )
    assert baseline[["n_train", "n_test"]].to_dict("list") == {
        "n_train": [300, 12],
        "n_test": [301, 12],
    }
    best_params, expected_mse = reference_calendar_search(
        (hours + FIRST_MONDAY.hour) % 168, rush_hour_prices
    )
    actual = baseline.loc["elm"]
    assert (actual.cost, actual.kernel, actual.gamma) == best_params
    assert [actual.in_sample_mse, actual.out_of_sample_mse] == pytest.approx(
        expected_mse, abs=0.001
    )
    assert actual.dummy_mse == pytest.approx(
        np.mean((rush_hour_prices[300:] - rush_hour_prices[:300].mean()) ** 2)
    )
    fit_columns = ["cost", "kernel", "gamma", "in_sample_mse"]
    pd.testing.assert_frame_equal(baseline[fit_columns], perturbed[fit_columns])


def test_calendar_predictions_reproduce_search_metrics(spark, market_dir):
    predictions = to_pandas(
        queries.kernel_calendar_predictions(spark, market_dir)
    ).eval("square = (price - y_pred) ** 2")
    split_metrics = predictions.pivot_table("square", "city", "role", ["count", "mean"])
    scores = to_pandas(queries.kernel_calendar_search(spark, market_dir), "city")
    assert split_metrics.index.tolist() == ["ash", "elm", "oak", "wave", "yew"]
    np.testing.assert_allclose(
        split_metrics,
        scores[["n_test", "n_train", "out_of_sample_mse", "in_sample_mse"]],
    )


def test_batched_tuning_matches_per_series_tuning():
    rng = np.random.default_rng(3)
    grid = calendar_kernel.CalendarParamGrid(costs=(1, 10))
    slots = [
        np.arange(30),
        np.arange(500) % 168,
        np.sort(rng.choice(900, 200, replace=False)) % 168,
    ]
    prices = [
        np.round(20 + 5 * np.sin(slot / 4) + rng.exponential(2, len(slot)))
        for slot in slots
    ]
    for slot, price, batched_result in zip(
        slots, prices, grid._tune(slots, prices), strict=True
    ):
        np.testing.assert_equal(batched_result, grid._tune([slot], [price])[0])


def test_tuning_respects_batch_size_limit_without_changing_results(monkeypatch):
    rng = np.random.default_rng(4)
    grid = calendar_kernel.CalendarParamGrid(costs=(1, 10))
    slots = [np.arange(n_hours) for n_hours in (30, 50, 70)]
    prices = [np.round(20 + rng.exponential(2, len(slot))) for slot in slots]
    expected = grid._tune(slots, prices)
    batch_sizes = []
    original_argmax = calendar_kernel._first_greatest

    def record_batch_size(values, *args):
        batch_sizes.append(len(values))
        return original_argmax(values, *args)

    monkeypatch.setattr(calendar_kernel, "_first_greatest", record_batch_size)
    monkeypatch.setattr(calendar_kernel, "_FITS_AT_ONCE", 7, raising=False)
    np.testing.assert_equal(grid._tune(slots, prices), expected)
    assert max(batch_sizes) == 7
