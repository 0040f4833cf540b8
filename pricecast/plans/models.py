"""Queries for model selection, evaluation and next-week forecasts."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pricecast.jobs.cycle import ForecastCycle
from pricecast.jobs.forecast import (
    publish_arima,
    publish_autoregression,
    publish_forecast,
)
from pricecast.jobs.model_run import UNTUNED, run_models
from pricecast.models import evaluation, selection
from pricecast.models.arima import Arima
from pricecast.models.autoregression import Autoregression
from pricecast.models.calendar_kernel import CalendarParamGrid
from pricecast.models.ensembles import Forest, TreeLearner
from pricecast.models.guess import estimate_prices
from pricecast.models.linear import LinearLearner, LinearModel, Ridge
from pricecast.operators.extracts import union_all
from pricecast.operators.features import SERIES_KEY, FeatureFrame, build_feature_rows
from pricecast.operators.panels import hourly_prices
from pricecast.operators.splits import holdout, sliding_folds
from pricecast.plans.shared import (
    build_feature_frame,
    read_model_rows,
    read_polls,
    read_quotes,
    read_spellings,
    read_standard_quotes,
)
from pricecast.providers import A, B, Provider
from pricecast.session import run_concurrently
from pricecast.sources.inputs import read_table
from pricecast.sources.scratch import materialize, new_scratch_path

_log = logging.getLogger(__name__)

# An hourly mean multiplier above this threshold means at least one quote in that hour had surge pricing.
_SURGE_THRESHOLD = 1.000001


def model_run_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run provider A's full weekly model pipeline and return the run summary."""
    return run_models(
        read_quotes(spark, data_dir, A), A, new_scratch_path(spark, "model-run")
    )


def model_run_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run provider B's full weekly model pipeline and return the run summary."""
    return run_models(
        read_quotes(spark, data_dir, B), B, new_scratch_path(spark, "model-run")
    )


def midweek_model_run_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run provider B's model pipeline, excluding the incomplete last week, and return the run summary."""
    return run_models(
        read_quotes(spark, data_dir, B),
        B,
        new_scratch_path(spark, "model-run"),
        drop_last_week=True,
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 72 random forest configurations on weekly folds and report the best model's holdout error."""
    frame = build_feature_frame(spark, data_dir)
    grid = selection.FOREST_GRID
    scores = selection.tune(TreeLearner(frame), grid, holdout(frame.weeks))
    return scores.select(
        *grid.axes, "n_folds", "cv_mse", "is_best", "holdout_mse", "baseline_mse"
    )


def boosted_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 27 boosting configurations by R-squared on weekly folds and report the best model's holdout error."""
    frame = build_feature_frame(spark, data_dir)
    grid = selection.BOOSTING_GRID
    scores = selection.tune(TreeLearner(frame), grid, holdout(frame.weeks))
    return scores.select(
        *grid.axes,
        "n_folds",
        "cv_r2",
        "cv_mse",
        "is_best",
        "holdout_mse",
        "baseline_mse",
    )


def _linear_path(
    spark: SparkSession, data_dir: str, grid: selection.Grid, *scores: str
) -> DataFrame:
    frame = build_feature_frame(spark, data_dir)
    cv_results = selection.tune(LinearLearner.of(frame), grid, holdout(frame.weeks))
    index_cols = [
        grid.index_on(axis).alias(name)
        for axis, name in zip(grid.axes, ("alpha_index", "ratio_index"))
    ]
    renamed_df = cv_results.withColumnsRenamed(
        {"cv_objective": "objective", "cv_nonzero": "mean_nonzero"}
    )
    return renamed_df.select(
        *index_cols, *grid.axes, "n_folds", *scores, "is_best", "holdout_mse"
    )


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 100 ridge penalties on weekly folds and report the best model's holdout error."""
    return _linear_path(spark, data_dir, selection.RIDGE_GRID, "cv_mse")


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 100 lasso penalties on weekly folds and report the mean nonzero coefficient count of each."""
    return _linear_path(
        spark, data_dir, selection.LASSO_GRID, "objective", "cv_mse", "mean_nonzero"
    )


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 10,000 elastic net configurations on weekly folds and report the best model's holdout error."""
    return _linear_path(
        spark, data_dir, selection.ELASTIC_NET_GRID, "objective", "cv_mse"
    )


def default_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score untuned forest and boosted models as a tuning baseline, predicting each week from the previous one."""
    frame = build_feature_frame(spark, data_dir)
    scores = selection.cross_validate(
        TreeLearner(frame), UNTUNED, sliding_folds(frame.weeks)
    )
    role = when(col("test_week").isin(*holdout(frame.weeks).test), "holdout").otherwise(
        "fold"
    )
    return scores.select(
        "model",
        "test_week",
        "train_week",
        role.alias("role"),
        "n_train",
        "n_test",
        "mse",
        "baseline_mse",
    )


def training_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest training windows of one, two and three weeks on the data before the holdout."""
    frame = build_feature_frame(spark, data_dir)
    return selection.compare_windows(
        TreeLearner(frame), Forest(), holdout(frame.weeks).train, max_weeks=3
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in a random forest fitted on the training weeks."""
    frame = build_feature_frame(spark, data_dir)
    return (
        TreeLearner(frame).fit(Forest(), holdout(frame.weeks).train).importances(frame)
    )


def _holdout_predictions(frame: FeatureFrame) -> tuple[DataFrame, float | None]:
    """Return an untuned random forest's holdout predictions and the mean training price."""
    split = holdout(frame.weeks)
    forest = TreeLearner(frame).fit(Forest(), split.train)
    return forest.predict(frame.only(split.test)), frame.only(split.train).mean_price


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest's predictions for the holdout week with actual prices."""
    predictions, baseline = _holdout_predictions(build_feature_frame(spark, data_dir))
    return evaluation.residuals(predictions).withColumn(
        "baseline_pred", lit(baseline).cast("double")
    )


def surge_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forest holdout errors with and without the surge multiplier, for surge and non-surge hours."""
    frame = build_feature_frame(spark, data_dir)
    variants = {"with_surge": frame, "without_surge": frame.without("surge_multiplier")}
    segment = when(col("surge_multiplier") > _SURGE_THRESHOLD, "surging").otherwise(
        "calm"
    )

    def evaluate_variant(variant: str) -> DataFrame:
        predictions, baseline = _holdout_predictions(variants[variant])
        return evaluation.segment_errors(predictions, segment, baseline).select(
            lit(variant).alias("variant"), "*"
        )

    return union_all(
        *run_concurrently(
            spark, [partial(evaluate_variant, variant) for variant in variants]
        )
    )


def _tree_forecast(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    frame = build_feature_frame(spark, data_dir)
    weeks = holdout(frame.weeks).test
    output_dir = new_scratch_path(spark, "forecast")
    forecast = publish_forecast(
        TreeLearner(frame), UNTUNED[name], weeks, name, output_dir
    )
    return forecast.select(
        *SERIES_KEY,
        "hour_start",
        "weekofyear",
        *A.features,
        "last_week_price",
        "y_forecast",
    )


def forest_next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast provider A's prices for next week with a random forest fitted on the latest week only."""
    return _tree_forecast(spark, data_dir, "forest")


def weekly_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new extract, refit the forest, publish its forecast as CSV and compare it with actual prices."""
    cycle = ForecastCycle(spark, A, new_scratch_path(spark, "cycle"))
    history = read_quotes(spark, data_dir)
    extract = read_table(spark, data_dir, "quotes_a_new")
    return cycle.run(
        history,
        extract,
        read_polls(spark, data_dir, A),
        read_spellings(spark, data_dir),
    )


def boosted_next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast provider A's prices for next week with boosted trees fitted on the latest week only."""
    return _tree_forecast(spark, data_dir, "boosted")


def price_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride prices by city, product and hour of day, independent of date."""
    frame = build_feature_frame(spark, data_dir)
    return estimate_prices(TreeLearner(frame).fit(Forest(), frame.weeks), frame)


def ridge_next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast provider B's prices for the current week with a ridge model fitted on the last complete week."""
    frame = build_feature_frame(spark, data_dir, B)
    weeks = holdout(frame.weeks, drop_last=True).test
    output_dir = new_scratch_path(spark, "forecast")
    forecast = publish_forecast(
        LinearLearner.of(frame.only(weeks)), Ridge(alpha=10), weeks, "ridge", output_dir
    )
    return forecast.select(
        *SERIES_KEY, "hour_start", "weekofyear", "last_week_price", "y_forecast"
    )


def score_new_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model on provider A's history, then reload it to score the latest extract."""
    frame = build_feature_frame(spark, data_dir)
    path = f"{new_scratch_path(spark, 'models')}/ridge"
    LinearLearner.of(frame).fit(Ridge(alpha=0.001), frame.weeks).save(path)
    scored_df = LinearModel.load(spark, path).score(
        build_feature_rows(read_table(spark, data_dir, "quotes_a_new"), A)
    )
    return scored_df.select(
        *SERIES_KEY, "hour_start", "price", "y_pred", "unseen_level"
    )


def kernel_calendar_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a weekday-and-hour kernel model of each city's standard price and compare it with a mean baseline."""
    series = hourly_prices(
        read_standard_quotes(spark, data_dir), ["city"], A.price_column
    )
    scores = materialize(CalendarParamGrid().run(series, ["city"]))
    if n_unconverged := scores.filter(~col("converged")).count():
        _log.warning(
            "a support-vector fit ran out of steps in %d cities", n_unconverged
        )
    return scores.drop("converged")


def kernel_calendar_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly standard price with its tuned calendar model's in- and out-of-sample predictions."""
    series = hourly_prices(
        read_standard_quotes(spark, data_dir), ["city"], A.price_column
    )
    return CalendarParamGrid().predictions(series, ["city"])


def arx_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ARX models of order 0 to 5 by AIC for each of provider A's series."""
    model = Autoregression(A.covariates)
    return model.order_report(model.fit(read_model_rows(spark, data_dir)))


def arx_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's prices from each series' best ARX model, with 95% prediction intervals."""
    frame = build_feature_frame(spark, data_dir)
    return publish_autoregression(
        frame, Autoregression(A.covariates), new_scratch_path(spark, "forecast")
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selected ARIMA order, information criterion and error per provider A series and weekly fold."""
    frame = build_feature_frame(spark, data_dir)
    return Arima(A.covariates).validate(
        frame.rows, sliding_folds(holdout(frame.weeks).train)
    )


def _arima_run(
    spark: SparkSession, data_dir: str, provider: Provider, drop_last_week: bool
) -> DataFrame:
    frame = build_feature_frame(spark, data_dir, provider)
    split = holdout(frame.weeks, drop_last=drop_last_week)
    forecast, _ = publish_arima(
        frame, Arima(provider.covariates), split, new_scratch_path(spark, "arima-run")
    )
    return forecast.select(
        *SERIES_KEY,
        "hour_start",
        "n_fit",
        *provider.covariates,
        "model_order",
        "y_forecast",
        "lower_95",
        "upper_95",
    )


def arima_run_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast provider A's next week from the latest week using ARIMA, with prediction intervals."""
    return _arima_run(spark, data_dir, A, drop_last_week=False)


def arima_run_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast provider B's current week from the last complete week using ARIMA, with prediction intervals."""
    return _arima_run(spark, data_dir, B, drop_last_week=True)
