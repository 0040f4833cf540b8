"""Queries for model features, train/test splits and baseline forecasts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricecast.functions.clock import calendar_parts
from pricecast.models import evaluation
from pricecast.operators import features, splits
from pricecast.operators.extracts import union_all
from pricecast.operators.features import SERIES_KEY
from pricecast.operators.series import with_lagged_prices
from pricecast.plans.shared import (
    MODEL_ROWS_CTE,
    PRICE_SERIES_CTE,
    SERIES_A,
    build_feature_frame,
    union_providers,
    read_price_series,
    read_model_rows,
    read_quotes,
)
from pricecast.providers import PROVIDERS, A, B, Provider
from pricecast.session import run_concurrently


def _feature_frame_sql(provider: Provider) -> str:
    reference_product = (
        "min(product) OVER ()" if provider.has_reference_product else "NULL"
    )
    return f"""
WITH {MODEL_ROWS_CTE}
SELECT city, product, hour_start, week_start, price, {", ".join(provider.features)}, weekofyear,
    list_filter([
        'city_' || nullif(city, min(city) OVER ()), 'product_' || nullif(product, {reference_product}),
        'hour_' || nullif(hour(hour_start), 0), 'dayofweek_' || nullif(isodow(hour_start) - 1, 0)
    ], lambda name: name IS NOT NULL) AS indicators
FROM rows_{provider.code}"""


def feature_frame_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build provider A's model input: complete hourly means, the week number and active one-hot indicators."""
    frame = build_feature_frame(spark, data_dir, A)
    return frame.encoding.encode(frame.rows)


FEATURE_FRAME_A_SQL = _feature_frame_sql(A)


def feature_frame_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build provider B's model input: complete hourly means, the week number and active one-hot indicators."""
    frame = build_feature_frame(spark, data_dir, B)
    return frame.encoding.encode(frame.rows)


FEATURE_FRAME_B_SQL = _feature_frame_sql(B)


def indicator_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List provider A's categorical levels and their one-hot indicators, including reference levels."""
    frame = build_feature_frame(spark, data_dir)
    return frame.encoding.dictionary(frame.rows)


INDICATOR_DICTIONARY_SQL = f"""
WITH {MODEL_ROWS_CTE},
levels AS (
    SELECT variable, level, count(*) AS n_rows, avg(price) AS mean_price,
        level = CASE WHEN variable IN ('city', 'product') THEN min(level) OVER (PARTITION BY variable)
            ELSE '0' END AS is_reference
    FROM (
        SELECT price, unnest(['city', 'product', 'hour', 'dayofweek']) AS variable,
            unnest([city, product, '' || hour(hour_start), '' || (isodow(hour_start) - 1)]) AS level
        FROM rows_a
    )
    GROUP BY variable, level
)
SELECT variable, level, CASE WHEN NOT is_reference THEN variable || '_' || level END AS indicator, is_reference,
    n_rows, mean_price
FROM levels"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's price with its one-hour, one-day and one-week lags."""
    prices = read_model_rows(spark, data_dir).select(*SERIES_KEY, "hour_start", "price")
    return with_lagged_prices(prices, SERIES_KEY, [1, 24, 168])


def _lagged_price_sql(hours: int) -> str:
    return f"""(
        SELECT price FROM rows_a
        WHERE city = r.city AND product = r.product AND hour_start = r.hour_start - INTERVAL {hours} HOUR
    )"""


LAG_FEATURES_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT city, product, hour_start, price, {_lagged_price_sql(1)} AS lag_1, {_lagged_price_sql(24)} AS lag_24,
    {_lagged_price_sql(168)} AS lag_168
FROM rows_a r"""


def next_week_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the latest week's features forward seven days to build the forecast input."""
    shifted_df = features.shift_one_week(
        features.build_latest_week_rows(read_quotes(spark, data_dir), A)
    )
    calendar_cols = calendar_parts(col("hour_start"), "hour", "dayofweek")
    return shifted_df.select(
        *SERIES_KEY,
        "hour_start",
        "source_hour",
        *A.features,
        *calendar_cols,
        "weekofyear",
    )


NEXT_WEEK_FRAME_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT city, product, later AS hour_start, r.hour_start AS source_hour, {", ".join(A.features)},
    hour(later) AS hour, isodow(later) - 1 AS dayofweek, weekofyear(later) AS weekofyear
FROM (SELECT *, hour_start + INTERVAL 7 DAY AS later FROM rows_a) r
WHERE week_start = (SELECT max(week_start) FROM rows_a)"""


def typical_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the features by city, product and hour of day as input for price estimation."""
    return features.average_feature_rows(
        read_model_rows(spark, data_dir), [*A.features, "weekofyear"]
    )


_WEEKDAY_SHARES = ", ".join(
    f"count(*) FILTER (isodow(hour_start) = {day}) / count(*)" for day in range(1, 8)
)
TYPICAL_FEATURE_ROWS_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT city, product, hour(hour_start) AS hour, count(*) AS n_hours,
    avg(COLUMNS({[*A.features, "weekofyear"]})), [{_WEEKDAY_SHARES}] AS dayofweek_shares
FROM rows_a GROUP BY ALL"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both providers' train/holdout splits by week, with the last week kept and with it excluded."""

    def summarize(provider: Provider) -> DataFrame:
        frame = build_feature_frame(spark, data_dir, provider)
        reports = {
            rule: splits.summarize_holdout(
                frame.rows, splits.holdout(frame.weeks, drop_last=rule == "drop_last")
            )
            for rule in ("keep_last", "drop_last")
        }
        return union_all(
            *[
                report.select(lit(rule).alias("rule"), "*")
                for rule, report in reports.items()
            ]
        )

    return union_providers(
        run_concurrently(
            spark, [partial(summarize, provider) for provider in PROVIDERS.values()]
        )
    )


HOLDOUT_SPLIT_SQL = f"""
WITH {MODEL_ROWS_CTE},
weeks AS (
    SELECT provider, week_start, count(*) AS n_rows, avg(price) AS mean_price,
        row_number() OVER (PARTITION BY provider ORDER BY week_start DESC) AS age
    FROM (SELECT 'a' AS provider, * FROM rows_a UNION ALL BY NAME SELECT 'b' AS provider, * FROM rows_b)
    GROUP BY provider, week_start
)
SELECT provider, rule, week_start, weekofyear(week_start) AS weekofyear,
    CASE WHEN age < holdout_age THEN 'excluded' WHEN age = holdout_age THEN 'holdout' ELSE 'train' END AS role,
    n_rows, mean_price
FROM (SELECT *, unnest(['keep_last', 'drop_last']) AS rule, unnest([1, 2]) AS holdout_age FROM weeks)"""


def weekly_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sliding-window folds before the holdout, for train/test windows of 1/1 and 3/2 weeks."""
    frame = build_feature_frame(spark, data_dir)
    train_weeks = splits.holdout(frame.weeks).train

    def summarize(lag_weeks: int, ahead_weeks: int) -> DataFrame:
        return splits.summarize_folds(
            frame.rows, splits.sliding_folds(train_weeks, lag_weeks, ahead_weeks)
        ).select(
            lit(lag_weeks).alias("lag_weeks"),
            lit(ahead_weeks).alias("ahead_weeks"),
            "fold",
            "role",
            col("units").alias("weeks"),
            "n_rows",
            "mean_price",
        )

    return union_all(
        summarize(lag_weeks=1, ahead_weeks=1), summarize(lag_weeks=3, ahead_weeks=2)
    )


WEEKLY_FOLDS_SQL = f"""
WITH {MODEL_ROWS_CTE},
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY week_start) - 1 AS week FROM rows_a
    WHERE week_start < (SELECT max(week_start) FROM rows_a)
),
folds AS (
    SELECT fold, unnest([1, 3]) AS lag_weeks, unnest([1, 2]) AS ahead_weeks
    FROM (SELECT unnest(range(max(week))) AS fold FROM numbered)
)
SELECT lag_weeks, ahead_weeks, fold, CASE WHEN week <= fold THEN 'train' ELSE 'test' END AS role,
    list_sort(list(DISTINCT week_start)) AS weeks, count(*) AS n_rows, avg(price) AS mean_price
FROM folds JOIN numbered ON week BETWEEN fold - lag_weeks + 1 AND fold + ahead_weeks
GROUP BY ALL"""


def positional_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 20 folds over equal-sized, time-ordered blocks: train on up to 10 blocks, test on the next."""
    blocks, folds = splits.positional_split(
        read_model_rows(spark, data_dir), n_folds=20, lag=10, ahead=1
    )
    return (
        splits.summarize_folds(blocks, folds, "block")
        .withColumn("fold", col("fold") + 1)
        .drop("units")
    )


POSITIONAL_FOLDS_SQL = f"""
WITH {MODEL_ROWS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY hour_start, city, product) - 1 AS position FROM rows_a),
folds AS (
    SELECT fold, unnest(['train', 'test']) AS role, k * unnest([greatest(0, fold - 10), fold]) AS low,
        k * unnest([fold, fold + 1]) AS high
    FROM (SELECT count(*) // 20 AS k, unnest(range(1, 21)) AS fold FROM rows_a)
)
SELECT fold, role, count(position) AS n_rows, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    avg(price) AS mean_price
FROM folds LEFT JOIN numbered ON position >= low AND position < high
GROUP BY ALL"""


def half_split_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts each hourly series with the mean of its first half."""
    return evaluation.first_half_mean(read_price_series(spark, data_dir), SERIES_A)


HALF_SPLIT_BASELINE_SQL = f"""
WITH {PRICE_SERIES_CTE}
SELECT city, display_name, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
    min(hour_start) FILTER (NOT trains) AS test_start, prediction,
    avg((price - prediction) ^ 2) FILTER (trains) AS in_sample_mse,
    avg((price - prediction) ^ 2) FILTER (NOT trains) AS out_of_sample_mse
FROM (
    SELECT *, position < n // 2 AS trains,
        avg(price) FILTER (position < n // 2) OVER (PARTITION BY city, display_name) AS prediction
    FROM series WHERE n >= 2
)
GROUP BY ALL"""


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a seasonal naive forecast (same hour, previous week) and report errors per series and week."""
    return evaluation.same_as_last_week(read_model_rows(spark, data_dir))


SEASONAL_NAIVE_BACKTEST_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT city, product, week_start, count(*) AS n_hours, count(miss) AS n_scored, avg(miss * miss) AS mse,
    avg(miss) AS bias
FROM (SELECT *, price - {_lagged_price_sql(168)} AS miss FROM rows_a r)
GROUP BY ALL HAVING count(miss) > 0"""
