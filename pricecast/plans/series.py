"""Price time series analysis: resampling, smoothing, seasonal decomposition and autocorrelation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricecast.functions.clock import HOURS_PER_WEEK, is_weekend
from pricecast.operators import autocorrelation, series
from pricecast.plans.shared import (
    PRICE_SERIES_CTE,
    SERIES_A,
    read_price_series,
    read_quotes,
    read_standard_quotes,
)
from pricecast.providers import A

_HOURLY_LAGS = 2 * HOURS_PER_WEEK
_QUOTE_LAGS = 60


def _grid_cte(grain: str, condition: str) -> str:
    return f"""
slots AS (
    SELECT city, display_name, date_trunc('{grain}', record_time) AS {grain}_start, avg(avg_price_est) AS price,
        count(avg_price_est) AS n_prices
    FROM quotes_a WHERE record_time IS NOT NULL AND city IS NOT NULL AND {condition} GROUP BY ALL
),
grid AS (
    SELECT * REPLACE (coalesce(n_prices, 0) AS n_prices)
    FROM (
        SELECT city, display_name,
            unnest(generate_series(min({grain}_start), max({grain}_start), INTERVAL 1 {grain})) AS {grain}_start
        FROM slots GROUP BY city, display_name
    )
    LEFT JOIN slots USING (city, display_name, {grain}_start)
)"""


_HOUR_GRID_CTE = _grid_cte("hour", "display_name IS NOT NULL")


def resample_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to a regular hourly grid per city and product, and flag weekends."""
    resampled = series.resample(read_quotes(spark, data_dir), SERIES_A, A.price_column)
    return resampled.withColumn("is_weekend", is_weekend(col("hour_start")))


RESAMPLE_HOUR_SQL = (
    f"WITH {_HOUR_GRID_CTE} SELECT *, isodow(hour_start) >= 6 AS is_weekend FROM grid"
)


def resample_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the standard product's prices to a regular one-minute grid per city."""
    return series.resample(
        read_standard_quotes(spark, data_dir), ["city"], A.price_column, "minute"
    )


RESAMPLE_MINUTE_SQL = f"""
WITH {_grid_cte("minute", "display_name = 'orvoGO'")} SELECT * EXCLUDE (display_name) FROM grid"""


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an exponentially weighted moving average with a 12-hour half-life to each hourly series."""
    resampled = series.resample(read_quotes(spark, data_dir), SERIES_A, A.price_column)
    return series.smooth(resampled.drop("n_prices"), SERIES_A, half_life_hours=12)


SMOOTHED_PRICE_SQL = f"""
WITH {_HOUR_GRID_CTE}
SELECT g.city, g.display_name, g.hour_start, g.price,
    weighted_avg(s.price, pow(0.5, date_diff('hour', s.hour_start, g.hour_start) / 12)) AS smoothed
FROM grid g
LEFT JOIN (FROM slots WHERE price IS NOT NULL) s
    ON g.city = s.city AND g.display_name = s.display_name AND s.hour_start <= g.hour_start
GROUP BY ALL"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each hourly series into trend, daily seasonality and residual components."""
    return series.decompose(read_price_series(spark, data_dir), SERIES_A, period=24)


SEASONAL_DECOMPOSITION_SQL = f"""
WITH {PRICE_SERIES_CTE},
trends AS (
    SELECT *, position % 24 AS phase,
        CASE WHEN position BETWEEN 12 AND n - 13 THEN (
            avg(price) OVER (in_time ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
            + avg(price) OVER (in_time ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)
        ) / 2 END AS trend
    FROM series WHERE n >= 48 WINDOW in_time AS (PARTITION BY city, display_name ORDER BY position)
),
seasons AS (
    SELECT city, display_name, phase,
        avg(price - trend) - avg(avg(price - trend)) OVER (PARTITION BY city, display_name) AS seasonal
    FROM trends GROUP BY city, display_name, phase
)
SELECT city, display_name, hour_start, position, price, trend, seasonal, price - trend - seasonal AS residual
FROM trends JOIN seasons USING (city, display_name, phase)"""


def _hourly_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return autocorrelation.hourly_acf(
        read_price_series(spark, data_dir), SERIES_A, _HOURLY_LAGS
    )


_ACF_CTE = f"""{PRICE_SERIES_CTE},
centred AS (
    SELECT city, display_name, position, n, price - avg(price) OVER whole AS x,
        var_pop(price) OVER whole * n AS total
    FROM series WINDOW whole AS (PARTITION BY city, display_name)
    QUALIFY min(price) OVER whole < max(price) OVER whole
),
correlations AS (
    SELECT city, display_name, a.position - b.position AS lag, a.n, sum(a.x * b.x / a.total) AS acf
    FROM centred a JOIN centred b USING (city, display_name)
    WHERE a.position - b.position BETWEEN 0 AND 336 GROUP BY ALL
)"""


def hourly_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hourly series' autocorrelation and confidence band for lags up to two weeks."""
    return autocorrelation.by_lag(
        _hourly_correlations(spark, data_dir), SERIES_A, "acf", "band"
    )


HOURLY_ACF_SQL = f"""
WITH {_ACF_CTE}
SELECT *, CASE WHEN lag = 0 THEN 0
    ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) FILTER (lag > 0) OVER earlier, 0)) / n) END AS band
FROM correlations
WINDOW earlier AS (PARTITION BY city, display_name ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def high_acf_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lags with high autocorrelation in each hourly series, as candidates for lag features."""
    return autocorrelation.strong_lags(
        _hourly_correlations(spark, data_dir), SERIES_A, threshold=0.5
    )


HIGH_ACF_LAGS_SQL = f"""
WITH {_ACF_CTE}
SELECT city, display_name, n, list(lag ORDER BY lag) FILTER (round(acf, 9) >= 0.5) AS high_lags,
    first(lag ORDER BY round(acf, 9) DESC, lag) FILTER (lag > 0) AS best_lag,
    max(round(acf, 9)) FILTER (lag > 0) AS best_acf
FROM correlations GROUP BY ALL"""


def hourly_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hourly series' partial autocorrelation and confidence band for lags up to two weeks."""
    pacf = autocorrelation.with_pacf(_hourly_correlations(spark, data_dir))
    return autocorrelation.by_lag(pacf, SERIES_A, "pacf").withColumn(
        "band", autocorrelation.pacf_band()
    )


def quote_acf_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of quote-level prices for up to 60 lags."""
    correlations = autocorrelation.quote_acf(
        read_quotes(spark, data_dir), SERIES_A, A.price_column, _QUOTE_LAGS
    )
    return autocorrelation.by_lag(
        autocorrelation.with_pacf(correlations), SERIES_A, "acf", "pacf"
    )
