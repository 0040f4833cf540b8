"""Serving queries for the forecast form and the live chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricecast.jobs.forecast_files import ForecastFiles
from pricecast.jobs.snapshot import refresh_live_prices
from pricecast.operators import serving
from pricecast.operators.extracts import union_all
from pricecast.operators.live import compute_hourly_actuals
from pricecast.operators.names import with_city_names
from pricecast.plans.parameters import COMPARABLE_TIERS, RUNNING_WEEK
from pricecast.plans.shared import (
    IN_RUNNING_WEEK_SQL,
    QUOTED_PRICES_CTE,
    read_polls,
    read_spellings,
)
from pricecast.providers import PROVIDERS
from pricecast.sources.inputs import read_table
from pricecast.sources.scratch import new_scratch_path

_LIVE_CTE = f"""{QUOTED_PRICES_CTE},
live AS (
    SELECT provider, city, product, hour_start, avg(price) AS avg_price, count(price) AS n_prices
    FROM quoted WHERE {IN_RUNNING_WEEK_SQL} GROUP BY ALL
),
forecasts AS (
    SELECT provider, city, lower(product) AS product, record_time AS hour_start, model, y_forecast
    FROM published_forecasts
)"""


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_forecasts")


def _read_forest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_forecasts(spark, data_dir).filter(col("model") == "forest")


def _read_live_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    spellings = read_spellings(spark, data_dir)
    return union_all(
        *[
            compute_hourly_actuals(
                read_polls(spark, data_dir, provider), provider, spellings, RUNNING_WEEK
            )
            for provider in PROVIDERS.values()
        ]
    )


def forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast form's lookup table, flagging the lowest- and highest-priced hours per request."""
    key_columns = ["provider", "city", "product", "record_time"]
    lookup = serving.build_lookup_table(_read_forest_forecasts(spark, data_dir))
    enriched = with_city_names(
        lookup, read_table(spark, data_dir, "routes"), "record_time"
    )
    return enriched.select(
        *key_columns, "city_name", *lookup.drop(*key_columns).columns
    )


FORECAST_LOOKUP_SQL = """
SELECT *, min(price) OVER request AS min_price, max(price) OVER request AS max_price,
    price = min_price AS is_min, price = max_price AS is_max
FROM (
    SELECT provider, city, product, record_time, city_name, lower(dayname(record_time)) AS weekday,
        CAST(record_time AS DATE) AS date, hour(record_time) AS hour,
        round_even(y_forecast * 100, 0) / 100 AS price
    FROM published_forecasts LEFT JOIN routes USING (city) WHERE model = 'forest'
)
WINDOW request AS (PARTITION BY provider, city, product, weekday)"""


def live_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both providers' snapshots of actual hourly prices for the current week."""
    polls = {
        provider: read_polls(spark, data_dir, provider)
        for provider in PROVIDERS.values()
    }
    return refresh_live_prices(
        polls,
        read_spellings(spark, data_dir),
        RUNNING_WEEK,
        new_scratch_path(spark, "live"),
    )


LIVE_HOURLY_PRICES_SQL = f"""
WITH {_LIVE_CTE}
SELECT provider, city, product, hour_start, CAST(hour_start AS DATE) AS date, hour(hour_start) AS hour,
    avg_price, n_prices, 'true values' AS name
FROM live"""


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh actual prices and union them with every model's forecasts for the live chart."""
    routes = read_table(spark, data_dir, "routes")
    return serving.union_with_actuals(
        _read_forecasts(spark, data_dir), live_hourly_prices(spark, data_dir), routes
    )


FORECAST_OVERLAY_SQL = f"""
WITH {_LIVE_CTE}
SELECT provider, city, city_name, product, model AS name, hour_start,
    strftime(hour_start, '%Y-%m-%d') AS date_text, hour(hour_start) AS hour, y_forecast AS price
FROM (FROM forecasts UNION ALL SELECT provider, city, product, hour_start, 'true values', avg_price FROM live)
LEFT JOIN routes USING (city)"""


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of published forecasts and actual hourly prices."""
    return serving.join_actuals(
        _read_forecasts(spark, data_dir), _read_live_hours(spark, data_dir)
    )


FORECAST_VS_ACTUAL_SQL = f"""
WITH {_LIVE_CTE}
SELECT provider, city, product, hour_start, model,
    CASE WHEN model IS NULL THEN 'actual_only' WHEN avg_price IS NULL THEN 'forecast_only'
        ELSE 'both' END AS status,
    y_forecast, avg_price AS actual, avg_price - y_forecast AS residual
FROM forecasts FULL JOIN (FROM live WHERE n_prices > 0) USING (provider, city, product, hour_start)"""


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the published models for each provider and city by mean squared error in the current week."""
    return serving.leaderboard(
        _read_forecasts(spark, data_dir), _read_live_hours(spark, data_dir)
    )


FORECAST_LEADERBOARD_SQL = f"""
WITH {_LIVE_CTE},
scored AS (
    SELECT *, avg_price - y_forecast AS miss, avg(miss * miss) OVER (PARTITION BY provider, model) AS overall_mse
    FROM forecasts JOIN live USING (provider, city, product, hour_start) WHERE n_prices > 0
)
SELECT provider, city, model, count(*) AS n_scored, avg(miss * miss) AS mse, avg(miss) AS bias, overall_mse,
    row_number() OVER (PARTITION BY provider, city ORDER BY avg(miss * miss), model) AS position
FROM scored GROUP BY provider, city, model, overall_mse"""


def cheapest_ride_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest (hour, provider) options per city, tier and day of the forecast week."""
    return serving.cheapest_rides(
        _read_forest_forecasts(spark, data_dir), COMPARABLE_TIERS, n=3
    )


CHEAPEST_RIDE_PLAN_SQL = """
SELECT city, tier, date, row_number() OVER (one_day ORDER BY y_forecast, record_time, provider) AS choice,
    provider, product, hour(record_time) AS hour, y_forecast AS price,
    max(y_forecast) OVER one_day - y_forecast AS saving, count(*) OVER one_day AS n_options
FROM (
    SELECT *, CAST(record_time AS DATE) AS date,
        CASE WHEN (provider, product) IN (('a', 'orvoGO'), ('b', 'pell')) THEN 'standard'
            WHEN (provider, product) IN (('a', 'orvoMAX'), ('b', 'pell_six')) THEN 'large' END AS tier
    FROM published_forecasts WHERE model = 'forest'
)
WHERE tier IS NOT NULL WINDOW one_day AS (PARTITION BY city, tier, date) QUALIFY choice <= 3"""


def serve_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all forecasts as CSV, then read them back and summarize each forecast by day of week."""
    files = ForecastFiles(spark, new_scratch_path(spark, "forecast-files"))
    files.publish(read_table(spark, data_dir, "published_forecasts"))
    return serving.summarize_requests(
        files.read(), read_table(spark, data_dir, "routes")
    )


SERVE_FORECAST_FILES_SQL = """
WITH priced AS (
    SELECT *, lower(dayname(record_time)) AS weekday, CAST(hour(record_time) AS INT) AS hour,
        round_even(y_forecast * 100, 0) / 100 AS price
    FROM published_forecasts
),
ranged AS (
    SELECT *, min(price) OVER request AS low, max(price) OVER request AS high
    FROM priced WINDOW request AS (PARTITION BY provider, model, city, product, weekday)
)
SELECT provider, model, city, product, weekday, city_name, count(*) AS n_hours, avg(y_forecast) AS mean_price,
    low AS min_price, high AS max_price, list_sort(list(DISTINCT hour) FILTER (price = low)) AS cheapest_hours,
    list_sort(list(DISTINCT hour) FILTER (price = high)) AS dearest_hours
FROM ranged LEFT JOIN routes USING (city) GROUP BY ALL"""
