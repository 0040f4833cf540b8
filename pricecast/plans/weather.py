"""Weather data preparation and weather-price correlation analysis."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.functions.clock import REPORT_OFFSET_HOURS
from pricecast.functions.columns import stable_mean
from pricecast.jobs.weather import publish_weather
from pricecast.operators import summaries, weather
from pricecast.operators.panels import aggregate_by_hour, hourly_panel
from pricecast.plans.parameters import WEATHER_DATES
from pricecast.plans.shared import (
    REPORT_HOUR_SQL,
    SERIES_A,
    read_quotes,
    read_standard_quotes,
)
from pricecast.providers import A
from pricecast.sources.inputs import read_table
from pricecast.sources.schemas import WEATHER_READINGS
from pricecast.sources.scratch import new_scratch_path

_MEASURES = [
    "avg_price_est",
    "pickup_estimate",
    "surge_multiplier",
    "surge_minimum_price",
    "trip_distance",
    "trip_duration",
]
_READINGS = [f"hourly_{name}" for name in WEATHER_READINGS.names]
_INFLUENCES = [name for name in _MEASURES + _READINGS if name != A.price_column]
_STEADY_MEANS_SQL = ", ".join(
    f"if(min({name}) < max({name}), avg({name}), min({name})) AS {name}"
    for name in _MEASURES
)

_WEATHER_CTE = f"""
weather_hours AS (
    SELECT city, weather_id, item.summary AS hourly_summary,
        utc - to_hours(hour(min(utc) OVER (PARTITION BY city))) AS hourly_time,
        {", ".join(f"item.{name} AS hourly_{name}" for name in WEATHER_READINGS.names)}
    FROM (
        SELECT *, make_timestamp(item.time * 1000000) AS utc
        FROM (SELECT city, weather_id, unnest(hourly.data) AS item FROM weather_docs)
    )
    WHERE utc IS NOT NULL
),
pairs AS (
    SELECT * FROM (
        SELECT city, display_name, {REPORT_HOUR_SQL} AS hourly_time, {_STEADY_MEANS_SQL}
        FROM quotes_a WHERE display_name IS NOT NULL GROUP BY ALL
    )
    JOIN weather_hours USING (city, hourly_time)
)"""


def _read_weather_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_docs")


def organize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the weather documents and publish hourly readings joined with their daily summaries."""
    return publish_weather(
        _read_weather_docs(spark, data_dir), new_scratch_path(spark, "weather")
    )


ORGANIZE_WEATHER_SQL = f"""
WITH {_WEATHER_CTE},
days AS (
    SELECT city, latitude, longitude, timezone, utc_offset, make_timestamp(item.time * 1000000) AS daily_time,
        item.summary AS daily_summary, item.precip_probability AS daily_precip_probability,
        item.temperature_min AS daily_temperature_min, item.temperature_max AS daily_temperature_max,
        CAST(daily_time AS DATE) AS date
    FROM (SELECT *, unnest(daily.data) AS item FROM weather_docs) WHERE item.time IS NOT NULL
)
SELECT city, date, hourly_time, hourly_summary, {", ".join(_READINGS)}, days.* EXCLUDE (city, date)
FROM (SELECT *, CAST(hourly_time AS DATE) AS date FROM weather_hours) FULL JOIN days USING (city, date)"""


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city and date that requires weather data, flagging those still missing it."""
    return weather.build_request_plan(
        read_table(spark, data_dir, "routes"),
        _read_weather_docs(spark, data_dir),
        *WEATHER_DATES,
    )


WEATHER_REQUEST_PLAN_SQL = """
SELECT r.city, date, start_latitude AS latitude, start_longitude AS longitude, count(weather_id) AS n_docs,
    count(weather_id) = 0 AS missing
FROM (SELECT *, DATE '2020-12-21' + CAST(unnest(range(56)) AS INT) AS date FROM routes) r
LEFT JOIN weather_docs w ON r.city = w.city AND date = CAST(make_timestamp(daily.data[1].time * 1000000) AS DATE)
GROUP BY ALL"""


def weather_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly means of price, pickup ETA, surge and trip measures with hourly weather readings."""
    joined = weather.with_weather(
        hourly_panel(read_quotes(spark, data_dir), A, _MEASURES),
        _read_weather_docs(spark, data_dir),
    )
    return joined.select(*SERIES_A, "hourly_time", "weather_id", *_MEASURES, *_READINGS)


WEATHER_PRICE_PANEL_SQL = f"""
WITH {_WEATHER_CTE}
SELECT city, display_name, hourly_time, weather_id, {", ".join(_MEASURES + _READINGS)} FROM pairs"""


def weather_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each weather variable with the hourly price, per city and product."""
    mean_price = stable_mean(A.price_column).alias("price")
    panel = aggregate_by_hour(
        read_quotes(spark, data_dir), SERIES_A, [mean_price], REPORT_OFFSET_HOURS
    )
    return weather.weather_correlations(
        weather.with_weather(panel, _read_weather_docs(spark, data_dir)),
        SERIES_A,
        "price",
    )


WEATHER_PRICE_CORRELATIONS_SQL = f"""
WITH {_WEATHER_CTE}
SELECT city, display_name, reading, count(x) AS n_pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(x, y) END AS correlation
FROM (
    SELECT city, display_name, avg_price_est AS y, unnest({WEATHER_READINGS.names}) AS reading,
        unnest([{", ".join(_READINGS)}]) AS x
    FROM pairs WHERE avg_price_est IS NOT NULL
)
GROUP BY ALL"""


def storm_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard product's hourly price, pickup ETA and surge on each city's snowiest day."""
    panel = hourly_panel(read_standard_quotes(spark, data_dir), A, _MEASURES)
    joined = weather.with_weather(panel, _read_weather_docs(spark, data_dir))
    return weather.filter_snowiest_day(
        joined, A.price_column, ["pickup_estimate", "surge_multiplier", "trip_duration"]
    )


_STORM_CTE = f"""{_WEATHER_CTE},
storm AS (
    SELECT *, coalesce(hourly_precip_accumulation, 0) AS snow FROM pairs
    WHERE display_name = 'orvoGO' AND avg_price_est IS NOT NULL
    QUALIFY CAST(hourly_time AS DATE)
        = first(CAST(hourly_time AS DATE)) OVER (PARTITION BY city ORDER BY snow DESC, hourly_time)
)"""

STORM_DAY_PROFILE_SQL = f"""
WITH {_STORM_CTE}
SELECT city, hourly_time, avg_price_est,
    avg_price_est / nullif(max(avg_price_est) OVER (PARTITION BY city), 0) AS percent_price,
    pickup_estimate, surge_multiplier, trip_duration, hourly_precip_probability AS precip_probability,
    snow AS precip_accumulation
FROM storm"""


def storm_day_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trip, surge and weather variables by correlation with the standard price on each city's snowiest day."""
    mean_exprs = [stable_mean(name).alias(name) for name in _MEASURES]
    panel = aggregate_by_hour(
        read_standard_quotes(spark, data_dir), ["city"], mean_exprs, REPORT_OFFSET_HOURS
    )
    storm_panel = weather.filter_snowiest_day(
        weather.with_weather(panel, _read_weather_docs(spark, data_dir)),
        A.price_column,
        _INFLUENCES,
    )
    return summaries.rank_correlations(
        summaries.correlations_by(storm_panel, ["city"], _INFLUENCES, A.price_column),
        "city",
    )


STORM_DAY_CORRELATIONS_SQL = f"""
WITH {_STORM_CTE},
scored AS (
    SELECT city, variable, count(x) AS n_pairs,
        CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(x, y) END AS correlation
    FROM (
        SELECT city, avg_price_est AS y, unnest({_INFLUENCES}) AS variable, unnest([{", ".join(_INFLUENCES)}]) AS x
        FROM storm
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY city ORDER BY round(correlation, 6) DESC NULLS LAST, variable) AS position
FROM scored"""
