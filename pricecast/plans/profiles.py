"""Hourly panels and price profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricecast.functions.clock import WEEKDAYS, within_dates
from pricecast.jobs.analysis import write_profiles
from pricecast.operators import profiles
from pricecast.operators.panels import hourly_panel
from pricecast.plans.parameters import (
    ANALYSIS_REQUESTS,
    COMPARABLE_TIERS,
    TIER_COLUMNS,
    TIER_COMPARISON_DATES,
)
from pricecast.plans.shared import (
    PRICE_SERIES_CTE,
    PRICED_QUOTES_CTE,
    REPORT_HOUR_SQL,
    SERIES_A,
    means_sql,
    read_price_series,
    read_quotes,
    read_standard_quotes,
)
from pricecast.providers import A, B, Provider
from pricecast.sources.schemas import DOUBLE, INT, LONG
from pricecast.sources.scratch import new_scratch_path


def _hourly_panel_sql(provider: Provider) -> str:
    measures = [
        field.name
        for field in provider.quote_schema
        if field.dataType in (INT, LONG, DOUBLE)
        or field.name in provider.percent_columns
    ]
    return f"""
SELECT hour_start, city, {provider.product_column}, CAST(hour_start AS DATE) AS date, hour(hour_start) AS hour,
    isodow(hour_start) - 1 AS dayofweek, weekofyear(hour_start) AS weekofyear, count(*) AS n_quotes,
    {means_sql(*measures)}
FROM (SELECT *, {REPORT_HOUR_SQL} AS hour_start FROM quotes_{provider.code})
WHERE hour_start IS NOT NULL AND city IS NOT NULL AND {provider.product_column} IS NOT NULL
GROUP BY ALL"""


def hourly_panel_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average provider A's quotes by city, product and hour in the reporting time zone."""
    return hourly_panel(read_quotes(spark, data_dir, A), A)


HOURLY_PANEL_A_SQL = _hourly_panel_sql(A)


def hourly_panel_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average provider B's quotes by city, ride type and hour in the reporting time zone."""
    return hourly_panel(read_quotes(spark, data_dir, B), B)


HOURLY_PANEL_B_SQL = _hourly_panel_sql(B)


def hour_profile_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hourly mean prices by day of week for each city, product and week."""
    return profiles.pivot_by_weekday(
        read_quotes(spark, data_dir), A.product_column, A.price_column
    )


_DAY_MEANS = ", ".join(
    f"avg(avg_price_est) FILTER (lower(dayname(record_time)) = '{day}') AS {day}"
    for day in WEEKDAYS
)
HOUR_PROFILE_WEEK_SQL = f"""
WITH {PRICED_QUOTES_CTE}
SELECT city, display_name, CAST(date_trunc('week', record_time) AS DATE) AS week_start,
    hour(record_time) AS hour, {_DAY_MEANS}, count(*) AS n_quotes
FROM priced GROUP BY ALL"""


def hour_profile_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the standard product's price by city, hour of day and day type (weekday or weekend)."""
    return profiles.city_hourly_profile(
        read_standard_quotes(spark, data_dir), A.price_column
    )


HOUR_PROFILE_CITY_SQL = f"""
WITH {PRICED_QUOTES_CTE}
SELECT DISTINCT city, day_type, hour(record_time) AS hour, count(*) OVER one_city AS n_quotes,
    avg(avg_price_est) OVER one_city AS mean_price,
    avg(avg_price_est) OVER (PARTITION BY day_type, hour(record_time)) AS all_cities_price
FROM standard WINDOW one_city AS (PARTITION BY city, day_type, hour(record_time))"""


def hour_profile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hourly mean prices by the five car tiers over the comparison date range."""
    quotes = read_quotes(spark, data_dir).filter(
        within_dates(col("record_time"), *TIER_COMPARISON_DATES)
    )
    return profiles.pivot_by_product(
        quotes, A.product_column, A.price_column, TIER_COLUMNS
    )


_TIER_MEANS = ", ".join(
    f"avg(avg_price_est) FILTER (display_name = '{name}') AS {column}"
    for name, column in TIER_COLUMNS.items()
)
HOUR_PROFILE_TIERS_SQL = f"""
WITH {PRICED_QUOTES_CTE}
SELECT city, CAST(record_time AS DATE) AS date, hour(record_time) AS hour, {_TIER_MEANS}, count(*) AS n_quotes
FROM priced WHERE display_name IN {tuple(TIER_COLUMNS)} AND date BETWEEN '2021-01-05' AND '2021-01-10'
GROUP BY ALL"""


def hourly_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard product's hourly mean price per city, with a one-standard-deviation band."""
    return profiles.price_band(read_standard_quotes(spark, data_dir), A.price_column)


HOURLY_PRICE_BAND_SQL = f"""
WITH {PRICED_QUOTES_CTE}
SELECT *, mean_price - std_price AS band_low, mean_price + std_price AS band_high
FROM (
    SELECT city, CAST(record_time AS DATE) AS date, hour(record_time) AS hour, count(*) AS n_quotes,
        avg(avg_price_est) AS mean_price, stddev_samp(avg_price_est) AS std_price
    FROM standard GROUP BY ALL
)"""


def price_per_minute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the standard product's price per trip minute by city, hour and day type (weekday or weekend)."""
    return profiles.price_per_minute(
        read_standard_quotes(spark, data_dir), A.price_column, "trip_duration"
    )


PRICE_PER_MINUTE_PROFILE_SQL = f"""
WITH {PRICED_QUOTES_CTE}
SELECT city, day_type, hour(record_time) AS hour, count(*) AS n_quotes,
    avg(avg_price_est * 60 / trip_duration) AS price_per_minute, avg(trip_duration) / 60 AS mean_trip_minutes
FROM standard WHERE trip_duration > 0 GROUP BY ALL"""


def city_trip_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean trip duration, distance and price, ranked by descending duration."""
    return profiles.trip_averages(
        read_quotes(spark, data_dir), A.price_column, "trip_duration", "trip_distance"
    )


CITY_TRIP_AVERAGES_SQL = f"""
SELECT *, trip_duration / 60 AS trip_minutes, avg_price_est / nullif(trip_minutes, 0) AS avg_price_per_min,
    row_number() OVER (ORDER BY trip_duration DESC NULLS LAST, city) AS position
FROM (
    SELECT city, count(*) AS n_quotes, {means_sql("trip_duration", "trip_distance", "avg_price_est")}
    FROM quotes_a WHERE city IS NOT NULL GROUP BY city
)"""


def weekend_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' price spike frequency and peak hour by day type (weekday or weekend)."""
    return profiles.spikes_by_day_type(read_price_series(spark, data_dir), SERIES_A)


WEEKEND_PRICE_SPIKES_SQL = f"""
WITH {PRICE_SERIES_CTE}
SELECT city, display_name, day_type, threshold, count(*) AS n_hours,
    count(*) FILTER (price - threshold > 1e-9) AS n_spikes, n_spikes / n_hours AS spike_share,
    max(price) AS peak_price, first(hour_start ORDER BY price DESC, hour_start) AS peak_hour
FROM (
    SELECT *, avg(price) OVER whole + stddev_samp(price) OVER whole AS threshold
    FROM series WINDOW whole AS (PARTITION BY city, display_name)
)
GROUP BY city, display_name, day_type, threshold"""


def provider_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the providers' hourly prices for equivalent products and identify the cheaper provider."""
    return profiles.provider_gap(
        read_quotes(spark, data_dir, A),
        read_quotes(spark, data_dir, B),
        COMPARABLE_TIERS,
    )


PROVIDER_PRICE_GAP_SQL = f"""
WITH a AS (
    SELECT city, CASE display_name WHEN 'orvoGO' THEN 'standard' WHEN 'orvoMAX' THEN 'large' END AS tier,
        {REPORT_HOUR_SQL} AS hour_start, avg(avg_price_est) AS price_a
    FROM quotes_a GROUP BY ALL
),
b AS (
    SELECT city, CASE ride_type WHEN 'pell' THEN 'standard' WHEN 'pell_six' THEN 'large' END AS tier,
        {REPORT_HOUR_SQL} AS hour_start, avg(avg_est_price) AS price_b
    FROM quotes_b GROUP BY ALL
)
SELECT city, tier, hour_start, price_a, price_b, price_a - price_b AS gap,
    CASE WHEN abs(gap) <= 1e-6 THEN 'same' WHEN gap < 0 THEN 'a' WHEN gap > 0 THEN 'b' END AS cheaper
FROM (FROM a WHERE COLUMNS(*) IS NOT NULL)
FULL JOIN (FROM b WHERE COLUMNS(*) IS NOT NULL) USING (city, tier, hour_start)"""


def city_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the standard product's quotes chronologically within each city."""
    return profiles.quote_sequence(
        read_standard_quotes(spark, data_dir), A.price_column
    )


CITY_PRICE_SERIES_SQL = f"""
WITH {PRICED_QUOTES_CTE}
SELECT *, seq = min(seq) OVER (PARTITION BY city, date) AS first_of_date
FROM (
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY record_time, avg_price_est) AS seq, record_time,
        avg_price_est, CAST(record_time AS DATE) AS date, day(record_time) AS day, hour(record_time) AS hour,
        minute(record_time) AS minute, isodow(record_time) - 1 AS dayofweek,
        weekofyear(record_time) AS weekofyear
    FROM standard
)"""


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hour-of-day profiles for five typical city, product and date filters using a single scan."""
    return write_profiles(
        read_quotes(spark, data_dir),
        A,
        ANALYSIS_REQUESTS,
        new_scratch_path(spark, "analysis"),
    )


ANALYSIS_RUN_SQL = f"""
WITH {PRICED_QUOTES_CTE},
dated AS (SELECT *, CAST(record_time AS DATE) AS date FROM priced),
chosen AS (
    SELECT 'all' AS request, * FROM dated
    UNION ALL SELECT 'workweek', * FROM dated
        WHERE display_name = 'orvoGO' AND date BETWEEN '2021-01-11' AND '2021-01-15'
    UNION ALL SELECT 'one_day', * FROM dated WHERE display_name IN ('orvoGO', 'orvoMAX') AND date = '2021-01-05'
    UNION ALL SELECT 'early', * FROM dated WHERE city = 'quelmora' AND date <= '2020-12-26'
    UNION ALL SELECT 'recent', * FROM dated WHERE date >= '2021-01-18'
)
SELECT request, city, display_name, CAST(hour(record_time) AS INT) AS hour, count(*) AS n_quotes,
    count(DISTINCT date) AS n_days, avg(avg_price_est) AS mean_price, stddev_samp(avg_price_est) AS std_price,
    avg(avg_price_est / (trip_duration / 60)) FILTER (trip_duration > 0) AS price_per_minute
FROM chosen GROUP BY ALL"""
