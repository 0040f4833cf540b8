"""Shared query inputs and their equivalent SQL common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricecast.operators.extracts import union_all
from pricecast.operators.features import FeatureFrame, build_feature_rows
from pricecast.operators.panels import hourly_prices
from pricecast.plans.parameters import STANDARD_PRODUCT
from pricecast.providers import PROVIDERS, A, B, Provider
from pricecast.sources.inputs import read_table

SERIES_A = ("city", A.product_column)


def read_quotes(
    spark: SparkSession, data_dir: str, provider: Provider = A
) -> DataFrame:
    return read_table(spark, data_dir, f"quotes_{provider.code}")


def read_polls(spark: SparkSession, data_dir: str, provider: Provider) -> DataFrame:
    return read_table(spark, data_dir, f"polls_{provider.code}")


def read_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_spellings")


def union_providers(dfs: list[DataFrame]) -> DataFrame:
    """Union one DataFrame per provider, given in ``PROVIDERS`` order, adding a leading ``provider`` column."""
    return union_all(
        *[
            df.select(lit(code).alias("provider"), "*")
            for code, df in zip(PROVIDERS, dfs)
        ]
    )


def read_standard_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quotes(spark, data_dir).filter(
        col(A.product_column) == STANDARD_PRODUCT
    )


PRICED_QUOTES_CTE = """
priced AS (
    SELECT *, CASE WHEN isodow(record_time) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM quotes_a
    WHERE record_time IS NOT NULL AND city IS NOT NULL AND display_name IS NOT NULL AND avg_price_est IS NOT NULL
),
standard AS (SELECT * FROM priced WHERE display_name = 'orvoGO')"""


def read_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_prices(read_quotes(spark, data_dir), SERIES_A, A.price_column)


PRICE_SERIES_CTE = f"""{PRICED_QUOTES_CTE},
series AS (
    SELECT *, row_number() OVER (PARTITION BY city, display_name ORDER BY hour_start) - 1 AS position,
        count(*) OVER (PARTITION BY city, display_name) AS n
    FROM (
        SELECT city, display_name, date_trunc('hour', record_time) AS hour_start, day_type,
            avg(avg_price_est) AS price
        FROM priced GROUP BY ALL
    )
)"""


def read_model_rows(
    spark: SparkSession, data_dir: str, provider: Provider = A
) -> DataFrame:
    return build_feature_rows(read_quotes(spark, data_dir, provider), provider)


def build_feature_frame(
    spark: SparkSession, data_dir: str, provider: Provider = A
) -> FeatureFrame:
    return FeatureFrame.build(read_quotes(spark, data_dir, provider), provider)


REPORT_HOUR_SQL = "date_trunc('hour', record_time - INTERVAL 7 HOUR)"
PERCENT_SQL = "coalesce(try_cast(regexp_extract(primetime_percentage, '^([0-9]+)%$', 1) AS DOUBLE), 0)"


def means_sql(*columns: str) -> str:
    return ", ".join(
        f"avg({PERCENT_SQL if name in B.percent_columns else name}) AS {name}"
        for name in columns
    )


MODEL_ROWS_CTE = ",".join(f"""
rows_{code} AS (
    SELECT *, CAST(date_trunc('week', hour_start) AS DATE) AS week_start, weekofyear(hour_start) AS weekofyear
    FROM (
        SELECT city, {provider.product_column} AS product, {REPORT_HOUR_SQL} AS hour_start,
            avg({provider.price_column}) AS price, {means_sql(*provider.features)}
        FROM quotes_{code} GROUP BY ALL
    )
    WHERE COLUMNS(*) IS NOT NULL
)""" for code, provider in PROVIDERS.items())

IN_RUNNING_WEEK_SQL = "record_time BETWEEN epoch(TIMESTAMP '2021-02-08 07:00') AND epoch(TIMESTAMP '2021-02-15 07:00')"
POLL_TIME_SQL = "make_timestamp(CAST(round(record_time * 1e6) AS BIGINT))"

QUOTED_PRICES_CTE = """
quoted AS (
    SELECT *, make_timestamp((CAST(floor(record_time / 3600) AS BIGINT) - 7) * 3600000000) AS hour_start
    FROM (
        SELECT 'a' AS provider, city, record_time, stored_at,
            lower(coalesce(canonical, item.display_name)) AS product,
            (item.low_estimate + item.high_estimate) / 2 AS price
        FROM (SELECT *, unnest(prices) AS item FROM polls_a)
        LEFT JOIN product_spellings ON item.display_name = spelling
        UNION ALL
        SELECT 'b', city, record_time, stored_at, lower(item.ride_type),
            (item.estimated_cost_cents_min + item.estimated_cost_cents_max) / 200
        FROM (SELECT *, unnest(cost) AS item FROM polls_b)
    )
    WHERE product IS NOT NULL
)"""
