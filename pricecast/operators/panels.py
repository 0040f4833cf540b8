"""Hourly aggregation of quotes, which reduces the data volume for all downstream steps.

Regardless of polling frequency, the output has at most one row per city, product and hour, and the means
are partially aggregated before the shuffle. A window or task over one hourly series therefore handles at
most 8,784 rows per year, even if that series accounts for a third of all quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr

from pricecast.functions import clock
from pricecast.functions.columns import not_null, numeric_columns, stable_mean
from pricecast.functions.text import percent_number
from pricecast.providers import Provider


def aggregate_by_hour(
    quotes: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    offset_hours: int = 0,
) -> DataFrame:
    """Aggregate by ``keys`` and ``hour_start``, with times shifted to ``offset_hours`` behind UTC.

    Quotes with a null key or timestamp are dropped, and hours without quotes produce no row.
    """
    hour = clock.truncate_time("hour", col("record_time"))
    grouped = (
        quotes.filter(not_null("record_time", *keys))
        .withColumn("hour_start", hour)
        .groupBy(*keys, "hour_start")
    )
    shifted_hour = col("hour_start") - expr(f"INTERVAL {offset_hours} HOURS")
    return grouped.agg(*aggregates).withColumn("hour_start", shifted_hour)


def hourly_panel(
    quotes: DataFrame,
    provider: Provider,
    measures: Sequence[str] | None = None,
    offset_hours: int = clock.REPORT_OFFSET_HOURS,
) -> DataFrame:
    """Average ``measures`` by hour, city and product, adding calendar columns and a quote count.

    ``measures`` defaults to all numeric columns.
    """
    parsed_df = quotes.withColumns(
        {name: percent_number(col(name)) for name in provider.percent_columns}
    )
    measures = numeric_columns(parsed_df) if measures is None else measures
    keys = ["city", provider.product_column]
    means = [avg(name).alias(name) for name in measures]
    panel_df = aggregate_by_hour(
        parsed_df, keys, [count("*").alias("n_quotes"), *means], offset_hours
    )
    calendar_cols = clock.calendar_parts(
        col("hour_start"), "date", "hour", "dayofweek", "weekofyear"
    )
    return panel_df.select("hour_start", *keys, *calendar_cols, "n_quotes", *measures)


def hourly_prices(quotes: DataFrame, keys: Sequence[str], price_col: str) -> DataFrame:
    """Return the mean ``price`` by ``keys`` and ``hour_start`` (UTC), omitting hours without a price."""
    return aggregate_by_hour(
        quotes.filter(not_null(price_col)),
        keys,
        [stable_mean(price_col).alias("price")],
    )
