"""Price profiles: how prices vary by time of day and across days, cities, products and providers.

Each profile covers all cities in one aggregation. Times are quote timestamps (UTC) unless stated otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    stddev_samp,
    struct,
    try_divide,
    weekday,
    when,
)

from pricecast.functions import clock
from pricecast.functions.columns import not_null, map_lookup
from pricecast.operators.ordering import with_row_numbers, with_position
from pricecast.operators.panels import aggregate_by_hour
from pricecast.providers import A, B, Provider

# Price differences below these tolerances are treated as rounding error.
_SPIKE_TOLERANCE = 1e-9
_SAME_PRICE_TOLERANCE = 1e-6


def _filter_priced_quotes(quotes: DataFrame, price_col: str) -> DataFrame:
    return quotes.filter(not_null("record_time", "city", price_col))


def _calendar_columns(*names: str) -> list[Column]:
    return clock.calendar_parts(col("record_time"), *names)


def _day_type() -> Column:
    return clock.day_type(col("record_time")).alias("day_type")


def pivot_by_weekday(quotes: DataFrame, product_col: str, price_col: str) -> DataFrame:
    """Pivot mean prices into one column per weekday, grouped by city, product, week and hour of day."""
    timestamp = col("record_time")
    df = (
        _filter_priced_quotes(quotes, price_col)
        .filter(not_null(product_col))
        .withColumn("weekday", weekday(timestamp))
    )
    weekday_means = [
        avg(when(col("weekday") == index, col(price_col))).alias(name)
        for index, name in enumerate(clock.WEEKDAYS)
    ]
    grouped = df.groupBy(
        "city",
        product_col,
        clock.week_start(timestamp).alias("week_start"),
        *_calendar_columns("hour"),
    )
    return grouped.agg(*weekday_means, count("*").alias("n_quotes"))


def pivot_by_product(
    quotes: DataFrame, product_col: str, price_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Pivot mean prices into one column per selected product, grouped by city, date and hour.

    ``aliases`` maps each selected product to its output column name.
    """
    filtered_df = _filter_priced_quotes(quotes, price_col).filter(
        col(product_col).isin(*aliases)
    )
    means = [
        avg(when(col(product_col) == name, col(price_col))).alias(alias)
        for name, alias in aliases.items()
    ]
    return filtered_df.groupBy("city", *_calendar_columns("date", "hour")).agg(
        *means, count("*").alias("n_quotes")
    )


def city_hourly_profile(quotes: DataFrame, price_col: str) -> DataFrame:
    """Return each city's mean price and the quote-weighted mean of all cities, by day type and hour of day."""
    slot_keys = ["day_type", "hour"]
    grouped = _filter_priced_quotes(quotes, price_col).groupBy(
        "city", _day_type(), *_calendar_columns("hour")
    )
    city_df = grouped.agg(count("*").alias("n_quotes"), F.sum(price_col).alias("total"))
    overall_df = city_df.groupBy(*slot_keys).agg(
        (F.sum("total") / F.sum("n_quotes")).alias("all_cities_price")
    )
    mean = (col("total") / col("n_quotes")).alias("mean_price")
    # Safe to broadcast: at most 48 rows (2 day types x 24 hours).
    return city_df.join(broadcast(overall_df), slot_keys).select(
        "city", *slot_keys, "n_quotes", mean, "all_cities_price"
    )


def price_band(quotes: DataFrame, price_col: str) -> DataFrame:
    """Compute the mean price plus or minus one sample standard deviation by city, date and hour."""
    mean = avg(price_col)
    stddev = stddev_samp(price_col)
    grouped = _filter_priced_quotes(quotes, price_col).groupBy(
        "city", *_calendar_columns("date", "hour")
    )
    return grouped.agg(
        count("*").alias("n_quotes"),
        mean.alias("mean_price"),
        stddev.alias("std_price"),
        (mean - stddev).alias("band_low"),
        (mean + stddev).alias("band_high"),
    )


def price_per_minute(quotes: DataFrame, price_col: str, seconds_col: str) -> DataFrame:
    """Compute each quote's price per trip minute and average it by city, day type and hour of day."""
    minutes = col(seconds_col) / 60
    valid_df = _filter_priced_quotes(quotes, price_col).filter(col(seconds_col) > 0)
    return valid_df.groupBy("city", _day_type(), *_calendar_columns("hour")).agg(
        count("*").alias("n_quotes"),
        avg(col(price_col) / minutes).alias("price_per_minute"),
        avg(minutes).alias("mean_trip_minutes"),
    )


def trip_averages(
    quotes: DataFrame, price_col: str, seconds_col: str, distance_col: str
) -> DataFrame:
    """Compute each city's mean trip duration, distance and price, ranked by descending duration.

    The price per minute is a ratio of means.
    """
    mean_minutes = avg(seconds_col) / 60
    grouped = quotes.filter(not_null("city")).groupBy("city")
    averages_df = grouped.agg(
        count("*").alias("n_quotes"),
        *[avg(name).alias(name) for name in (seconds_col, distance_col, price_col)],
        mean_minutes.alias("trip_minutes"),
        try_divide(avg(price_col), mean_minutes).alias("avg_price_per_min"),
    )
    return with_position(averages_df, [desc_nulls_last(seconds_col), "city"])


def spikes_by_day_type(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the spike frequency and peak price of each hourly series by day type.

    A spike is a price more than one sample standard deviation above the series mean.
    """
    series_window = Window.partitionBy(*keys)
    threshold = avg("price").over(series_window) + stddev_samp("price").over(
        series_window
    )
    hourly_df = series.withColumns(
        {"threshold": threshold, "day_type": clock.day_type(col("hour_start"))}
    )
    n_spikes = count_if(col("price") - col("threshold") > _SPIKE_TOLERANCE)
    return hourly_df.groupBy(*keys, "day_type").agg(
        F.max("threshold").alias("threshold"),
        count("*").alias("n_hours"),
        n_spikes.alias("n_spikes"),
        (n_spikes / count("*")).alias("spike_share"),
        F.max("price").alias("peak_price"),
        F.min(struct(-col("price"), "hour_start"))["hour_start"].alias("peak_hour"),
    )


def provider_gap(
    quotes_a: DataFrame, quotes_b: DataFrame, tiers: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compare the providers' mean prices by city, tier and hour (reporting time zone), and label the cheaper one.

    ``tiers`` maps each provider code to a product-to-tier mapping. A single aggregation over the union of
    the quotes avoids an outer join.
    """

    def assign_tiers(quotes: DataFrame, provider: Provider) -> DataFrame:
        product = col(provider.product_column)
        product_tiers = tiers[provider.code]
        filtered_df = _filter_priced_quotes(quotes, provider.price_column).filter(
            product.isin(*product_tiers)
        )
        price = col(provider.price_column).alias(f"price_{provider.code}")
        return filtered_df.select(
            "record_time",
            "city",
            map_lookup(product, product_tiers).alias("tier"),
            price,
        )

    combined_df = assign_tiers(quotes_a, A).unionByName(
        assign_tiers(quotes_b, B), allowMissingColumns=True
    )
    means = [avg(name).alias(name) for name in ("price_a", "price_b")]
    gap = col("price_a") - col("price_b")
    cheaper = (
        when(F.abs(gap) <= _SAME_PRICE_TOLERANCE, "same")
        .when(gap < 0, A.code)
        .when(gap > 0, B.code)
    )
    hourly_df = aggregate_by_hour(
        combined_df, ["city", "tier"], means, clock.REPORT_OFFSET_HOURS
    )
    return hourly_df.withColumns({"gap": gap, "cheaper": cheaper})


def quote_sequence(quotes: DataFrame, price_col: str) -> DataFrame:
    """Number priced quotes chronologically within each city and flag the first quote of each date."""
    df = _filter_priced_quotes(quotes, price_col).select(
        "city", *_calendar_columns("date"), "record_time", price_col
    )
    partition_keys = {"seq": ["city"], "seq_of_date": ["city", "date"]}
    return with_row_numbers(df, df.columns, partition_keys, split_copies=True).select(
        "city",
        "seq",
        "record_time",
        price_col,
        "date",
        *_calendar_columns("day", "hour", "minute", "dayofweek", "weekofyear"),
        (col("seq_of_date") == 1).alias("first_of_date"),
    )
