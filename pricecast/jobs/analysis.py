"""Exploratory price analysis for user-selected cities, products and dates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from pricecast.functions import clock
from pricecast.functions.columns import all_of, any_of, not_null
from pricecast.operators import autocorrelation, series
from pricecast.operators.panels import hourly_prices
from pricecast.providers import A, Provider
from pricecast.sources.outputs import OutputTable


@dataclass(frozen=True)
class AnalysisRequest:
    """A named quote filter. Date bounds are inclusive UTC days, and omitted criteria are not applied."""

    name: str
    cities: Sequence[str] = ()
    products: Sequence[str] = ()
    first: date | None = None
    last: date | None = None

    def matches(self, provider: Provider) -> Column:
        filters = {"city": self.cities, provider.product_column: self.products}
        conditions = [
            col(column).isin(*values) for column, values in filters.items() if values
        ]
        return all_of(
            [clock.within_dates(col("record_time"), self.first, self.last), *conditions]
        )


def write_profiles(
    quotes: DataFrame,
    provider: Provider,
    requests: Sequence[AnalysisRequest],
    output_dir: str,
) -> DataFrame:
    """Write each request's hourly ``curves`` per date and ``profiles`` across dates, and return the profiles.

    All requests share one scan. The profiles are aggregated from the stored curves.
    """
    price = col(provider.price_column)
    conditions = [request.matches(provider) for request in requests]
    seconds = col("trip_duration" if provider is A else "estimated_duration_seconds")
    price_per_minute = when(seconds > 0, price / (seconds / 60))
    mean = avg(price)
    stddev = stddev_samp(price)
    filtered_df = quotes.filter(
        not_null("city", provider.product_column, provider.price_column)
        & any_of(conditions)
    )
    names = array_compact(
        array([when(cond, request.name) for cond, request in zip(conditions, requests)])
    )
    keys = ["request", "city", provider.product_column, "hour"]
    exploded_df = filtered_df.select(
        "*",
        explode(names).alias("request"),
        *clock.calendar_parts(col("record_time"), "date", "hour"),
    )
    curves = exploded_df.groupBy(*keys, "date").agg(
        count("*").alias("n_quotes"),
        mean.alias("mean_price"),
        stddev.alias("std_price"),
        (mean - stddev).alias("band_low"),
        (mean + stddev).alias("band_high"),
        count(price_per_minute).alias("n_timed"),
        avg(price_per_minute).alias("price_per_minute"),
    )
    curves = _replace(curves, requests, f"{output_dir}/curves")

    n = col("n_quotes")
    price_sum = F.sum(col("n_quotes") * col("mean_price"))
    window = Window.partitionBy(keys)
    mean_diff = col("mean_price") - price_sum.over(window) / F.sum(n).over(window)
    sum_of_squares = n * mean_diff**2 + (n - 1) * coalesce("std_price", lit(0.0)) ** 2
    profiles = (
        curves.withColumn("squares", sum_of_squares)
        .groupBy(keys)
        .agg(
            F.sum(n).alias("n_quotes"),
            count("*").alias("n_days"),
            (price_sum / F.sum(n)).alias("mean_price"),
            sqrt(try_divide(F.sum("squares"), F.sum(n) - 1)).alias("std_price"),
            try_divide(
                F.sum(col("n_timed") * col("price_per_minute")), F.sum("n_timed")
            ).alias("price_per_minute"),
        )
    )
    return _replace(profiles, requests, f"{output_dir}/profiles")


def write_series(
    quotes: DataFrame,
    provider: Provider,
    request: AnalysisRequest,
    analysis_type: str,
    output_dir: str,
) -> DataFrame:
    """Run one of the :data:`SERIES_ANALYSES` for each selected city and product, then write and return the result."""
    filtered_df = quotes.filter(request.matches(provider))
    keys = ["city", provider.product_column]
    result = SERIES_ANALYSES[analysis_type](filtered_df, keys, provider.price_column)
    return _replace(
        result.select(lit(request.name).alias("request"), "*"),
        [request],
        f"{output_dir}/{analysis_type}",
    )


def get_earliest_quotes(
    quotes: DataFrame,
    provider: Provider,
    request: AnalysisRequest,
    column_slice: slice,
    n: int = 5,
) -> DataFrame:
    """Return the ``n`` earliest quotes matching the request, limited to the columns in ``column_slice``."""
    selected_cols = quotes.columns[column_slice]
    return (
        quotes.filter(request.matches(provider))
        .orderBy("record_time", *selected_cols)
        .select(selected_cols)
        .limit(n)
    )


def _compute_smoothed_series(
    quotes: DataFrame, keys: Sequence[str], price: str
) -> DataFrame:
    return series.smooth(
        series.resample(quotes, keys, price).drop("n_prices"), keys, half_life_hours=12
    )


def _compute_decomposition(
    quotes: DataFrame, keys: Sequence[str], price: str
) -> DataFrame:
    return series.decompose(hourly_prices(quotes, keys, price), keys, period=24)


def _compute_autocorrelation(
    quotes: DataFrame, keys: Sequence[str], price: str
) -> DataFrame:
    correlations = autocorrelation.hourly_acf(
        hourly_prices(quotes, keys, price), keys, 2 * clock.HOURS_PER_WEEK
    )
    return autocorrelation.by_lag(
        autocorrelation.with_pacf(correlations), keys, "acf", "band", "pacf"
    )


def _replace(
    df: DataFrame, requests: Sequence[AnalysisRequest], path: str
) -> DataFrame:
    names = [request.name for request in requests]
    return (
        OutputTable(df.sparkSession, path, df.schema, ("request",))
        .write(df, replaces=names)
        .read(names)
    )


SERIES_ANALYSES: dict[str, Callable[[DataFrame, Sequence[str], str], DataFrame]] = {
    "resampled": series.resample,
    "smoothed": _compute_smoothed_series,
    "decomposed": _compute_decomposition,
    "autocorrelation": _compute_autocorrelation,
}
