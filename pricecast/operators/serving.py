"""Serving layer for published forecasts: lookups, chart data, comparison with actuals and recommendations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    hour,
    isnull,
    lit,
    lower,
    rint,
    row_number,
    sort_array,
    struct,
    when,
)

from pricecast.functions import clock
from pricecast.functions.columns import mean_squared_error, not_null, map_lookup
from pricecast.operators.joins import lookup_join, shuffle_join
from pricecast.operators.live import HOUR_KEY
from pricecast.operators.names import with_city_names
from pricecast.sources.scratch import materialize


def build_lookup_table(forecasts: DataFrame) -> DataFrame:
    """Round one model's forecasts to cents and flag each request's lowest- and highest-priced hours.

    A request is keyed by provider, city, product and weekday name. Half cents round to even.
    """
    timestamp = col("record_time")
    price = col("price")
    window = Window.partitionBy("provider", "city", "product", "weekday")
    rounded_df = forecasts.select(
        "provider",
        "city",
        "product",
        timestamp,
        clock.weekday_name(timestamp).alias("weekday"),
        *clock.calendar_parts(timestamp, "date", "hour"),
        _round_to_cents().alias("price"),
    )
    lookup_df = rounded_df.withColumns(
        {"min_price": F.min(price).over(window), "max_price": F.max(price).over(window)}
    )
    return lookup_df.withColumns(
        {"is_min": price == col("min_price"), "is_max": price == col("max_price")}
    )


def summarize_requests(forecasts: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum price by provider, model, city, product and weekday.

    Also lists the hours at which the minimum and maximum occur.
    """
    timestamp = col("record_time")
    hours = col("hours")
    stats_df = forecasts.groupBy(
        "provider",
        "model",
        "city",
        "product",
        clock.weekday_name(timestamp).alias("weekday"),
    ).agg(
        count("*").alias("n_hours"),
        avg("y_forecast").alias("mean_price"),
        F.min(_round_to_cents()).alias("min_price"),
        F.max(_round_to_cents()).alias("max_price"),
        collect_set(
            struct(hour(timestamp).alias("hour"), _round_to_cents().alias("price"))
        ).alias("hours"),
    )

    def find_hours(price_col: str) -> Column:
        return sort_array(
            F.filter(hours, lambda entry: entry.price == col(price_col)).hour
        )

    summary_df = stats_df.withColumns(
        {
            "cheapest_hours": find_hours("min_price"),
            "dearest_hours": find_hours("max_price"),
        }
    )
    columns = summary_df.drop(hours).columns
    return with_city_names(summary_df, routes, "product").select(
        *columns[:5], "city_name", *columns[5:]
    )


def _round_to_cents() -> Column:
    return rint(col("y_forecast") * 100) / 100


def look_up_forecast(
    forecasts: DataFrame,
    city: str,
    product: str,
    weekday: str,
    model: str = "forest",
    routes: DataFrame | None = None,
) -> DataFrame:
    """Return the forecast for one request as ``Date``, ``Hour`` and ``Price``, in chronological order.

    ``Cheapest`` and ``Dearest`` hold the request's minimum and maximum price. If ``routes`` is given, the
    city name is added as ``City``.
    """
    if weekday.lower() not in clock.WEEKDAYS:
        raise ValueError(f"{weekday!r} is not one of {', '.join(clock.WEEKDAYS)}")
    series_df = forecasts.filter(
        (col("model") == model) & (col("city") == city) & (col("product") == product)
    )
    weekday_df = (
        build_lookup_table(series_df)
        .filter(col("weekday") == weekday.lower())
        .orderBy("record_time")
    )
    labels = {
        "date": "Date",
        "hour": "Hour",
        "price": "Price",
        "min_price": "Cheapest",
        "max_price": "Dearest",
    }
    result_df = weekday_df.select(*labels).withColumnsRenamed(labels)
    if routes is None:
        return result_df
    (city_name,) = routes.filter(col("city") == city).agg(F.max("city_name")).first()
    return result_df.withColumn("City", lit(city_name).cast("string"))


def align_forecast_keys(forecasts: DataFrame) -> DataFrame:
    """Match the join key of the actuals: lowercase ``product`` and rename ``record_time`` to ``hour_start``."""
    return forecasts.withColumn("product", lower("product")).withColumnRenamed(
        "record_time", "hour_start"
    )


def union_with_actuals(
    forecasts: DataFrame, hourly_actuals: DataFrame, routes: DataFrame
) -> DataFrame:
    """Union all models' forecasts with the actuals in long format, with ``name`` identifying each chart series."""
    keys = ["provider", *HOUR_KEY]
    timestamp = col("hour_start")
    predictions_df = align_forecast_keys(forecasts).select(
        *keys, col("model").alias("name"), col("y_forecast").alias("price")
    )
    combined_df = predictions_df.unionByName(
        hourly_actuals.select(*keys, "name", col("avg_price").alias("price"))
    )
    return with_city_names(combined_df, routes, "hour_start").select(
        "provider",
        "city",
        "city_name",
        "product",
        "name",
        timestamp,
        timestamp.cast("date").cast("string").alias("date_text"),
        hour(timestamp).alias("hour"),
        "price",
    )


def join_actuals(
    forecasts: DataFrame, hourly_actuals: DataFrame, how: str = "full"
) -> DataFrame:
    """Join each forecast to the actual price for its hour, keeping unmatched rows from both sides by default."""
    join_keys = ["provider", *HOUR_KEY]
    actuals_df = hourly_actuals.filter(not_null("avg_price")).select(
        *join_keys, col("avg_price").alias("actual")
    )
    status = when(isnull("model"), "actual_only").when(
        isnull("actual"), "forecast_only"
    )
    joined_df = shuffle_join(align_forecast_keys(forecasts), actuals_df, join_keys, how)
    return joined_df.select(
        *join_keys,
        "model",
        status.otherwise("both").alias("status"),
        "y_forecast",
        "actual",
        (col("actual") - col("y_forecast")).alias("residual"),
    )


def leaderboard(forecasts: DataFrame, hourly_actuals: DataFrame) -> DataFrame:
    """Rank models by MSE within each provider and city, and include their overall MSE across cities."""
    grouped = join_actuals(forecasts, hourly_actuals, "inner").groupBy(
        "provider", "city", "model"
    )
    city_metrics_df = grouped.agg(
        count("*").alias("n_scored"),
        mean_squared_error(col("residual")).alias("mse"),
        avg("residual").alias("bias"),
    )
    city_metrics_df = materialize(city_metrics_df)
    overall_df = city_metrics_df.groupBy("provider", "model").agg(
        (F.sum(col("mse") * col("n_scored")) / F.sum("n_scored")).alias("overall_mse")
    )
    position = row_number().over(
        Window.partitionBy("provider", "city").orderBy("mse", "model")
    )
    joined_df = lookup_join(
        city_metrics_df, overall_df, ["provider", "model"], spread_by="city"
    )
    return joined_df.select(
        *city_metrics_df.columns, "overall_mse", position.alias("position")
    )


def cheapest_rides(
    forecasts: DataFrame, tiers: Mapping[str, Mapping[str, str]], n: int = 3
) -> DataFrame:
    """Return the ``n`` cheapest hour and provider options per city, tier and date from one model's forecasts.

    ``tiers`` maps each provider code to a product-to-tier mapping. ``saving`` is the difference from the
    most expensive option.
    """
    timestamp = col("record_time")
    price = col("y_forecast")
    tier = coalesce(
        *[
            when(col("provider") == code, map_lookup(col("product"), tier_map))
            for code, tier_map in tiers.items()
        ]
    )
    filtered_df = forecasts.filter(
        col("product").isin([name for tier_map in tiers.values() for name in tier_map])
    )
    options_df = filtered_df.select(
        "*", tier.alias("tier"), *clock.calendar_parts(timestamp, "date", "hour")
    )
    day_window = Window.partitionBy("city", "tier", "date")
    ranked_df = options_df.filter(not_null("tier")).select(
        "city",
        "tier",
        "date",
        row_number()
        .over(day_window.orderBy(price, timestamp, "provider"))
        .alias("choice"),
        "provider",
        "product",
        "hour",
        price.alias("price"),
        (F.max(price).over(day_window) - price).alias("saving"),
        count("*").over(day_window).alias("n_options"),
    )
    return ranked_df.filter(col("choice") <= n)
