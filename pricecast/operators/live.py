"""Actual prices computed directly from poll documents. These operators support batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    lit,
    lower,
    posexplode,
    try_divide,
)

from pricecast.functions import clock
from pricecast.functions.columns import not_null
from pricecast.functions.prices import mid_price, mid_price_of_cents
from pricecast.operators.names import normalize_spellings
from pricecast.providers import A, Provider

HOUR_KEY = ("city", "product", "hour_start")

# Provider code -> (price array column, its name/low/high fields, mid-price function).
_PRICE_LISTS = {
    "a": ("prices", ("display_name", "low_estimate", "high_estimate"), mid_price),
    "b": (
        "cost",
        ("ride_type", "estimated_cost_cents_min", "estimated_cost_cents_max"),
        mid_price_of_cents,
    ),
}


def explode_prices(
    polls: DataFrame,
    provider: Provider,
    spellings: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each poll's price array into one row per named element, with a lowercase ``product`` and a ``price``.

    ``position`` is the element's array index. Provider A's names are first normalized with ``spellings``, if
    given. Zipping only the three required fields before exploding lets the scan prune the other nested fields.
    """
    array_col, fields, price_fn = _PRICE_LISTS[provider.code]
    zipped = arrays_zip(
        *[
            col(array_col)[field].alias(name)
            for field, name in zip(fields, ("name", "low", "high"))
        ]
    )
    exploded = polls.select(
        "poll_id",
        "city",
        "record_time",
        *keep,
        posexplode(zipped).alias("position", "item"),
    )
    prices = exploded.withColumns(
        {
            "product": col("item.name"),
            "price": price_fn(col("item.low"), col("item.high")),
        }
    )
    product_prices = prices.drop("item").filter(not_null("product"))
    if provider is A:
        product_prices = normalize_spellings(product_prices, spellings, "product")
    return product_prices.withColumn("product", lower("product"))


def hourly_totals(prices: DataFrame) -> DataFrame:
    """Sum and count the prices per city, product and reporting hour. Unlike means, these totals are additive."""
    grouped = prices.withColumn(
        "hour_start", clock.report_hour(col("record_time"))
    ).groupBy(*HOUR_KEY)
    return grouped.agg(
        F.sum("price").alias("price_sum"), count("price").alias("n_prices")
    )


def merge_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the :func:`hourly_totals` of two sets of polls."""
    total_cols = ["price_sum", "n_prices"]
    combined = earlier.select(*HOUR_KEY, *total_cols).unionByName(
        later.select(*HOUR_KEY, *total_cols)
    )
    return combined.groupBy(*HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in total_cols]
    )


def mean_of_totals() -> Column:
    """Return the mean price for a row of :func:`hourly_totals`, or null for an hour without prices."""
    return try_divide("price_sum", "n_prices")


def compute_hourly_actuals(
    polls: DataFrame,
    provider: Provider,
    spellings: DataFrame | None,
    period: clock.Period,
) -> DataFrame:
    """Compute a provider's actual hourly mean prices for a period."""
    prices = explode_prices(
        polls.filter(period.contains(col("record_time"))), provider, spellings
    )
    return hourly_totals(prices).select(
        lit(provider.code).alias("provider"),
        *HOUR_KEY,
        *clock.calendar_parts(col("hour_start"), "date", "hour"),
        mean_of_totals().alias("avg_price"),
        "n_prices",
        lit("true values").alias("name"),
    )
