"""Flatten weather documents and join weather readings to prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    explode,
    get,
    hour,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from pricecast.functions import clock
from pricecast.functions.columns import not_null
from pricecast.operators.extracts import union_all
from pricecast.operators.joins import Lookup, lookup_join, shuffle_join
from pricecast.operators.summaries import correlations_by
from pricecast.session import get_shuffle_partitions
from pricecast.sources.schemas import WEATHER_DAY, WEATHER_HOUR, WEATHER_READINGS
from pricecast.sources.scratch import materialize


def hourly_weather(documents: DataFrame) -> DataFrame:
    """Return one row per hourly reading, with ``hourly_time`` in the city's local time.

    Each document starts at local midnight, so the UTC hour of a city's earliest reading gives its UTC offset.
    This fixed offset is applied to all of the city's readings, even across daylight saving time transitions.
    """
    earliest_time = clock.from_epoch(F.min(array_min("hourly.data.time")))
    offsets = documents.groupBy("city").agg(hour(earliest_time).alias("hours_behind"))
    readings = lookup_join(documents, offsets, ["city"], spread_by="weather_id").select(
        "city", "weather_id", "hours_behind", inline("hourly.data")
    )
    return readings.filter(not_null("time")).select(
        "city",
        "weather_id",
        clock.from_epoch(col("time") - col("hours_behind") * 3600).alias("hourly_time"),
        *_prefix_fields(WEATHER_HOUR, "hourly_"),
    )


def daily_weather(documents: DataFrame) -> DataFrame:
    """Return one row per daily summary, with its document's location. ``daily_time`` stays in UTC."""
    location_cols = ["city", "latitude", "longitude", "timezone", "utc_offset"]
    daily_df = documents.select(*location_cols, inline("daily.data")).filter(
        not_null("time")
    )
    return daily_df.select(
        *location_cols,
        clock.from_epoch(col("time")).alias("daily_time"),
        *_prefix_fields(WEATHER_DAY, "daily_"),
    )


def _prefix_fields(schema: StructType, prefix: str) -> list[Column]:
    return [col(name).alias(prefix + name) for name in schema.names if name != "time"]


def build_weather_table(documents: DataFrame) -> DataFrame:
    """Join hourly readings to daily summaries on city and date, keeping unmatched rows from both sides.

    A full outer join cannot split a skewed key (a date fetched many times), so this uses a left join and
    appends the unmatched summaries separately.
    """
    join_keys = ["city", "date"]
    hourly_df = hourly_weather(documents).withColumn(
        "date", col("hourly_time").cast("date")
    )
    daily_lookup = Lookup.of(
        daily_weather(documents).withColumn("date", col("daily_time").cast("date"))
    )
    # Repeated fetches of a date cause join fan-out, so repartition even when the summaries are broadcast.
    repartitioned_df = hourly_df.repartition(
        get_shuffle_partitions(documents.sparkSession), "weather_id"
    )
    joined_df = daily_lookup.join_to(
        repartitioned_df, join_keys, spread_by="weather_id", how="left"
    ).drop("weather_id")
    return union_all(
        joined_df,
        shuffle_join(
            daily_lookup.rows, hourly_df.select(join_keys).distinct(), join_keys, "anti"
        ),
    )


def build_request_plan(
    routes: DataFrame, documents: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return every city and date the collector must cover, with the number of documents fetched for each."""
    if end_date < start_date:
        raise ValueError(
            f"the last date ({end_date}) is before the first ({start_date})"
        )
    expected_df = routes.select(
        "city",
        explode(sequence(lit(start_date), lit(end_date))).alias("date"),
        col("start_latitude").alias("latitude"),
        col("start_longitude").alias("longitude"),
    )
    fetched_date = (
        clock.from_epoch(get("daily.data.time", 0)).cast("date").alias("date")
    )
    document_counts = documents.groupBy("city", fetched_date).agg(
        count("*").alias("n_docs")
    )
    return shuffle_join(
        expected_df, document_counts, ["city", "date"], "left"
    ).withColumns(
        {"n_docs": coalesce("n_docs", lit(0)), "missing": col("n_docs").isNull()}
    )


def with_weather(panel: DataFrame, documents: DataFrame) -> DataFrame:
    """Join an hourly panel to weather readings on city and hour, renaming ``hour_start`` to ``hourly_time``.

    Timestamps are matched without further time zone conversion. Hours without weather are dropped, and hours
    fetched more than once produce one row per fetch.
    """
    prices = panel.withColumnRenamed("hour_start", "hourly_time")
    return shuffle_join(prices, hourly_weather(documents), ["city", "hourly_time"])


def weather_correlations(
    joined_df: DataFrame, keys: Sequence[str], price_col: str
) -> DataFrame:
    """Correlate each weather reading with price in the output of :func:`with_weather`, grouped by ``keys``."""
    readings = joined_df.withColumnsRenamed(
        {f"hourly_{name}": name for name in WEATHER_READINGS.names}
    )
    return correlations_by(
        readings, keys, WEATHER_READINGS.names, price_col
    ).withColumnRenamed("variable", "reading")


def filter_snowiest_day(
    joined_df: DataFrame, price_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Filter the output of :func:`with_weather` to the date of each city's highest hourly snowfall.

    Rows with a null price are dropped first, and ties resolve to the earliest date. ``percent_price`` is the
    price as a fraction of that date's maximum.
    """
    hourly_df = materialize(
        joined_df.filter(not_null(price_col)).select(
            "city",
            "hourly_time",
            col("hourly_time").cast("date").alias("date"),
            price_col,
            *measure_cols,
            col("hourly_precip_probability").alias("precip_probability"),
            coalesce("hourly_precip_accumulation", lit(0.0)).alias(
                "precip_accumulation"
            ),
        )
    )
    daily_df = hourly_df.groupBy("city", "date").agg(
        F.max("precip_accumulation").alias("snow"), F.max(price_col).alias("peak")
    )
    snowiest_days = daily_df.groupBy("city").agg(
        F.min(struct(-col("snow"), "date", "peak")).alias("storm")
    )
    return shuffle_join(
        hourly_df,
        snowiest_days.select("city", "storm.date", "storm.peak"),
        ["city", "date"],
    ).select(
        "city",
        "hourly_time",
        price_col,
        try_divide(price_col, "peak").alias("percent_price"),
        *measure_cols,
        "precip_probability",
        "precip_accumulation",
    )
