"""Data quality checks: rejected lines, route mismatches, product names, outages and coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    lag,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from pricecast.functions import clock
from pricecast.functions.columns import not_null
from pricecast.operators.joins import lookup_join, shuffle_join
from pricecast.operators.names import normalize_spellings
from pricecast.operators.ordering import with_position
from pricecast.operators.panels import aggregate_by_hour
from pricecast.sources.schemas import ADDRESSES, COORDINATES

# A sketch keeps 2**15 hashes: counts up to that are exact, larger ones have a standard error of 0.6%.
_SKETCH_BITS = 15


def rejection_report(rejects: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each rejected line with its file's same-reason reject count (``n_same``) and line count (``n_lines``)."""
    reason_counts_df = rejects.groupBy("file_name", "reason").agg(
        count("*").alias("n_same")
    )
    line_counts_df = lines.groupBy("file_name").agg(count("*").alias("n_lines"))
    counts_df = shuffle_join(reason_counts_df, line_counts_df, ["file_name"])
    report_df = lookup_join(
        rejects, counts_df, ["file_name", "reason"], spread_by="line_id"
    )
    return report_df.select(
        "line_id", "file_name", "reason", "city", "n_same", "n_lines"
    )


def find_misrouted_polls(polls: DataFrame, routes: DataFrame) -> DataFrame:
    """Find polls from any ``provider`` that do not match their city's route, and the city their route belongs to."""
    coordinates = struct(*COORDINATES.names)
    addresses = struct(*ADDRESSES.names)
    poll_counts_df = polls.groupBy("provider", "city").agg(
        count("*").alias("n_city_polls")
    )
    expected_df = routes.select(
        "city", coordinates.alias("coordinates"), addresses.alias("addresses")
    )
    mismatch_reason = (
        when(col("coordinates").isNull(), "unknown_city")
        .when(col("coordinates") != coordinates, "coordinates")
        .when(col("addresses") != addresses, "address")
    )
    city_lookup_df = shuffle_join(poll_counts_df, expected_df, ["city"], "left")
    joined_df = lookup_join(
        polls, city_lookup_df, ["provider", "city"], spread_by="poll_id"
    )
    misrouted_df = joined_df.withColumn("problem", mismatch_reason).filter(
        not_null("problem")
    )

    route_cities_df = routes.groupBy(*COORDINATES.names).agg(
        F.min("city").alias("route_city")
    )
    report_df = lookup_join(
        misrouted_df,
        route_cities_df,
        COORDINATES.names,
        spread_by="poll_id",
        how="left",
    )
    return report_df.select(
        "provider", "poll_id", "city", "problem", "route_city", "n_city_polls"
    )


def name_counts(polls: DataFrame, spellings: DataFrame) -> DataFrame:
    """Count provider A's quotes and distinct cities per product name at the ``raw`` and ``canonical`` stages."""
    names_df = polls.select("city", explode("prices.display_name").alias("raw")).filter(
        not_null("raw")
    )
    city_counts_df = (
        names_df.groupBy("city", "raw")
        .agg(count("*").alias("n"))
        .withColumn("canonical", col("raw"))
    )
    unpivoted_df = normalize_spellings(city_counts_df, spellings, "canonical").unpivot(
        ["city", "n"], ["raw", "canonical"], "stage", "display_name"
    )
    counts_df = unpivoted_df.groupBy("stage", "display_name").agg(
        F.sum("n").alias("n_quotes"), count_distinct("city").alias("n_cities")
    )
    return with_position(counts_df, [desc("n_quotes"), "display_name"], keys=["stage"])


def products_by_city(polls: DataFrame, spellings: DataFrame) -> DataFrame:
    """List provider A's distinct raw and canonical product names for each city."""
    products_df = polls.select(
        "city", explode_outer("products.display_name").alias("raw")
    ).distinct()
    normalized_df = normalize_spellings(
        products_df.withColumn("canonical", col("raw")), spellings, "canonical"
    )
    name_arrays = [
        sort_array(collect_set(stage)).alias(f"{stage}_names")
        for stage in ("raw", "canonical")
    ]
    return (
        normalized_df.groupBy("city")
        .agg(*name_arrays)
        .withColumn("n_products", array_size("canonical_names"))
    )


def find_outages(quotes: DataFrame) -> DataFrame:
    """Find gaps of one or more whole hours between hours that have quotes, per ``provider`` and city."""
    keys = ["provider", "city"]
    hourly_df = aggregate_by_hour(
        quotes,
        keys,
        [F.min("record_time").alias("first"), F.max("record_time").alias("last")],
    )
    time_window = Window.partitionBy(*keys).orderBy("hour_start")
    hour = clock.hour_number(col("hour_start"))
    gap_start = lag(hour).over(time_window) + 1
    gaps_df = hourly_df.select(
        *keys,
        clock.hour_at(gap_start).alias("gap_start"),
        (hour - gap_start).alias("n_hours"),
        lag("last").over(time_window).alias("last_before"),
        col("first").alias("first_after"),
    )
    return gaps_df.filter(col("n_hours") > 0)


def weekly_coverage(quotes: DataFrame) -> DataFrame:
    """Count provider A's rows and estimate its distinct polls, minutes and price strings by city and week.

    A theta sketch keeps the smallest hashes, so its estimate is unaffected by duplicates or row order.
    """

    def estimate_distinct(value: Column) -> Column:
        hashed = when(value.isNotNull(), xxhash64(value))
        return theta_sketch_estimate(theta_sketch_agg(hashed, _SKETCH_BITS))

    timestamp = col("record_time")
    grouped = quotes.filter(not_null("record_time", "city")).groupBy(
        "city", clock.week_start(timestamp).alias("week_start")
    )
    return grouped.agg(
        count("*").alias("n_rows"),
        estimate_distinct(timestamp).alias("approx_polls"),
        estimate_distinct(clock.minute_number(timestamp)).alias("approx_minutes"),
        estimate_distinct(col("price_estimate")).alias("approx_prices"),
    )
