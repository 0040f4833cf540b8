"""Time series resampling, smoothing, decomposition and lags, implemented with window functions.

Quotes are aggregated into time slots before any window is applied, so the size of a series is bounded by its
time span regardless of polling frequency. All windows in an operator share one shuffle on the series keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from pricecast.functions import clock
from pricecast.functions.columns import not_null, stable_mean

_GRAINS = {
    "hour": (clock.hour_number, clock.hour_at),
    "minute": (clock.minute_number, clock.minute_at),
}
# Fill gaps in chunks so that an outlier date decades away does not create a huge array.
_SLOTS_PER_CHUNK = 4096
# Weights double every half-life, so they are reset after this many half-lives to avoid overflow.
_HALF_LIVES_PER_SEGMENT = 256


def resample(
    quotes: DataFrame, keys: Sequence[str], price: str, grain: str = "hour"
) -> DataFrame:
    """Resample each series to a regular ``hour`` or ``minute`` grid from its first quote to its last.

    Returns ``<grain>_start``, the mean ``price`` (null for empty slots) and ``n_prices``. Each observed slot
    generates the empty slots that follow it, so the grid itself is never shuffled or joined.
    """
    to_slot, to_timestamp = _GRAINS[grain]
    observed_df = (
        quotes.filter(not_null("record_time", *keys))
        .withColumn("observed", clock.truncate_time(grain, col("record_time")))
        .groupBy(*keys, "observed")
        .agg(stable_mean(price).alias("price"), count(price).alias("n_prices"))
        .withColumn("observed", to_slot(col("observed")))
    )
    gap_end = lead("observed").over(Window.partitionBy(*keys).orderBy("observed")) - 1
    chunk_end = least(col("piece") + (_SLOTS_PER_CHUNK - 1), "until")
    grid_df = (
        observed_df.withColumn("until", coalesce(gap_end, "observed"))
        .withColumn(
            "piece", explode(sequence("observed", "until", lit(_SLOTS_PER_CHUNK)))
        )
        .withColumn("slot", explode(sequence("piece", chunk_end)))
    )
    is_observed = col("slot") == col("observed")
    return grid_df.select(
        *keys,
        to_timestamp(col("slot")).alias(f"{grain}_start"),
        when(is_observed, col("price")).alias("price"),
        when(is_observed, col("n_prices")).otherwise(0).alias("n_prices"),
    )


def smooth(
    series: DataFrame, keys: Sequence[str], half_life_hours: float = 12
) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average (EWMA) of prices up to each ``hour_start``.

    Weights depend on elapsed time, so earlier prices also decay during empty hours. The mean is a ratio of
    two running sums with growing weights, and time is split into segments to prevent overflow. Only the
    previous segment is carried over: older prices have a relative weight below 2**-256, which is negligible
    in double precision.
    """
    half_lives = clock.hour_number(col("hour_start")) / half_life_hours
    segment = floor(half_lives / _HALF_LIVES_PER_SEGMENT)
    weight = when(
        not_null("price"), F.pow(2.0, half_lives - segment * _HALF_LIVES_PER_SEGMENT)
    )
    weighted_df = series.withColumns({"_era": segment, "_weight": weight})

    cumulative_window = Window.orderBy("_era", "hour_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_segment_window = Window.partitionBy(*keys).orderBy("_era").rangeBetween(-1, -1)

    def compute_running_sum(value: Column) -> Column:
        carryover = (
            coalesce(F.sum(value).over(prev_segment_window), lit(0.0))
            * 2.0**-_HALF_LIVES_PER_SEGMENT
        )
        return (
            F.sum(value).over(cumulative_window.partitionBy(*keys, "_era")) + carryover
        )

    mean = when(
        not_null("price"),
        compute_running_sum(col("price") * col("_weight"))
        / compute_running_sum(col("_weight")),
    )
    history_window = cumulative_window.partitionBy(*keys)
    last_mean = last("_mean", ignorenulls=True).over(history_window)
    # Clamp the mean so that rounding error cannot push it outside the range of prices seen so far.
    clamped = least(
        greatest(last_mean, F.min("price").over(history_window)),
        F.max("price").over(history_window),
    )
    return weighted_df.withColumn("_mean", mean).select(
        *series.columns, clamped.alias("smoothed")
    )


def with_positions(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the 0-based row index ``position`` (ignoring time gaps) and the length ``n`` of each hourly series."""
    time_window = Window.partitionBy(*keys).orderBy("hour_start")
    series_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return series.withColumns(
        {
            "position": row_number().over(time_window) - 1,
            "n": count("*").over(series_window),
        }
    )


def decompose(series: DataFrame, keys: Sequence[str], period: int = 24) -> DataFrame:
    """Decompose hourly series into additive ``trend``, ``seasonal`` and ``residual`` components.

    The trend is a centred moving average over one period, null near the ends. The seasonal component is the
    mean detrended price of each phase, centred on zero. Series shorter than two periods are dropped.
    """
    half_period = period // 2
    window = Window.partitionBy(*keys).orderBy("hour_start")
    # An even period has no midpoint, so the window spans one extra value and gives both endpoints half weight.
    edge_weight = 0.5 if period % 2 == 0 else 0.0
    edge_sum = lag("price", half_period).over(window) + lead("price", half_period).over(
        window
    )
    trend = (
        F.sum("price").over(window.rowsBetween(-half_period, half_period))
        - edge_sum * edge_weight
    ) / period

    phase_mean = avg(col("price") - col("trend")).over(
        Window.partitionBy(*keys, "phase")
    )
    first_period_means = when(col("position") < period, col("phase_mean"))
    seasonal = col("phase_mean") - avg(first_period_means).over(
        Window.partitionBy(*keys)
    )
    return (
        with_positions(series, keys)
        .filter(col("n") >= 2 * period)
        .withColumns({"trend": trend, "phase": col("position") % period})
        .withColumn("phase_mean", phase_mean)
        .select(
            *keys,
            "hour_start",
            "position",
            "price",
            "trend",
            seasonal.alias("seasonal"),
        )
        .withColumn("residual", col("price") - col("trend") - col("seasonal"))
    )


def with_lagged_prices(
    series: DataFrame, keys: Sequence[str], lag_hours: Sequence[int]
) -> DataFrame:
    """Add ``lag_<k>``, the series' price exactly ``k`` hours earlier, or null if that hour has no row."""
    hour_window = Window.partitionBy(*keys).orderBy("_hour")
    lag_cols = {
        f"lag_{k}": F.max("price").over(hour_window.rangeBetween(-k, -k))
        for k in lag_hours
    }
    return (
        series.withColumn("_hour", clock.hour_number(col("hour_start")))
        .withColumns(lag_cols)
        .drop("_hour")
    )
