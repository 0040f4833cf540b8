"""Feature preparation: complete hourly rows, one-hot encoding and next week's prediction input."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    hour,
    inline,
    lit,
    struct,
    var_pop,
    weekofyear,
    when,
)

from pricecast.functions import clock
from pricecast.functions.columns import all_of, not_null
from pricecast.operators.panels import hourly_panel
from pricecast.providers import Provider
from pricecast.sources.scratch import materialize

SERIES_KEY = ("city", "product")
ROW_KEY = (*SERIES_KEY, "hour_start")
CATEGORICAL_VARIABLES = ("city", "product", "hour", "dayofweek")


def build_feature_rows(quotes: DataFrame, provider: Provider) -> DataFrame:
    """Build one row per city, product and reporting hour, dropping rows with a null mean ``price`` or feature."""
    df = hourly_panel(
        quotes, provider, [provider.price_column, *provider.features]
    ).select(
        "city",
        col(provider.product_column).alias("product"),
        "hour_start",
        clock.week_start(col("hour_start")).alias("week_start"),
        col(provider.price_column).alias("price"),
        *provider.features,
        "weekofyear",
    )
    return df.filter(not_null("price", *provider.features))


def build_latest_week_rows(quotes: DataFrame, provider: Provider) -> DataFrame:
    """Return :func:`build_feature_rows` for the latest non-empty week, reading only timestamps from earlier weeks."""
    record_time = col("record_time")
    report_week = clock.week_start(
        F.max(record_time) - expr(f"INTERVAL {clock.REPORT_OFFSET_HOURS} HOURS")
    )
    while monday := quotes.agg(report_week).first()[0]:
        df = build_feature_rows(
            quotes.filter(~clock.before_report_date(record_time, monday)), provider
        )
        if not df.isEmpty():
            return df
        quotes = quotes.filter(clock.before_report_date(record_time, monday))
    return build_feature_rows(quotes, provider)


def shift_one_week(df: DataFrame) -> DataFrame:
    """Shift the time columns of feature rows forward one week and rename ``price`` to ``last_week_price``."""
    shifted_hour = col("hour_start") + expr("INTERVAL 7 DAYS")
    return df.withColumnRenamed("price", "last_week_price").withColumns(
        {
            "source_hour": col("hour_start"),
            "hour_start": shifted_hour,
            "week_start": clock.week_start(shifted_hour),
            "weekofyear": weekofyear(shifted_hour),
        }
    )


def average_feature_rows(df: DataFrame, numeric_cols: Iterable[str]) -> DataFrame:
    """Average the feature rows per city, product and hour of day, and compute each weekday's share of the rows."""
    weekday = F.weekday("hour_start")
    shares = [avg((weekday == day).cast("int")) for day in range(len(clock.WEEKDAYS))]
    return df.groupBy(*SERIES_KEY, hour("hour_start").alias("hour")).agg(
        count("*").alias("n_hours"),
        *[avg(name).alias(name) for name in numeric_cols],
        array(*shares).alias("dayofweek_shares"),
    )


def category_level(variable: str) -> Column:
    """Return the row's level of a categorical variable as a string."""
    if variable in SERIES_KEY:
        return col(variable)
    return clock.calendar_parts(col("hour_start"), variable)[0].cast("string")


def indicator_name(variable: str) -> Column:
    """Return the indicator name for the row's level, such as ``hour_7``."""
    return concat(lit(f"{variable}_"), category_level(variable))


@dataclass(frozen=True)
class FeatureEncoding:
    """A model's features: numeric columns plus a one-hot indicator for every non-reference level.

    There is an indicator per city, so the encoding is sparse: each row lists the names of its active indicators.
    """

    numeric: tuple[str, ...]
    reference_levels: Mapping[str, str | None]

    @property
    def reference_names(self) -> list[str]:
        """The indicator names of the dropped reference levels."""
        return [
            f"{variable}_{level}"
            for variable, level in self.reference_levels.items()
            if level is not None
        ]

    def indicator(self, variable: str) -> Column:
        """Return the name of the variable's active indicator, or null for the reference level."""
        return when(
            ~category_level(variable).eqNullSafe(self.reference_levels[variable]),
            indicator_name(variable),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add an ``indicators`` column with the names of each row's active indicators."""
        return df.withColumn(
            "indicators",
            array_compact(array(*map(self.indicator, CATEGORICAL_VARIABLES))),
        )

    def selects(self, **levels: str | int) -> Column:
        """Build a filter on encoded rows using only ``indicators``, e.g. ``selects(city="x", hour=0)``."""

        def has_level(variable: str, level: str) -> Column:
            if level == self.reference_levels[variable]:
                return ~exists(
                    "indicators", lambda name: name.startswith(f"{variable}_")
                )
            return array_contains("indicators", f"{variable}_{level}")

        return all_of(
            has_level(variable, str(level)) for variable, level in levels.items()
        )

    def dictionary(self, df: DataFrame) -> DataFrame:
        """List every observed variable and level with its indicator, row count and mean price."""
        entries = [
            struct(
                lit(variable).alias("variable"),
                category_level(variable).alias("level"),
                self.indicator(variable).alias("indicator"),
            )
            for variable in CATEGORICAL_VARIABLES
        ]
        levels = df.select("price", inline(array(*entries))).groupBy(
            "variable", "level", "indicator"
        )
        return levels.agg(
            col("indicator").isNull().alias("is_reference"),
            count("*").alias("n_rows"),
            avg("price").alias("mean_price"),
        )

    def feature_names(self, df: DataFrame) -> DataFrame:
        """Return one row per distinct numeric or indicator ``feature`` in ``df``."""
        names = concat(lit(list(self.numeric)), "indicators")
        return self.encode(df).select(explode(names).alias("feature")).distinct()


class WeekSummary(NamedTuple):
    n_rows: int
    mean_price: float
    price_variance: float


@dataclass(frozen=True)
class FeatureFrame:
    """Materialized feature rows with their encoding and weekly summary statistics.

    Model selection reads the rows many times, so the quotes are scanned once and the rows stored partitioned by week.
    """

    rows: DataFrame
    encoding: FeatureEncoding
    summaries: Mapping[date, WeekSummary]

    @classmethod
    def build(cls, quotes: DataFrame, provider: Provider) -> "FeatureFrame":
        df = materialize(
            build_feature_rows(quotes, provider), partition_by=["week_start"]
        )
        summary = struct(count("*"), avg("price"), var_pop("price")).alias("summary")
        weeks = (
            df.groupBy("week_start")
            .agg(summary, *[F.min(name).alias(name) for name in SERIES_KEY])
            .collect()
        )
        city, product = (
            min((week[name] for week in weeks), default=None) for name in SERIES_KEY
        )
        reference_levels = {
            "city": city,
            "product": product if provider.has_reference_product else None,
            "hour": "0",
            "dayofweek": "0",
        }
        encoding = FeatureEncoding((*provider.features, "weekofyear"), reference_levels)
        return cls(
            df,
            encoding,
            {week.week_start: WeekSummary(*week.summary) for week in weeks},
        )

    @property
    def weeks(self) -> list[date]:
        return sorted(self.summaries)

    @property
    def n_rows(self) -> int:
        return sum(week.n_rows for week in self.summaries.values())

    @property
    def mean_price(self) -> float | None:
        return self._row_average(week.mean_price for week in self.summaries.values())

    def mse_of(self, prediction: float | None) -> float | None:
        """Return the mean squared error of a constant prediction."""
        if prediction is None:
            return None
        return self._row_average(
            week.price_variance + (week.mean_price - prediction) ** 2
            for week in self.summaries.values()
        )

    def only(self, weeks: Iterable[date]) -> "FeatureFrame":
        """Return a copy filtered to the given weeks."""
        summaries = {week: self.summaries[week] for week in weeks}
        return replace(
            self,
            rows=self.rows.filter(col("week_start").isin(*summaries)),
            summaries=summaries,
        )

    def without(self, feature: str) -> "FeatureFrame":
        """Return a copy with the same rows and one numeric feature excluded from the encoding."""
        numeric_cols = tuple(name for name in self.encoding.numeric if name != feature)
        return replace(self, encoding=replace(self.encoding, numeric=numeric_cols))

    def one_week_later(self) -> "FeatureFrame":
        """Return a copy shifted by :func:`shift_one_week`, for use as prediction input."""
        summaries = {
            week + timedelta(weeks=1): summary
            for week, summary in self.summaries.items()
        }
        return replace(self, rows=shift_one_week(self.rows), summaries=summaries)

    def _row_average(self, weekly_values: Iterable[float]) -> float | None:
        total = sum(
            week.n_rows * value
            for week, value in zip(self.summaries.values(), weekly_values)
        )
        return total / self.n_rows if self.summaries else None
