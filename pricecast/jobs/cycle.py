"""Weekly forecast cycle: update the history, publish next week's forecast and compare it with actual prices."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from pricecast.functions.clock import Period, week_start
from pricecast.jobs.snapshot import refresh_live_prices
from pricecast.models.ensembles import Forest, TreeLearner
from pricecast.operators.extracts import union_all
from pricecast.operators.features import ROW_KEY, FeatureFrame
from pricecast.operators.joins import shuffle_join
from pricecast.providers import Provider
from pricecast.sources.formats import CSV
from pricecast.sources.outputs import OutputTable, publish
from pricecast.sources.schemas import DOUBLE, INT, TEXT, TIME, struct_of


@dataclass(frozen=True)
class ForecastCycle:
    """Maintains the merged ``history``, ``forecasts/forest`` (CSV), actual price and ``comparison`` tables."""

    spark: SparkSession
    provider: Provider
    path: str

    @property
    def forecast(self) -> OutputTable:
        numeric_fields = dict.fromkeys(
            [*self.provider.features, "last_week_price", "y_forecast"], DOUBLE
        )
        schema = struct_of(
            city=TEXT, product=TEXT, hour_start=TIME, weekofyear=INT, **numeric_fields
        )
        return OutputTable(
            self.spark, f"{self.path}/forecasts/forest", schema, file_format=CSV
        )

    def run(
        self,
        history: DataFrame,
        extract: DataFrame,
        polls: DataFrame,
        spellings: DataFrame | None,
    ) -> DataFrame:
        """Fit a random forest on the last week of all quotes, including duplicates, then publish and :meth:`compare`."""
        features = FeatureFrame.build(
            publish(union_all(history, extract), f"{self.path}/history"), self.provider
        )
        model = TreeLearner(features).fit(Forest(), features.weeks[-1:])
        self.forecast.write(
            model.predict(
                features.only(features.weeks[-1:]).one_week_later(), "y_forecast"
            )
        )
        return self.compare(polls, spellings)

    def compare(self, polls: DataFrame, spellings: DataFrame | None) -> DataFrame:
        """Refresh actual prices and join them to the published forecast to compute residuals, without refitting."""
        forecast = self.forecast.read()
        start_date = forecast.agg(week_start(F.min("hour_start"))).first()[0] or date(
            1970, 1, 1
        )
        actual_prices = refresh_live_prices(
            {self.provider: polls},
            spellings,
            Period(start_date, start_date + timedelta(7)),
            self.path,
        )
        actuals = actual_prices.selectExpr(
            "city", "product AS lowered", "hour_start", "avg_price AS actual"
        )
        joined_df = shuffle_join(
            forecast.withColumn("lowered", lower("product")),
            actuals,
            actuals.columns[:-1],
            "left",
        )
        residual = (col("actual") - col("y_forecast")).alias("residual")
        comparison = joined_df.select(
            *ROW_KEY, "weekofyear", "last_week_price", "y_forecast", "actual", residual
        )
        return publish(comparison, f"{self.path}/comparison")
