"""Publish forecasts as CSV files for consumers without Parquet support."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, replace, split, url_decode, url_encode

from pricecast.sources.formats import CSV
from pricecast.sources.outputs import OutputTable
from pricecast.sources.schemas import DOUBLE, PUBLISHED_FORECASTS, TEXT, TIME, struct_of

_FORECAST_CSV_SCHEMA = struct_of(
    record_time=TIME, city=TEXT, product=TEXT, y_forecast=DOUBLE, forecast=TEXT
)


@dataclass(frozen=True)
class ForecastFiles:
    """CSV forecasts partitioned by provider and model, which are stored only in the path (``forecast=a_forest``)."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> OutputTable:
        return OutputTable(
            self.spark, self.path, _FORECAST_CSV_SCHEMA, ("forecast",), CSV
        )

    def publish(self, forecasts: DataFrame) -> None:
        """Overwrite the partitions present in ``forecasts``, leaving the others unchanged."""
        encoded_provider = replace(url_encode("provider"), lit("_"), lit("%5F"))
        self.table.write(
            forecasts.withColumn("forecast", concat_ws("_", encoded_provider, "model"))
        )

    def read(self) -> DataFrame:
        """Read all forecasts with the published schema. Filters on provider or model use partition pruning."""
        name_parts = split("forecast", "_", 2)
        forecasts = self.table.read().withColumns(
            {"provider": url_decode(name_parts[0]), "model": name_parts[1]}
        )
        return forecasts.select(PUBLISHED_FORECASTS.names)
