"""Publish the flattened weather table."""

from pyspark.sql import DataFrame

from pricecast.operators.weather import build_weather_table
from pricecast.sources.outputs import publish


def publish_weather(documents_df: DataFrame, output_dir: str) -> DataFrame:
    """Flatten the weather documents, overwrite the weather table, and read it back."""
    return publish(build_weather_table(documents_df), f"{output_dir}/weather")
