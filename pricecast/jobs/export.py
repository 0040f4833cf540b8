"""Export a period of poll documents to JSON Lines files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricecast.functions.clock import Period
from pricecast.providers import Provider
from pricecast.sources.formats import JSON_LINES
from pricecast.sources.outputs import OutputTable


def export_polls(
    polls: DataFrame, provider: Provider, period: Period, output_dir: str
) -> OutputTable:
    """Write all fields of the period's polls as JSON Lines, overwriting the provider's previous export."""
    path = f"{output_dir}/polls_{provider.code}"
    table = OutputTable(
        polls.sparkSession, path, provider.poll_schema, file_format=JSON_LINES
    )
    return table.write(polls.filter(period.contains(col("record_time"))))
