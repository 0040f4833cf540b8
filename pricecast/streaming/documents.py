"""Streaming ingestion of raw poll documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from pricecast.functions.clock import from_epoch
from pricecast.functions.columns import all_of
from pricecast.operators.documents import document_field, with_documents
from pricecast.providers import PROVIDERS, Provider
from pricecast.sources.schemas import DATE, LINES, TEXT, struct_of
from pricecast.streaming.base import StreamingJob

_QUARANTINE = "quarantine"
_STORE_SCHEMA = struct_of(
    LINES,
    reason=TEXT,
    **{code: provider.document_schema for code, provider in PROVIDERS.items()},
    store=TEXT,
    record_date=DATE,
)


class DocumentStore(StreamingJob):
    """Stores parsed documents partitioned by provider and UTC date, and quarantines invalid lines.

    Provider data and the quarantine are partitions of one file sink, whose log commits each line exactly once.
    """

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        record_date = from_epoch(document_field("record_time")).cast("date")
        reject_reason = (
            when(~col("provider").isin(*PROVIDERS), "unknown_provider")
            .when(all_of(map(isnull, PROVIDERS)), "malformed")
            .when(
                document_field("city").isNull() | record_date.isNull(),
                "no_city_or_time",
            )
        )
        is_valid = isnull("reason")
        routed_df = (
            with_documents(lines)
            .withColumn("reason", reject_reason)
            .withColumns(
                {
                    "store": when(is_valid, col("provider")).otherwise(_QUARANTINE),
                    "record_date": when(is_valid, record_date),
                    "line": when(~is_valid, col("line")),
                }
            )
        )
        writer = (
            routed_df.select(_STORE_SCHEMA.names)
            .writeStream.format("parquet")
            .partitionBy("store", "record_date")
        )
        return [
            self._launch(writer.option("path", f"{self.path}/documents"), "documents")
        ]

    def documents(self, provider: Provider) -> DataFrame:
        return self._read(provider.code).select(
            "line_id", "record_date", f"{provider.code}.*"
        )

    def quarantine(self) -> DataFrame:
        return self._read(_QUARANTINE).select(*LINES.names, "reason")

    def _read(self, store: str) -> DataFrame:
        return (
            self.spark.read.schema(_STORE_SCHEMA)
            .parquet(f"{self.path}/documents")
            .filter(col("store") == store)
        )
