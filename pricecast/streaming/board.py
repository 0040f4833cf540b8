"""A continuously updated table of the latest quoted prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from pricecast.functions.clock import from_epoch
from pricecast.operators.live import explode_prices
from pricecast.providers import Provider
from pricecast.sources.outputs import OutputTable
from pricecast.sources.schemas import DOUBLE, LONG, TEXT, TIME, struct_of
from pricecast.streaming.base import StreamingJob

_KEY = ["city", "product"]
_BOARD_SCHEMA = struct_of(
    city=TEXT, product=TEXT, poll_id=LONG, record_time=TIME, price=DOUBLE, n_quotes=LONG
)


class PriceBoard(StreamingJob):
    """Tracks the latest quote and the quote count per city and product, with one state row per key.

    The latest quote is chosen by poll time, then poll id, then earliest list position, never by arrival order.
    """

    @property
    def table(self) -> OutputTable:
        return OutputTable(self.spark, f"{self.path}/board", _BOARD_SCHEMA)

    def start(
        self, polls: DataFrame, provider: Provider, spellings: DataFrame | None
    ) -> list[StreamingQuery]:
        sort_key = struct("record_time", "poll_id", -col("position"), "price")
        grouped_quotes = explode_prices(polls, provider, spellings).groupBy(_KEY)
        latest_prices = grouped_quotes.agg(
            F.max(sort_key).alias("latest"), count("*").alias("n_quotes")
        ).select(
            *_KEY,
            "latest.poll_id",
            from_epoch(col("latest.record_time")).alias("record_time"),
            "latest.price",
            "n_quotes",
        )
        return [
            self._launch(
                latest_prices.writeStream.outputMode("update").foreachBatch(
                    self._upsert
                ),
                "board",
            )
        ]

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert by highest ``n_quotes`` per key. The count only increases, so replaying a batch is idempotent."""
        combined_df = self.table.read().unionByName(updates_df)
        latest_row = max_by(struct(combined_df.drop(*_KEY).columns), "n_quotes").alias(
            "newest"
        )
        self.table.write(
            combined_df.groupBy(_KEY).agg(latest_row).select(*_KEY, "newest.*"),
            version=batch_id,
        )
