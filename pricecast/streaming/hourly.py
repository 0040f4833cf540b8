"""Streaming hourly price aggregates, either updated indefinitely or finalized once the hour closes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, least, lit
from pyspark.sql.streaming import StreamingQuery

from pricecast.functions import clock
from pricecast.functions.columns import mean_squared_error, not_null
from pricecast.operators import live
from pricecast.operators.joins import shuffle_join
from pricecast.operators.serving import align_forecast_keys
from pricecast.providers import Provider
from pricecast.sources.outputs import OutputTable
from pricecast.sources.schemas import DATE, DOUBLE, LONG, TEXT, TIME, struct_of
from pricecast.streaming.base import StreamingJob

_TOTALS_SCHEMA = struct_of(
    city=TEXT, product=TEXT, hour_start=TIME, price_sum=DOUBLE, n_prices=LONG
)


class HourlyPrices(StreamingJob):
    """Maintains the mean price per city, product and hour, updating it whenever a late poll arrives.

    Allowed lateness is unbounded, so a streaming aggregation could never evict state. Totals are stored in a table
    instead, and only the date partitions affected by a batch are read and rewritten. The batch id is used as the table
    version, so replayed batches can be detected.
    """

    @property
    def table(self) -> OutputTable:
        return OutputTable(
            self.spark,
            f"{self.path}/hourly_prices",
            struct_of(_TOTALS_SCHEMA, date=DATE),
            ("date",),
        )

    def start(
        self, polls: DataFrame, provider: Provider, spellings: DataFrame | None
    ) -> list[StreamingQuery]:
        prices = live.explode_prices(polls, provider, spellings)
        return [
            self._launch(
                prices.writeStream.foreachBatch(self.add_batch), "hourly_prices"
            )
        ]

    def read(self) -> DataFrame:
        return _compute_mean_prices(self.table.read())

    def add_batch(self, prices: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.latest_version():
            return
        date = col("hour_start").cast("date")
        batch_totals = live.hourly_totals(prices).withColumn("date", date).persist()
        try:
            totals = live.merge_totals(
                self.table.read_matching(batch_totals, "date"), batch_totals
            )
            # Rebalance to write a few evenly sized files per date instead of one per task.
            self.table.write(
                totals.withColumn("date", date).hint("rebalance", "date"),
                version=batch_id,
            )
        finally:
            batch_totals.unpersist()


class ForecastTracker(StreamingJob):
    """Joins actual hourly prices to their forecasts to track each model's running error."""

    @property
    def table(self) -> OutputTable:
        return OutputTable(
            self.spark,
            f"{self.path}/tracked_hours",
            struct_of(_TOTALS_SCHEMA, model=TEXT, y_forecast=DOUBLE),
        )

    def start(
        self,
        polls: DataFrame,
        provider: Provider,
        spellings: DataFrame | None,
        read_forecasts: Callable[[], DataFrame],
    ) -> list[StreamingQuery]:
        """Start tracking the provider's forecasts, calling ``read_forecasts`` on restart and for every batch.

        A forecast is therefore scored even if it is published after its hour's last poll. Only date partitions with
        forecasts are read, regardless of how long the stream has run.
        """
        hourly = HourlyPrices(self.spark, self.path)

        def refresh_tracked_hours() -> None:
            forecasts = align_forecast_keys(
                read_forecasts().filter(col("provider") == provider.code)
            )
            totals = hourly.table.read_matching(
                forecasts.select(col("hour_start").cast("date").alias("date")), "date"
            )
            self.table.write(
                shuffle_join(
                    totals.filter(col("n_prices") > 0), forecasts, live.HOUR_KEY
                )
            )

        def process_batch(prices: DataFrame, batch_id: int) -> None:
            hourly.add_batch(prices, batch_id)
            refresh_tracked_hours()

        if hourly.table.latest_version() >= 0:
            refresh_tracked_hours()
        prices = live.explode_prices(polls, provider, spellings)
        return [
            self._launch(
                prices.writeStream.foreachBatch(process_batch), "hourly_prices"
            )
        ]

    def errors(self) -> DataFrame:
        """Return cumulative error metrics per city, product and model, using each hour's latest mean price."""
        error = live.mean_of_totals() - col("y_forecast")
        return (
            self.table.read()
            .groupBy("city", "product", "model")
            .agg(
                count("*").alias("n_scored"),
                F.max("hour_start").alias("last_hour"),
                mean_squared_error(error).alias("mse"),
                avg(error).alias("bias"),
            )
        )


class FinalizedHourlyPrices(StreamingJob):
    """Appends each hour's final price once any price has been both polled and stored ``grace_hours`` after its end.

    Polls stored after the grace period go to a late-polls table, so results are independent of batch boundaries when
    polls arrive in ``stored_at`` order. Out-of-order polls that arrive after their hour has closed go there too.
    A Spark watermark would silently drop such polls, so open hours are kept in a separate state table.
    """

    def start(
        self,
        polls: DataFrame,
        provider: Provider,
        spellings: DataFrame | None,
        grace_hours: int = 2,
    ) -> list[StreamingQuery]:
        process_batch = partial(self._add_batch, provider, spellings, grace_hours)
        return [
            self._launch(polls.writeStream.foreachBatch(process_batch), "closed_hours")
        ]

    def read(self) -> DataFrame:
        return _compute_mean_prices(self._closed.read())

    def late_polls(self, provider: Provider) -> DataFrame:
        return self._late(provider).read().drop("batch")

    @property
    def _closed(self) -> OutputTable:
        return OutputTable(
            self.spark,
            f"{self.path}/closed_hours",
            struct_of(_TOTALS_SCHEMA, batch=LONG),
            ("batch",),
        )

    def _late(self, provider: Provider) -> OutputTable:
        return OutputTable(
            self.spark,
            f"{self.path}/late_polls",
            struct_of(provider.poll_schema, batch=LONG),
            ("batch",),
        )

    def _add_batch(
        self,
        provider: Provider,
        spellings: DataFrame | None,
        grace_hours: int,
        polls: DataFrame,
        batch_id: int,
    ) -> None:
        """Process a micro-batch, writing the open-hours state table last to mark the batch as committed.

        The table's ``reached`` column is a high-water mark: the latest UTC hour reached by both a price's
        poll time and its storage time.
        """
        state_table = OutputTable(
            self.spark,
            f"{self.path}/open_hours",
            struct_of(_TOTALS_SCHEMA, reached=LONG),
        )
        if batch_id <= state_table.latest_version():
            return
        prev_state = state_table.read()
        batch_col = lit(batch_id).alias("batch")
        poll_hour = floor(col("record_time") / 3600)
        stored_hour = clock.hour_number(col("stored_at"))
        is_late = (
            greatest(stored_hour, lit(prev_state.agg(F.max("reached")).first()[0]))
            > poll_hour + grace_hours
        )
        self._late(provider).write(polls.filter(is_late).select("*", batch_col))

        prices = live.explode_prices(
            polls.filter(~is_late), provider, spellings, keep=["stored_at"]
        ).filter(not_null("price"))
        updates = prices.select(
            "city",
            "product",
            clock.report_hour(col("record_time")),
            "price",
            lit(1),
            least(poll_hour, stored_hour),
        )
        sums = [F.sum(name).alias(name) for name in ("price_sum", "n_prices")]
        totals = (
            prev_state.union(updates)
            .groupBy(*live.HOUR_KEY)
            .agg(*sums, F.max("reached").alias("reached"))
            .persist()
        )
        try:
            cutoff_hour = (
                clock.hour_number(col("hour_start"))
                + clock.REPORT_OFFSET_HOURS
                + grace_hours
            )
            is_closed = cutoff_hour < lit(totals.agg(F.max("reached")).first()[0])
            self._closed.write(
                totals.filter(is_closed).select("*", batch_col).hint("rebalance")
            )
            state_table.write(
                totals.filter(~is_closed).hint("rebalance"), version=batch_id
            )
        finally:
            totals.unpersist()


def _compute_mean_prices(totals: DataFrame) -> DataFrame:
    return totals.select(
        *live.HOUR_KEY, live.mean_of_totals().alias("avg_price"), "n_prices"
    )
