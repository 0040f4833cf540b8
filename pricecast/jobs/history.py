"""Maintain the quote history by CSV merge, weekly append, or upsert by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat_ws, count, count_if, lit

from pricecast.functions.clock import Period, week_start
from pricecast.functions.columns import not_null
from pricecast.operators import documents, extracts, quotes
from pricecast.operators.joins import KeyFilter, broadcast_if_small, shuffle_join
from pricecast.providers import A, Provider
from pricecast.session import run_concurrently
from pricecast.sources.formats import GZIPPED_CSV
from pricecast.sources.outputs import OutputTable, publish
from pricecast.sources.schemas import DATE, QUOTES_A, TEXT, struct_of


def merge_to_csv(
    history_df: DataFrame, extract_df: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the merged output with the union of both inputs as gzipped CSV with headers, and read it back."""
    return publish(
        extracts.union_all(history_df, extract_df), f"{output_dir}/merged", GZIPPED_CSV
    )


@dataclass(frozen=True)
class QuoteHistory:
    """A provider's quotes, including duplicates, partitioned by source ``extract``.

    Adding an extract is idempotent: it overwrites only its own partition, so a week is never counted twice.
    """

    spark: SparkSession
    provider: Provider
    path: str

    @property
    def table(self) -> OutputTable:
        schema = struct_of(self.provider.quote_schema, extract=TEXT)
        return OutputTable(
            self.spark, f"{self.path}/quotes_{self.provider.code}", schema, ("extract",)
        )

    def add(self, quotes_df: DataFrame, label: str) -> None:
        self.table.write(quotes_df.withColumn("extract", lit(label)), replaces=[label])

    def read(self, label: str | None = None) -> DataFrame:
        """Return the full history, or a single extract, in the provider's quote schema."""
        history_df = self.table.read()
        return (
            history_df if label is None else history_df.filter(col("extract") == label)
        ).drop("extract")

    def refresh(
        self, polls_df: DataFrame, spellings_df: DataFrame | None, period: Period
    ) -> None:
        """Run the weekly update: convert the period's polls to quotes, add them, and write out rejected polls.

        The week's extract is written under the period's label, which makes it part of the full history.
        ``spellings_df`` is only needed to normalize provider A's names.
        """
        period_df = polls_df.filter(period.contains(col("record_time")))
        quotes_df = (
            quotes.quotes_a(period_df, spellings_df)
            if self.provider is A
            else quotes.quotes_b(period_df)
        )
        rejects_df = documents.rejected_polls(period_df, self.provider)
        run_concurrently(
            self.spark,
            [
                lambda: self.add(quotes_df, period.label),
                lambda: self.rejects(period).write(rejects_df),
            ],
        )

    def rejects(self, period: Period) -> OutputTable:
        return OutputTable(
            self.spark,
            f"{self.path}/rejected_polls_{self.provider.code}/{period.label}",
        )

    def daily_report(self, period: Period, **mean_columns: str) -> DataFrame:
        """Return total and newly added quote counts and the requested means per UTC date, city and product."""
        product_col = self.provider.product_column
        valid_df = self.table.read().filter(
            not_null("record_time", "city", product_col)
        )
        return valid_df.groupBy(
            col("record_time").cast("date").alias("record_date"), "city", product_col
        ).agg(
            count("*").alias("n_rows"),
            count_if(col("extract") == period.label).alias("n_added"),
            F.max("record_time").alias("last_time"),
            *[avg(column).alias(name) for name, column in mean_columns.items()],
        )


@dataclass(frozen=True)
class DeduplicatedHistory:
    """Provider A's quotes, deduplicated by time, city and product id.

    A ``segment`` holds the keys that one upsert inserted for one week. New keys, even late-arriving ones, only add
    segments, and an existing segment is rewritten only if one of its keys is updated. The amount of data rewritten
    therefore scales with the extract's overlap rather than with the size of the history.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> OutputTable:
        schema = struct_of(QUOTES_A, segment=TEXT, week=DATE)
        return OutputTable(
            self.spark, f"{self.path}/corrected_a", schema, ("segment", "week")
        )

    def upsert(self, extract_df: DataFrame, label: str) -> None:
        """Insert new keys and update existing ones in a single write, and quarantine rows with an incomplete key."""
        table = self.table
        has_key = not_null(*extracts.QUOTE_KEY)
        version = table.latest_version() + 1
        week = week_start(col("record_time"))
        valid_df = extract_df.filter(has_key).withColumns(
            {"segment": concat_ws("_", week, lit(version)), "week": week}
        )

        def write_changes() -> None:
            table.write(
                (
                    self._changed_segments(valid_df)
                    if version
                    else extracts.deduplicate_by_key(valid_df)
                ),
                version,
            )

        run_concurrently(
            self.spark,
            [
                write_changes,
                lambda: self.quarantine(label).write(extract_df.filter(~has_key)),
            ],
        )

    def quarantine(self, label: str) -> OutputTable:
        """Return the quarantine table for an extract's rows with an incomplete key."""
        return OutputTable(self.spark, f"{self.path}/keyless_a/{label}", QUOTES_A)

    def read(self) -> DataFrame:
        return self.table.read().drop("segment", "week")

    def _changed_segments(self, source_df: DataFrame) -> DataFrame:
        """Return the rows of all new and updated segments.

        An update takes the segment of the row it replaces, so no segment is ever left empty. Matching keys are
        found by hash, so full rows are shuffled only for likely matches.
        """
        key_cols = list(extracts.QUOTE_KEY)
        key_hash = extracts.key_hash()
        target_df = self.table.read_matching(source_df, "week")
        target_hashes_df, source_hashes_df = (
            df.select(key_hash.alias("hash")) for df in (target_df, source_df)
        )
        overlap_filter = KeyFilter.of(
            shuffle_join(
                target_hashes_df, source_hashes_df.distinct(), ["hash"], "semi"
            ),
            col("hash"),
        )

        target_keys_df, _ = overlap_filter.split(
            target_df.select(*key_cols, "segment"), key_hash
        )
        source_candidates_df, inserts_df = overlap_filter.split(source_df, key_hash)
        matched_keys_df = broadcast_if_small(
            shuffle_join(
                target_keys_df,
                source_candidates_df.select(key_cols).distinct(),
                key_cols,
                "semi",
            )
        )
        target_candidates_df, unchanged_df = overlap_filter.split(
            self.table.read_matching(matched_keys_df, "segment"), key_hash
        )
        upserts_df = extracts.greatest_per_key(source_candidates_df).join(
            matched_keys_df.withColumnRenamed("segment", "home"), key_cols, "left"
        )
        return extracts.union_all(
            unchanged_df,
            target_candidates_df.join(matched_keys_df, key_cols, "anti"),
            upserts_df.withColumn("segment", coalesce("home", "segment")),
            extracts.deduplicate_by_key(inserts_df),
        )
