"""Join helpers that broadcast based on measured size, and salt hot keys when a table is too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from pricecast.session import get_shuffle_partitions
from pricecast.sources.scratch import materialize, get_materialized_size

# Measured on Parquet files, like Spark's own threshold of 10 MiB.
BROADCAST_LIMIT_BYTES = 8 * 2**20
# Keys compress so well that the byte limit alone would allow millions of rows.
BROADCAST_LIMIT_ROWS = 500_000
SALT_COLUMN = "_piece"
_MAX_LITERAL_ROWS = 10_000
_BYTES_PER_WORD = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized, size-checked lookup table that can be reused across joins."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> "Lookup":
        metrics = Observation()
        stored = materialize(df.observe(metrics, count("*").alias("n_rows")))
        return cls(
            stored,
            metrics.get["n_rows"] <= BROADCAST_LIMIT_ROWS
            and get_materialized_size(stored) <= broadcast_limit,
        )

    @classmethod
    def of_at_most(cls, max_rows: int, df: DataFrame) -> "Lookup":
        """Like :meth:`of`, for a narrow table with a bounded row count. Small tables are inlined to avoid file I/O."""
        if max_rows > _MAX_LITERAL_ROWS:
            return cls.of(df)
        return cls(
            df.sparkSession.createDataFrame(df.toArrow(), df.schema), is_small=True
        )

    def join_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        spread_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join the lookup to ``facts`` using a skew-tolerant inner or left join.

        A small lookup is broadcast to avoid shuffling the facts. Otherwise hot keys are salted
        with the hash of ``spread_by``, a high-cardinality column such as an ID.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a lookup join is 'inner' or 'left', not {how!r}")
        if self.is_small:
            return facts.join(broadcast(self.rows), list(keys), how)
        salted, replicated = salt_hot_keys(
            facts,
            self.rows,
            keys,
            spread_by,
            get_shuffle_partitions(facts.sparkSession),
        )
        return shuffle_join(salted, replicated, [*keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter that lets most rows skip a shuffle that only a few keys need.

    It is a bounded table of 64-bit words, so it can always be broadcast; more keys only raise the false positive rate.
    """

    words: DataFrame
    n_words: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_hash: Column,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ) -> "KeyFilter":
        n_words = max(1, min(BROADCAST_LIMIT_ROWS, broadcast_limit // _BYTES_PER_WORD))
        words = df.groupBy(pmod(key_hash, lit(n_words)).alias("_word"))
        return cls(
            materialize(words.agg(bit_or(_bloom_mask(key_hash)).alias("_bits"))),
            n_words,
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Rows with the same key stay together."""
        indexed = df.withColumn("_word", pmod(key_hash, lit(self.n_words)))
        joined = indexed.join(broadcast(self.words), "_word", "left")
        mask = _bloom_mask(key_hash)
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(might_contain).select(df.columns), joined.filter(
            ~might_contain
        ).select(df.columns)


def _bloom_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask from three bit positions taken from the high bits of the hash."""
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    ]
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run :meth:`Lookup.join_to` with a single-use lookup table."""
    return Lookup.of(lookup, broadcast_limit).join_to(facts, keys, spread_by, how)


def broadcast_if_small(
    df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it is small, else a sort-merge join. Assumes no key skew."""
    lookup = Lookup.of(df, broadcast_limit)
    return broadcast(lookup.rows) if lookup.is_small else lookup.rows.hint("merge")


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data.

    Without the hint, Spark estimates their sizes from the compressed input and would broadcast millions of rows.
    """
    return left.join(right.hint("merge"), list(keys), how)


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    n_partitions: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides so that no salted key holds much more than ``1 / n_partitions`` of the facts.

    A hot key's fact rows are distributed across its salt values, and its lookup rows are replicated for each value.
    """
    if n_partitions <= 1:
        return facts.withColumn(SALT_COLUMN, lit(0)), lookup.withColumn(
            SALT_COLUMN, lit(0)
        )
    counts = materialize(facts.groupBy(*keys).agg(count("*").alias("_rows")))
    target_rows = (counts.agg(F.sum("_rows")).first()[0] or 1) / n_partitions
    # Fewer than n_partitions keys can exceed target_rows, which bounds the size of this broadcast.
    hot_keys = broadcast(
        counts.filter(col("_rows") > target_rows).select(
            *keys, ceil(col("_rows") / target_rows).alias("_n")
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, list(keys), "left").select(
            *df.columns, salt.alias(SALT_COLUMN)
        )

    n_salts = coalesce("_n", lit(1))
    return (
        with_salt(facts, pmod(xxhash64(spread_by), n_salts)),
        with_salt(lookup, explode(sequence(lit(0), n_salts - 1))),
    )
