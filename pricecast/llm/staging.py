"""Materialized staging tables, plus Bloom filters and salting for joins where both sides grow with the corpus."""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pricecast.llm.columns import temp_column_name
from pricecast.session import tune_session
from pricecast.sources.scratch import materialize

ROWS_PER_SALT = 200_000
_ROWS_PER_FILE = 20_000
_MAX_HOT_KEYS = 10_000
_MAX_FILTER_WORDS = 2**19
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagedTable(NamedTuple):
    rows: DataFrame
    n_rows: int
    n_flagged: int = 0

    def loads(self, key: str) -> DataFrame | None:
        """Return the row count per key as ``load``, or None if the table is too small to have a hot key."""
        return (
            self.rows.groupBy(key).agg(count("*").alias("load"))
            if self.n_rows > ROWS_PER_SALT
            else None
        )


def store(
    df: DataFrame, flag: Column | bool = False, effort: int | None = None
) -> StagedTable:
    """Materialize ``df`` to shared storage, counting all rows and those matching ``flag`` during the write.

    This truncates the lineage: executor loss can no longer trigger recomputation, so Spark can clean up the upstream
    shuffle files. ``effort`` is an upper bound on the number of rows that the last stage processes. If given, the
    output is coalesced so that a small table does not use a task and a file for every shuffle partition.
    """
    if effort is not None:
        df = df.coalesce(1 + effort // _ROWS_PER_FILE)
    conf = tune_session(df.sparkSession).conf
    observation = Observation()
    previous_setting = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        observed = df.observe(
            observation,
            count("*").alias("n_rows"),
            count_if(lit(flag)).alias("n_flagged"),
        )
        return StagedTable(materialize(observed), **observation.get)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def with_bloom_flag(
    df: DataFrame, build_side: StagedTable, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if the key (a 64-bit hash) may be in ``build_side``. ``df`` is not shuffled.

    Uses a blocked Bloom filter with each key's three bits in one word, so false positives are possible but rare. The
    broadcast is capped at 2^19 words; exceeding its capacity only raises the false positive rate.
    """
    n_words = max(1, min(math.ceil(build_side.n_rows / 2), _MAX_FILTER_WORDS))
    index_col = temp_column_name("place")
    word_col = temp_column_name("word")
    mask = expr(
        " | ".join(f"1L << int(`{key}` >>> {shift} & 63)" for shift in (46, 52, 58))
    )
    bloom_filter = build_side.rows.groupBy(
        pmod(key, lit(n_words)).alias(index_col)
    ).agg(bit_or(mask).alias(word_col))
    probed = df.join(
        broadcast(bloom_filter), pmod(key, lit(n_words)) == col(index_col), "left"
    )
    return probed.withColumn(
        flag_col, col(word_col).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(index_col, word_col)


def bloom_prefilter(df: DataFrame, build_side: StagedTable, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``build_side``, so that a later join does not have to shuffle them."""
    flag_col = temp_column_name("is_wanted")
    return (
        with_bloom_flag(df, build_side, key, flag_col).filter(flag_col).drop(flag_col)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame | None,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys by the hash of ``salt_by`` to reduce skew.

    ``key_counts`` has one row per key, with its fact row count as ``load``. Only the 10,000 most frequent hot keys are
    salted and broadcast; any key beyond that limit accounts for at most 1/10,000 of the fact rows.
    """
    if key_counts is None or not (hot_keys := _collect_hot_keys(key_counts, key)):
        return facts.join(lookup.hint("merge"), key, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(df.sparkSession.createDataFrame(hot_keys)), key, "left"
        )
        return joined.select(*df.columns, salt.alias("salt"))

    n_salts = coalesce("n_salts", lit(1))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1))).hint(
        "merge"
    )
    return (
        with_salt(facts, pmod(xxhash64(salt_by), n_salts))
        .join(replicated_lookup, [key, "salt"], how)
        .drop("salt")
    )


def auto_salted_join(
    facts: StagedTable,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`salted_join` with key counts computed from ``facts``."""
    return salted_join(facts.rows, lookup, key, facts.loads(key), salt_by, how)


def _collect_hot_keys(key_counts: DataFrame, key: str) -> pa.Table:
    hot_keys = (
        key_counts.filter(col("load") > ROWS_PER_SALT)
        .orderBy(desc("load"))
        .limit(_MAX_HOT_KEYS)
    )
    return hot_keys.select(
        key, ceil(col("load") / ROWS_PER_SALT).alias("n_salts")
    ).toArrow()
