"""Canonical product names and readable city names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from pricecast.functions.columns import not_null, map_lookup
from pricecast.operators.joins import lookup_join

# A lookup in a map literal is a linear scan, so use a join above this many spellings.
_MAX_LITERAL_SPELLINGS = 64


def normalize_spellings(
    df: DataFrame, spellings: DataFrame | None, column: str
) -> DataFrame:
    """Replace exact matches of known spellings with their canonical names. Replacements are not chained.

    A small set of unique spellings is inlined as a map literal, since even the smallest broadcast table allocates a
    memory page of up to 64 MB. Otherwise they are joined without a hint: Spark broadcasts them after a size check.
    """
    if spellings is None:
        return df
    pairs = (
        spellings.filter(not_null("spelling"))
        .select("spelling", "canonical")
        .take(_MAX_LITERAL_SPELLINGS + 1)
    )
    if 0 < len(pairs) == len(mapping := dict(pairs)) <= _MAX_LITERAL_SPELLINGS:
        return df.withColumn(column, coalesce(map_lookup(col(column), mapping), column))
    lookup = spellings.select(
        col("spelling").alias("_spelling"), col("canonical").alias("_canonical")
    )
    joined = df.join(lookup, col(column) == col("_spelling"), "left")
    return joined.withColumn(column, coalesce("_canonical", column)).select(*df.columns)


def with_city_names(df: DataFrame, routes: DataFrame, time_column: str) -> DataFrame:
    """Add ``city_name`` to timestamped rows; it is null for cities missing from ``routes``."""
    return lookup_join(
        df,
        routes.select("city", "city_name"),
        ["city"],
        spread_by=time_column,
        how="left",
    )
