"""Parse weekly CSV extracts and merge them with historical data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, isnull, struct, when, xxhash64

from pricecast.functions import text
from pricecast.operators.joins import BROADCAST_LIMIT_BYTES, KeyFilter
from pricecast.sources.schemas import EXTRACT_A, TEXT, struct_of

EXTRACT_HEADER = ",".join(EXTRACT_A.names).replace("price_details_", "price_details.")
QUOTE_KEY = ("record_time", "city", "product_id")


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Parse provider A's CSV lines into additional typed columns, skipping headers and empty lines.

    Missing fields and unparseable values become null. A line with too many fields is treated as
    malformed: all its fields are null and ``reason`` is set.
    """
    line, fields = col("line"), col("_fields")
    raw_schema = struct_of(
        **dict.fromkeys(EXTRACT_A.names, TEXT), uneven=TEXT
    ).simpleString()
    parsed = from_csv(
        line, raw_schema, {"escape": '"', "columnNameOfCorruptRecord": "uneven"}
    )
    # The parser flags both short and long lines as corrupt, so only corrupt records need a field count.
    has_extra_fields = text.csv_field_count(fields["uneven"]) > len(EXTRACT_A)
    return (
        lines.filter(~line.isin("", EXTRACT_HEADER))
        .withColumn("_fields", parsed)
        .withColumn("reason", when(has_extra_fields, "too_many_fields"))
        .withColumn("_fields", when(isnull("reason"), fields))
        .select(
            "*",
            *[
                text.cast_csv_field(fields[field.name], field.dataType).alias(
                    field.name
                )
                for field in EXTRACT_A
            ]
        )
        .drop("_fields")
    )


def union_all(*extracts: DataFrame) -> DataFrame:
    """Union all inputs by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), extracts
    )


def greatest_per_key(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes by keeping the greatest row per key, compared column by column with nulls lowest.

    The result is independent of input order. Duplicates are partially aggregated before the shuffle.
    """
    value_cols = [name for name in quotes.columns if name not in QUOTE_KEY]
    deduplicated = quotes.groupBy(*QUOTE_KEY).agg(
        F.max(struct(*value_cols)).alias("_winner")
    )
    return deduplicated.select(*QUOTE_KEY, "_winner.*").select(*quotes.columns)


def deduplicate_by_key(
    quotes: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Deduplicate like :func:`greatest_per_key`, for a large table with non-null keys and few duplicates.

    Duplicate keys are detected from their hashes alone, so nearly all wide rows with unique keys skip the shuffle.
    """
    duplicate_hashes = (
        quotes.groupBy(key_hash().alias("hash")).count().filter(col("count") > 1)
    )
    candidates, unique = KeyFilter.of(
        duplicate_hashes, col("hash"), broadcast_limit
    ).split(quotes, key_hash())
    return union_all(greatest_per_key(candidates), unique)


def key_hash() -> Column:
    """Hash the quote key to 64 bits. The hash only selects candidates; quotes are compared on the full key."""
    return xxhash64(*QUOTE_KEY)
