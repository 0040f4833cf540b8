"""Data quality checks for collection and summary statistics for the quote history."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.functions.columns import not_null
from pricecast.jobs.parse import quarantine_exports
from pricecast.operators import quality, summaries
from pricecast.operators.extracts import union_all
from pricecast.plans.ingestion import PARSED_EXPORTS_CTE
from pricecast.plans.shared import (
    union_providers,
    read_polls,
    read_quotes,
    read_spellings,
)
from pricecast.providers import PROVIDERS, A
from pricecast.sources.inputs import read_table
from pricecast.sources.schemas import DOUBLE, INT, LONG
from pricecast.sources.scratch import new_scratch_path

_NUMERIC = [
    field.name for field in A.quote_schema if field.dataType in (INT, LONG, DOUBLE)
]
_LEADING_COLUMNS = A.quote_schema.names[:10]
# Aggregates ignore the all-null row, but it ensures one result row per column even if the history is empty.
_PADDED_QUOTES_SQL = "(FROM quotes_a UNION ALL BY NAME SELECT NULL AS city)"


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export lines that yield no quotes and return them with counts per file and rejection reason."""
    lines = read_table(spark, data_dir, "export_lines")
    return quality.rejection_report(
        quarantine_exports(lines, new_scratch_path(spark, "quarantine")), lines
    )


REJECTED_DOCUMENTS_SQL = f"""
WITH {PARSED_EXPORTS_CTE},
documents AS (
    SELECT line_id, city, len(products) * len(times) * len(prices) > 0 AS has_lists FROM documents_a
    UNION ALL SELECT line_id, city, len(cost) * len(eta) * len(ridetypes) > 0 FROM documents_b
),
checked AS (
    SELECT line_id, file_name,
        CASE WHEN file_name[1] NOT IN ('a', 'b') THEN 'unknown_provider'
            WHEN documents.line_id IS NULL THEN 'malformed'
            WHEN has_lists THEN 'no_match' ELSE 'missing_list' END AS reason,
        city, count(*) OVER (PARTITION BY file_name) AS n_lines
    FROM export_lines LEFT JOIN documents USING (line_id)
)
SELECT line_id, file_name, reason, city, count(*) OVER (PARTITION BY file_name, reason) AS n_same, n_lines
FROM checked WHERE line_id NOT IN (SELECT id FROM new_quotes_a UNION SELECT id FROM new_quotes_b)"""


def route_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls from either provider whose route does not match their city's configured route."""
    polls = union_providers(
        [read_polls(spark, data_dir, provider) for provider in PROVIDERS.values()]
    )
    return quality.find_misrouted_polls(polls, read_table(spark, data_dir, "routes"))


ROUTE_MISMATCHES_SQL = """
WITH polls AS (
    SELECT *, [start_latitude, start_longitude, stop_latitude, stop_longitude] AS place,
        count(*) OVER (PARTITION BY provider, city) AS n_city_polls
    FROM (SELECT 'a' AS provider, * FROM polls_a UNION ALL BY NAME SELECT 'b' AS provider, * FROM polls_b)
),
places AS (SELECT *, [start_latitude, start_longitude, stop_latitude, stop_longitude] AS place FROM routes)
SELECT provider, poll_id, p.city,
    CASE WHEN r.city IS NULL THEN 'unknown_city' WHEN p.place <> r.place THEN 'coordinates'
        WHEN p.start_address <> r.start_address OR p.stop_address <> r.stop_address THEN 'address' END AS problem,
    (SELECT min(city) FROM places WHERE place = p.place) AS route_city, n_city_polls
FROM polls p LEFT JOIN places r ON p.city = r.city
WHERE problem IS NOT NULL"""


def product_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provider A's product names by frequency, before and after normalization."""
    return quality.name_counts(
        read_polls(spark, data_dir, A), read_spellings(spark, data_dir)
    )


PRODUCT_NAME_COUNTS_SQL = """
WITH names AS (
    SELECT city, unnest(['raw', 'canonical']) AS stage,
        unnest([item.display_name, coalesce(canonical, item.display_name)]) AS display_name
    FROM (SELECT city, unnest(prices) AS item FROM polls_a)
    LEFT JOIN product_spellings ON item.display_name = spelling
    WHERE item.display_name IS NOT NULL
)
SELECT stage, display_name, count(*) AS n_quotes, count(DISTINCT city) AS n_cities,
    row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, display_name) AS position
FROM names GROUP BY stage, display_name"""


def city_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that provider A offers in each city."""
    return quality.products_by_city(
        read_polls(spark, data_dir, A), read_spellings(spark, data_dir)
    )


CITY_PRODUCTS_SQL = """
WITH names AS (
    SELECT city, list_sort(list_distinct(list(item.display_name))) AS raw_names,
        list_sort(list_distinct(list(coalesce(canonical, item.display_name)))) AS canonical_names
    FROM (SELECT city, unnest(list_append(products, NULL)) AS item FROM polls_a)
    LEFT JOIN product_spellings ON item.display_name = spelling
    GROUP BY city
)
SELECT *, len(canonical_names) AS n_products FROM names"""


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collection outages spanning at least one full clock hour, per provider and city."""
    quotes = union_providers(
        [read_quotes(spark, data_dir, provider) for provider in PROVIDERS.values()]
    )
    return quality.find_outages(quotes)


COLLECTION_GAPS_SQL = """
WITH steps AS (
    SELECT provider, city, record_time AS first_after,
        lag(record_time) OVER (PARTITION BY provider, city ORDER BY record_time) AS last_before
    FROM (
        SELECT 'a' AS provider, city, record_time FROM quotes_a
        UNION ALL SELECT 'b', city, record_time FROM quotes_b
    )
    WHERE city IS NOT NULL AND record_time IS NOT NULL
)
SELECT provider, city, date_trunc('hour', last_before) + INTERVAL 1 HOUR AS gap_start,
    date_diff('hour', gap_start, date_trunc('hour', first_after)) AS n_hours, last_before, first_after
FROM steps WHERE n_hours > 0"""


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of polls, polled minutes and price strings per city and week."""
    return quality.weekly_coverage(read_quotes(spark, data_dir))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type category, non-null count and null count of each column in provider A's history."""
    return summaries.profile_columns(read_quotes(spark, data_dir))


COLUMN_INVENTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position,
        CASE typeof(min({name})) WHEN 'TIMESTAMP' THEN 'time' WHEN 'VARCHAR' THEN 'text'
            WHEN 'DOUBLE' THEN 'float' ELSE 'integer' END AS kind,
        count(*) AS n_rows, count({name}) AS n_filled, count(*) - count({name}) AS n_null
    FROM quotes_a""" for position, name in enumerate(A.quote_schema.names, start=1)
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric column in provider A's history."""
    return summaries.describe(read_quotes(spark, data_dir))


DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max_value
FROM (SELECT unnest({_NUMERIC}) AS column_name, unnest([{", ".join(_NUMERIC)}]) AS value FROM {_PADDED_QUOTES_SQL})
GROUP BY column_name"""


def city_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of price, pickup ETA, trip duration and surge multiplier per city."""
    measures = ["avg_price_est", "pickup_estimate", "trip_duration", "surge_multiplier"]
    return summaries.approximate_quartiles(
        read_quotes(spark, data_dir), "city", measures
    )


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric and calendar columns of provider A's history by correlation with price."""
    return summaries.correlations_with(read_quotes(spark, data_dir), A.price_column)


PRICE_CORRELATIONS_SQL = f"""
WITH pairs AS (
    SELECT avg_price_est AS y, unnest({[*_NUMERIC, "hour", "day", "dayofweek", "minute"]}) AS variable,
        unnest([{", ".join(_NUMERIC)},
            hour(record_time), day(record_time), isodow(record_time) - 1, minute(record_time)]) AS x
    FROM {_PADDED_QUOTES_SQL}
),
scored AS (
    SELECT variable, count(x + y) AS n_pairs,
        CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY variable
)
SELECT *, row_number() OVER (ORDER BY round(correlation, 6) DESC NULLS LAST, variable) AS position FROM scored"""


def history_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest quotes across the history and latest extract (first ten columns)."""
    all_quotes = union_all(
        read_quotes(spark, data_dir), read_table(spark, data_dir, "quotes_a_new")
    )
    return summaries.head_and_tail(
        all_quotes.filter(not_null("record_time")).select(_LEADING_COLUMNS)
    )


HISTORY_HEAD_TAIL_SQL = " UNION ALL ".join(
    f"""SELECT '{side}' AS side,
        row_number() OVER (ORDER BY {", ".join(f"{name} {direction}" for name in _LEADING_COLUMNS)}) AS position,
        {", ".join(_LEADING_COLUMNS)}
    FROM (SELECT * FROM quotes_a UNION ALL SELECT * FROM quotes_a_new)
    WHERE record_time IS NOT NULL QUALIFY position <= 5"""
    for side, direction in {
        "head": "ASC NULLS FIRST",
        "tail": "DESC NULLS LAST",
    }.items()
)
