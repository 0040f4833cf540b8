"""Queries that ingest documents and raw lines into the quote history."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from pricecast.jobs import parse
from pricecast.jobs.export import export_polls
from pricecast.jobs.history import DeduplicatedHistory, QuoteHistory, merge_to_csv
from pricecast.operators.documents import list_lengths
from pricecast.plans.parameters import RUNNING_WEEK
from pricecast.plans.shared import (
    IN_RUNNING_WEEK_SQL,
    POLL_TIME_SQL,
    union_providers,
    read_polls,
    read_quotes,
    read_spellings,
)
from pricecast.providers import PROVIDERS, A, B, Provider
from pricecast.session import run_concurrently
from pricecast.sources.inputs import read_table
from pricecast.sources.scratch import new_scratch_path


def _json_structure(data_type: DataType) -> object:
    if isinstance(data_type, ArrayType):
        return [_json_structure(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {field.name: _json_structure(field.dataType) for field in data_type}
    return data_type.simpleString()


_STRUCTURE_A, _STRUCTURE_B = (
    json.dumps(_json_structure(provider.document_schema)) for provider in (A, B)
)
_PLACE = "start_address, stop_address, start_latitude, start_longitude, stop_latitude, stop_longitude"

DOCUMENTS_CTE = f"""
objects AS (
    SELECT *, regexp_extract(file_name, '_(.*)[.]json', 1) AS tag FROM export_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
),
documents_a AS (
    SELECT * EXCLUDE (misspelled) REPLACE (coalesce(misspelled.products, products) AS products)
    FROM (
        SELECT line_id, tag, unnest(from_json(line, '{_STRUCTURE_A}')),
            from_json(json_object('products', line -> '$."products:"'), '{_STRUCTURE_A}') AS misspelled
        FROM objects WHERE file_name LIKE 'a%'
    )
),
documents_b AS (
    SELECT line_id, tag, unnest(from_json(line, '{_STRUCTURE_B}')) FROM objects WHERE file_name LIKE 'b%'
)"""

# FLAT_A_CTE and FLAT_B_CTE read documents from ``source_a`` and ``source_b``, which must have a unique ``id``.
FLAT_A_CTE = f"""
flat_a AS (
    SELECT id, city, record_time, product.product_id, product.display_name, product.capacity, product.image,
        product.description,
        product.price_details.base AS price_details_base,
        product.price_details.minimum AS price_details_minimum,
        product.price_details.cost_per_minute AS price_details_cost_per_minute,
        product.price_details.cost_per_distance AS price_details_cost_per_distance,
        product.price_details.distance_unit AS price_details_distance_unit,
        product.price_details.cancellation_fee AS price_details_cancellation_fee,
        product.price_details.currency_code AS price_details_currency_code,
        product.price_details.service_fees AS price_details_service_fees,
        wait.estimate AS estimate_x, price.estimate AS estimate_y, price.low_estimate, price.high_estimate,
        price.minimum, price.surge_multiplier, price.duration, price.distance, {_PLACE}
    FROM (SELECT *, unnest(products) AS product FROM source_a)
    JOIN (SELECT id, unnest(times) AS wait FROM source_a) USING (id)
    JOIN (SELECT id, unnest(prices) AS price FROM source_a) USING (id)
    WHERE product.product_id IS NOT DISTINCT FROM wait.product_id
        AND product.product_id IS NOT DISTINCT FROM price.product_id
),
new_quotes_a AS (
    SELECT id, {POLL_TIME_SQL} AS record_time, city, product_id,
        coalesce(canonical, display_name) AS display_name, (low_estimate + high_estimate) / 2 AS avg_price_est,
        duration AS trip_duration, distance AS trip_distance, surge_multiplier, estimate_x AS pickup_estimate,
        coalesce(price_details_service_fees[1].fee, 0) AS service_fees,
        coalesce(price_details_service_fees[1].name, 'None') AS service_fees_type
    FROM flat_a LEFT JOIN product_spellings ON display_name = spelling
)"""

FLAT_B_CTE = f"""
complete_b AS (SELECT * FROM source_b WHERE len(cost) > 0 AND len(eta) > 0 AND len(ridetypes) > 0),
offers AS (
    SELECT c.id, unnest(c.item), d.item.drivers, e.item.eta_seconds
    FROM (SELECT id, coalesce(len(drivers), 0) = 0 AS no_cars, unnest(cost) AS item FROM complete_b) c
    LEFT JOIN (SELECT id, unnest(drivers) AS item FROM complete_b) d
        ON c.id = d.id AND c.item.ride_type IS NOT DISTINCT FROM d.item.ride_type
    JOIN (SELECT id, unnest(eta) AS item FROM complete_b) e
        ON c.id = e.id AND c.item.ride_type IS NOT DISTINCT FROM e.item.ride_type
        AND c.item.display_name IS NOT DISTINCT FROM e.item.display_name
    WHERE no_cars OR d.id IS NOT NULL
),
tariffs AS (SELECT id, unnest(ridetypes, recursive := true) FROM complete_b),
new_quotes_b AS (
    SELECT p.id, {POLL_TIME_SQL} AS record_time, city, coalesce(o.ride_type, t.ride_type) AS ride_type,
        (estimated_cost_cents_min + estimated_cost_cents_max) / 200 AS avg_est_price,
        estimated_cost_cents_min, estimated_cost_cents_max, estimated_distance_miles,
        estimated_duration_seconds, eta_seconds, base_charge, cost_minimum, cost_per_mile, cost_per_minute,
        cancel_penalty_amount, o.drivers, coalesce(len(o.drivers), 0) AS num_drivers, primetime_percentage,
        seats, trust_and_service, coalesce(o.currency, t.currency) AS currency, {_PLACE}, image_url
    FROM offers o
    FULL JOIN tariffs t ON o.id = t.id AND o.ride_type IS NOT DISTINCT FROM t.ride_type
        AND o.display_name IS NOT DISTINCT FROM t.display_name AND o.currency IS NOT DISTINCT FROM t.currency
    JOIN complete_b p ON p.id = coalesce(o.id, t.id)
)"""

PARSED_EXPORTS_CTE = f"""{DOCUMENTS_CTE},
source_a AS (SELECT line_id AS id, * FROM documents_a), {FLAT_A_CTE},
source_b AS (SELECT line_id AS id, * FROM documents_b), {FLAT_B_CTE}"""

LIST_LENGTHS_SQL = {
    code: ", ".join(
        f"coalesce(len({array_col}), 0) AS {alias}"
        for array_col, alias in zip(
            provider.required_lists, ("n_products", "n_waits", "n_prices")
        )
    )
    for code, provider in PROVIDERS.items()
}


def export_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both providers' polls for the current week as JSON Lines and summarize each exported poll."""
    output_dir = new_scratch_path(spark, "export")

    def run_export(provider: Provider) -> DataFrame:
        export = export_polls(
            read_polls(spark, data_dir, provider), provider, RUNNING_WEEK, output_dir
        )
        return export.read().select(
            "poll_id", "city", "record_time", *list_lengths(provider)
        )

    return union_providers(
        run_concurrently(
            spark, [partial(run_export, provider) for provider in PROVIDERS.values()]
        )
    )


EXPORT_WEEK_SQL = " UNION ALL ".join(
    f"""SELECT '{code}' AS provider, poll_id, city, record_time, {lengths_sql}
    FROM polls_{code} WHERE {IN_RUNNING_WEEK_SQL}"""
    for code, lengths_sql in LIST_LENGTHS_SQL.items()
)


def parse_exports_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and flatten provider A's export lines into one row per poll and product."""
    return parse.parse_exports(
        read_table(spark, data_dir, "export_lines"), A, new_scratch_path(spark, "parse")
    ).rows


PARSE_EXPORTS_A_SQL = f"""
WITH {PARSED_EXPORTS_CTE}
SELECT line_id, tag, flat_a.* EXCLUDE (id) FROM flat_a JOIN objects ON id = line_id"""


def parse_exports_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse provider B's export lines into quotes."""
    return parse.parse_exports(
        read_table(spark, data_dir, "export_lines"), B, new_scratch_path(spark, "parse")
    ).rows


PARSE_EXPORTS_B_SQL = f"""
WITH {PARSED_EXPORTS_CTE}
SELECT line_id, tag, new_quotes_b.* EXCLUDE (id) FROM new_quotes_b JOIN objects ON id = line_id"""


def clean_extracts_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean provider A's CSV extract lines and convert them to quotes."""
    lines = read_table(spark, data_dir, "extract_lines")
    return parse.clean_extracts(
        lines, read_spellings(spark, data_dir), new_scratch_path(spark, "clean")
    ).rows


CLEAN_EXTRACTS_A_SQL = """
WITH texts AS (
    SELECT line_id, regexp_extract(file_name, '_([^_]*)[.]csv', 1) AS tag,
        [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS t
    FROM extract_lines WHERE line <> '' AND line NOT LIKE 'capacity,city,%'
),
fields AS (
    SELECT *, [try_cast(field AS DOUBLE) FOR field IN t] AS n,
        regexp_extract(t[20], '^.{u.fee.: ([^,]+), u.name.: u.(.*?).}', ['fee', 'name']) AS first_fee
    FROM texts WHERE len(t) <= 29
)
SELECT line_id, tag, make_timestamp(CAST(round(n[22] * 1e6) AS BIGINT)) AS record_time, t[2] AS city,
    coalesce(canonical, t[4]) AS display_name, t[8] AS price_estimate, n[11] AS low_estimate,
    (n[11] + n[9]) / 2 AS avg_price_est, n[9] AS high_estimate, CAST(n[6] AS BIGINT) AS trip_duration,
    n[5] AS trip_distance, n[29] AS surge_multiplier, n[12] AS surge_minimum_price,
    CAST(n[7] AS BIGINT) AS pickup_estimate, CAST(n[1] AS INT) AS capacity, n[13] AS base_price,
    n[19] AS base_minimum_price, n[16] AS cost_per_minute, n[15] AS cost_per_distance, t[18] AS distance_unit,
    n[14] AS cancellation_fee, t[17] AS currency_code,
    coalesce(try_cast(first_fee.fee AS DOUBLE), 0) AS service_fees,
    coalesce(nullif(first_fee.name, ''), 'None') AS service_fees_type, t[10] AS image, t[3] AS description,
    n[24] AS start_latitude, n[25] AS start_longitude, n[27] AS stop_latitude, n[28] AS stop_longitude,
    t[23] AS start_address, t[26] AS stop_address, t[21] AS product_id
FROM fields LEFT JOIN product_spellings ON t[4] = spelling"""


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge provider A's history and latest extract via CSV files, without deduplicating."""
    extract = read_table(spark, data_dir, "quotes_a_new")
    return merge_to_csv(
        read_quotes(spark, data_dir), extract, new_scratch_path(spark, "merge")
    )


MERGE_EXTRACTS_SQL = (
    "SELECT * FROM quotes_a UNION ALL BY NAME SELECT * FROM quotes_a_new"
)


def upsert_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest extract into provider A's history and return the deduplicated quotes."""
    history = DeduplicatedHistory(spark, new_scratch_path(spark, "upsert"))
    history.upsert(read_quotes(spark, data_dir), "initial")
    history.upsert(read_table(spark, data_dir, "quotes_a_new"), "newest")
    return history.read()


UPSERT_EXTRACT_SQL = f"""
SELECT * EXCLUDE (is_new)
FROM (SELECT *, false AS is_new FROM quotes_a UNION ALL SELECT *, true FROM quotes_a_new)
WHERE record_time IS NOT NULL AND city IS NOT NULL AND product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY record_time, city, product_id
    ORDER BY is_new DESC, {", ".join(f"{name} DESC NULLS LAST" for name in A.quote_schema.names)}
)"""


def _refresh_history(
    spark: SparkSession, data_dir: str, provider: Provider
) -> QuoteHistory:
    history = QuoteHistory(spark, provider, new_scratch_path(spark, "history"))
    history.add(read_quotes(spark, data_dir, provider), "initial")
    history.refresh(
        read_polls(spark, data_dir, provider),
        read_spellings(spark, data_dir),
        RUNNING_WEEK,
    )
    return history


def weekly_refresh_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current week's polls to provider A's history and return a daily summary."""
    return _refresh_history(spark, data_dir, A).daily_report(
        RUNNING_WEEK,
        mean_price="avg_price_est",
        mean_pickup="pickup_estimate",
        mean_fee="service_fees",
    )


WEEKLY_REFRESH_A_SQL = f"""
WITH source_a AS (SELECT poll_id AS id, * FROM polls_a WHERE {IN_RUNNING_WEEK_SQL}), {FLAT_A_CTE}
SELECT CAST(record_time AS DATE) AS record_date, city, display_name, count(*) AS n_rows, count(id) AS n_added,
    max(record_time) AS last_time, avg(avg_price_est) AS mean_price, avg(pickup_estimate) AS mean_pickup,
    avg(service_fees) AS mean_fee
FROM (SELECT * FROM quotes_a UNION ALL BY NAME SELECT * FROM new_quotes_a)
WHERE record_time IS NOT NULL AND city IS NOT NULL AND display_name IS NOT NULL
GROUP BY ALL"""


def weekly_refresh_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current week's polls to provider B's history and return a daily summary."""
    return _refresh_history(spark, data_dir, B).daily_report(
        RUNNING_WEEK,
        mean_price="avg_est_price",
        mean_eta="eta_seconds",
        mean_drivers="num_drivers",
    )


WEEKLY_REFRESH_B_SQL = f"""
WITH source_b AS (SELECT poll_id AS id, * FROM polls_b WHERE {IN_RUNNING_WEEK_SQL}), {FLAT_B_CTE}
SELECT CAST(record_time AS DATE) AS record_date, city, ride_type, count(*) AS n_rows, count(id) AS n_added,
    max(record_time) AS last_time, avg(avg_est_price) AS mean_price, avg(eta_seconds) AS mean_eta,
    avg(num_drivers) AS mean_drivers
FROM (SELECT * FROM quotes_b UNION ALL BY NAME SELECT * FROM new_quotes_b)
WHERE ride_type IS NOT NULL
GROUP BY ALL"""
