"""Builders for small test inputs. All cities, products and prices are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricecast.sources.inputs import TABLE_SCHEMAS

# Monday 00:00 in the reporting time zone, expressed in UTC. Starts ISO weeks 52, 53, 1, 2, ...
FIRST_MONDAY = datetime(2020, 12, 21, 7)
# Start of the current reporting week, in epoch seconds.
WEEK_START = datetime(2021, 2, 8, 7, tzinfo=UTC).timestamp()
ROUTE_FIELDS = {
    "start_address": '1 "Quay" Road, Ëlm',
    "stop_address": "Elm Airfield",
    "start_latitude": 1.5,
    "start_longitude": 2.5,
    "stop_latitude": 3.5,
    "stop_longitude": 4.5,
}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given Spark schema, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_lines(file_name: str, lines: Iterable[str], first_id: int = 0) -> list[dict]:
    return [
        {"line_id": first_id + i, "file_name": file_name, "line": line}
        for i, line in enumerate(lines)
    ]


def make_document_a(
    record_time: float = WEEK_START,
    city: str = "elm",
    price: float | None = 20,
    **overrides: object,
) -> dict:
    low, high = (None, None) if price is None else (price - 2.0, price + 2.0)
    details = {
        "base": 1.0,
        "service_fees": [
            {"name": "Booking", "fee": 1.25},
            {"name": "Toll", "fee": 3.0},
        ],
    }
    return {
        "city": city,
        "record_time": record_time,
        **ROUTE_FIELDS,
        "products": [
            {
                "product_id": "p",
                "display_name": "orvoGO",
                "capacity": 4,
                "price_details": details,
            }
        ],
        "times": [{"product_id": "p", "estimate": 120}],
        "prices": [
            {
                "product_id": "p",
                "display_name": "orvoGO",
                "low_estimate": low,
                "high_estimate": high,
            }
        ],
        **overrides,
    }


def make_document_b(
    record_time: float = WEEK_START,
    city: str = "elm",
    price: float | None = 20,
    **overrides: object,
) -> dict:
    ride = {"ride_type": "pell", "display_name": "Pell"}
    cents = price and round(price * 100)
    return {
        "city": city,
        "record_time": record_time,
        **ROUTE_FIELDS,
        "cost": [
            {
                **ride,
                "currency": "USD",
                "estimated_cost_cents_min": cents,
                "estimated_cost_cents_max": cents,
            }
        ],
        "drivers": [
            {
                "ride_type": "pell",
                "drivers": [
                    {"locations": [{"lat": 1.0, "lng": 2.0}]},
                    {"locations": []},
                ],
            }
        ],
        "eta": [{**ride, "eta_seconds": 60}],
        "ridetypes": [
            {
                **ride,
                "seats": 4,
                "pricing_details": {"currency": "USD", "base_charge": 150},
            }
        ],
        **overrides,
    }


def make_polls(documents: Iterable[dict], first_id: int = 0) -> list[dict]:
    """Build poll rows with sequential IDs. ``stored_at`` defaults to one second after ``record_time``."""
    return [
        {
            "poll_id": first_id + i,
            "stored_at": datetime(1970, 1, 1)
            + timedelta(seconds=document["record_time"] + 1),
            **document,
        }
        for i, document in enumerate(documents)
    ]


def make_quote(
    hours: float,
    price: float | None,
    city: str | None = "elm",
    product: str | None = "orvoGO",
    **overrides,
) -> dict:
    """Build a complete provider A quote recorded ``hours`` after ``FIRST_MONDAY``."""
    return {
        "record_time": FIRST_MONDAY + timedelta(hours=hours),
        "city": city,
        "display_name": product,
        "product_id": product,
        "avg_price_est": price,
        "trip_duration": 1200,
        "trip_distance": 10.0,
        "pickup_estimate": 180,
        "surge_multiplier": 1.0,
        **overrides,
    }


def generate_market_quotes(n_weeks: int = 4, seed: int = 0) -> list[dict]:
    """Generate provider A quotes from a fare formula, with missing hours, a late-launching city and a flat fare."""
    rng, quotes = np.random.default_rng(seed), []
    for city, miles, launch_hour in [
        ("ash", 8.0, 0),
        ("elm", 14.0, 0),
        ("oak", 22.0, 0),
        ("yew", 11.0, 200),
    ]:
        for product, rate in [("orvoGO", 1.0), ("orvoMAX", 1.7), ("orvoPEAK", 0.0)]:
            for hour in np.flatnonzero(rng.random(n_weeks * 168) < 0.3).tolist():
                seconds = int(miles * rng.uniform(70, 140))
                surge = float(rng.choice([1, 1, 1, 1.25, 1.5]))
                fare = (
                    rate * (2 + miles + seconds / 300) * surge + rng.normal(0, 0.3)
                    if rate
                    else 35.1
                )
                trip = {
                    "trip_duration": seconds,
                    "trip_distance": miles,
                    "surge_multiplier": surge,
                }
                if hour >= launch_hour:
                    quotes.append(
                        make_quote(
                            hour,
                            fare,
                            city,
                            product,
                            pickup_estimate=int(rng.integers(60, 600)),
                            **trip,
                        )
                    )
    return quotes
