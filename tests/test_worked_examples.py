"""Test queries on small synthetic inputs against hand-computed results, as a check independent of their SQL."""

from datetime import UTC, date, datetime

import pytest

from pricecast.plans.catalogue import QUERIES
from pricecast.sources.inputs import TABLE_SCHEMAS
from tests.builders import (
    ROUTE_FIELDS,
    make_document_a,
    make_quote,
    make_polls,
    collect_sorted_tuples,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2020, 12, day) for day in (21, 22, 23))


def make_weather_doc(day: date, n_hours: int, has_daily: bool = True) -> dict:
    """Build a one-day weather document for a city where local midnight is 05:00 UTC."""
    midnight = int(datetime(day.year, day.month, day.day, 5, tzinfo=UTC).timestamp())
    hourly_records = [
        {"time": midnight + 3600 * hour, "temperature": float(hour)}
        for hour in range(n_hours)
    ]
    daily = {"data": [{"time": midnight, "summary": "fair"}]} if has_daily else None
    return {
        "weather_id": day.day,
        "city": "elm",
        "daily": daily,
        "hourly": {"data": hourly_records},
    }


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    base_forecast = {
        "record_time": datetime(2021, 2, 8),
        "provider": "a",
        "city": "elm",
        "product": "orvoGO",
    }
    misspelt_products = [
        {
            "product_id": "p",
            "display_name": "ORVO GO",
            "low_estimate": 30.0,
            "high_estimate": 30.0,
        }
    ]
    tables = dict.fromkeys(TABLE_SCHEMAS, []) | {
        # The hourly prices are 15 at 07:00 and 30 at 10:00 on Monday, and 19 at 07:00 a week later.
        "quotes_a": [
            make_quote(0, 10.0),
            make_quote(0.5, 20.0, trip_duration=0),
            make_quote(3, 30.0),
            make_quote(168, 19.0),
        ],
        "weather_docs": [
            make_weather_doc(MONDAY, 24),
            make_weather_doc(MONDAY, 24),
            make_weather_doc(TUESDAY, 23),
            make_weather_doc(WEDNESDAY, 2, False),
        ],
        "routes": [{"city": "elm", "city_name": "Ëlm", **ROUTE_FIELDS}],
        "polls_a": make_polls(
            [make_document_a(price=10), make_document_a(prices=misspelt_products)]
        ),
        "product_spellings": [{"spelling": "ORVO GO", "canonical": "orvoGO"}],
        "published_forecasts": [
            base_forecast | {"model": name, "y_forecast": y}
            for name, y in [("forest", 23.0), ("ridge", 19.0)]
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **tables)
    return lambda name: QUERIES[name](spark, data_dir)


def test_organize_weather_fans_out_duplicate_days_and_keeps_incomplete_days(result):
    weather_df = result("organize_weather")
    daily_counts_df = weather_df.groupBy("date", "daily_summary").count()
    assert collect_sorted_tuples(daily_counts_df, "*") == [
        (MONDAY, "fair", 96),
        (TUESDAY, "fair", 23),
        (WEDNESDAY, None, 2),
    ]
    assert weather_df.filter("hour(hourly_time) != hourly_temperature").isEmpty()


def test_weather_request_plan_flags_day_without_summary_as_missing(result):
    plan = collect_sorted_tuples(
        result("weather_request_plan"), "date", "n_docs", "missing"
    )
    assert len(plan) == 56 and plan[:3] == [
        (MONDAY, 2, False),
        (TUESDAY, 1, False),
        (WEDNESDAY, 0, True),
    ]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("collection_gaps", "n_hours", [(2,), (164,)]),
        ("seasonal_naive_backtest", "n_hours n_scored mse bias", [(1, 1, 16, 4)]),
        (
            "half_split_baseline",
            "n_train n_test prediction in_sample_mse out_of_sample_mse",
            [(1, 2, 15, 0, 120.5)],
        ),
        (
            "hourly_price_band",
            "hour mean_price band_high",
            [(7, 15, 15 + 50**0.5), (7, 19, None), (10, 30, None)],
        ),
        (
            "hour_profile_city",
            "day_type hour n_quotes mean_price",
            [("weekday", 7, 3, 49 / 3), ("weekday", 10, 1, 30)],
        ),
        (
            "hour_profile_week",
            "hour monday tuesday",
            [(7, 15, None), (7, 19, None), (10, 30, None)],
        ),
        (
            "price_per_minute_profile",
            "hour n_quotes price_per_minute",
            [(7, 2, 0.725), (10, 1, 1.5)],
        ),
        (
            "city_trip_averages",
            "n_quotes trip_minutes avg_price_per_min",
            [(4, 15, 19.75 / 15)],
        ),
        (
            "forecast_leaderboard",
            "model mse bias position",
            [("forest", 9, -3, 2), ("ridge", 1, 1, 1)],
        ),
        (
            "product_name_counts",
            "stage display_name n_quotes position",
            [
                ("canonical", "orvoGO", 2, 1),
                ("raw", "ORVO GO", 1, 1),
                ("raw", "orvoGO", 1, 2),
            ],
        ),
    ],
)
def test_query_matches_hand_computed_results(result, name, columns, expected):
    assert collect_sorted_tuples(result(name), *columns.split()) == [
        pytest.approx(row) for row in expected
    ]
