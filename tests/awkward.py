"""Edge-case input tables for tests. All data, including the malformed lines, is synthetic."""

import json
from datetime import datetime, timedelta

from pricecast.operators.extracts import EXTRACT_HEADER
from pricecast.providers import B
from tests.builders import (
    FIRST_MONDAY,
    ROUTE_FIELDS,
    WEEK_START,
    make_document_a,
    make_document_b,
    make_lines,
    generate_market_quotes,
    make_quote,
    make_polls,
)

_SECONDS_PER_WEEK = 7 * 86400
_DST_GAP_HOUR = (datetime(2021, 3, 14, 2, 30) - FIRST_MONDAY) / timedelta(hours=1)


def build_edge_case_tables() -> dict[str, list[dict]]:
    documents_a = _documents_a()
    documents_b = _documents_b()
    misspelled = json.dumps(make_document_a(), ensure_ascii=False).replace(
        '"products"', '"products:"'
    )
    malformed_lines = [
        "",
        "connection reset",
        json.dumps(make_document_a())[:90],
        "{}",
        "[]",
        "null",
    ]
    return {
        "routes": [
            {"city": "elm", "city_name": "Ëlm", **ROUTE_FIELDS},
            {
                "city": "Elm",
                "city_name": "Twin",
                **ROUTE_FIELDS,
                "stop_address": "elsewhere",
            },
            {"city": "oak", "city_name": "Oak", **ROUTE_FIELDS, "stop_latitude": 9.0},
        ],
        "product_spellings": [
            {"spelling": "GO", "canonical": "orvoGO"},
            {"spelling": "go", "canonical": "GO"},
        ],
        "polls_a": make_polls(documents_a),
        "polls_b": make_polls(
            [
                *documents_b,
                {**make_document_b(price=99), "stored_at": datetime(2021, 2, 8, 10)},
            ]
        ),
        "export_lines": [
            *make_lines(
                "a1_0207.json",
                [
                    *map(json.dumps, documents_a),
                    misspelled,
                    misspelled,
                    *malformed_lines,
                ],
            ),
            *make_lines(
                "b1_0207.json",
                [*map(json.dumps, documents_b), *malformed_lines],
                first_id=100,
            ),
            *make_lines("c1_0207.json", [json.dumps(make_document_a())], first_id=200),
        ],
        "extract_lines": make_lines("a1_data_0123.csv", _extract_lines()),
        "quotes_a": _quotes_a(),
        "quotes_a_new": [
            make_quote(1, None),
            make_quote(1, 5.0, image="x"),
            make_quote(900, 7.0),
            make_quote(2, 7.0, city=None),
            {},
        ],
        "quotes_b": _quotes_b(),
        "weather_docs": _weather_docs(),
        "published_forecasts": _forecasts(),
    }


def _documents_a() -> list[dict]:
    duplicate_id_prices = [
        {
            "product_id": "p",
            "display_name": name,
            "low_estimate": 1.0,
            "high_estimate": 2.0,
        }
        for name in "Éé"
    ]
    null_id_entries = [{"product_id": None}]
    return [
        *[
            make_document_a(WEEK_START + seconds)
            for seconds in (
                -0.000001,
                0,
                0,
                3599.999999,
                _SECONDS_PER_WEEK,
                _SECONDS_PER_WEEK + 0.000001,
            )
        ],
        make_document_a(WEEK_START + 1, price=None),
        make_document_a(WEEK_START + 2, prices=duplicate_id_prices),
        make_document_a(
            WEEK_START + 3,
            prices=[
                {**duplicate_id_prices[0], "display_name": name}
                for name in ("GO", "go", "GO ", "")
            ],
        ),
        make_document_a(
            WEEK_START + 4,
            products=null_id_entries,
            times=null_id_entries,
            prices=null_id_entries,
        ),
        make_document_a(WEEK_START + 5, times=[{"product_id": "other"}]),
        make_document_a(WEEK_START + 6, times=None),
        make_document_a(city="oak", products=[]),
        make_document_a(city="Elm"),
        make_document_a(city="nowhere", price=None),
    ]


def _documents_b() -> list[dict]:
    default_document = make_document_b()
    return [
        *[
            make_document_b(WEEK_START + seconds, price=10 + seconds / 3600)
            for seconds in (-1, 0, 0, 3600, 7200, 14400)
        ],
        make_document_b(drivers=None),
        make_document_b(drivers=[{"ride_type": "pell_six", "drivers": []}]),
        make_document_b(
            drivers=[{"ride_type": "pell"}] * 2, eta=default_document["eta"] * 2
        ),
        make_document_b(
            price=None, cost=[{"ride_type": "pell", "display_name": "Pell"}]
        ),
        make_document_b(cost=[{}], drivers=[{}], eta=[{}], ridetypes=[{}]),
        make_document_b(city="oak", eta=[]),
    ]


def _extract_lines() -> list[str]:
    fees = '''"[{u'fee': 0.75, u'name': u""Rider's levy""}, {u'fee': 1.6, u'name': u'Booking'}]"'''
    partial_line = f'4,elm," roomy, ""quiet"" ",GO,9.5,240.0,unknown,$8-9,9,,8,5,1,5,1,1,USD,mile,5,{fees},p,1606115101.765209'
    full_line = partial_line + ",here,1,2,there,3,4,1.0"
    return [
        EXTRACT_HEADER,
        full_line,
        full_line,
        "",
        full_line + ",",
        full_line + ",1,2",
        partial_line,
        "4",
        full_line.replace(fees, "see sheet"),
    ]


def _quotes_a() -> list[dict]:
    return [
        *generate_market_quotes(),
        *[make_quote(1, 12.0, description=' a,"b"\r\n', price_estimate="")] * 40,
        *[make_quote(hour, 0.0, "free", trip_duration=0) for hour in range(3)],
        *[make_quote(5, 9.0, city) for city in ("Elm", "elm ", "", "😀", "ｚ", None)],
        make_quote(_DST_GAP_HOUR, 30.0),
        make_quote(_DST_GAP_HOUR + 7, 31.0),
        *[make_quote(hour, None, product="orvoCAB") for hour in (0, 9)],
        make_quote(3, 8.0, product=None),
        make_quote(4, 8.0, "untimed", trip_duration=None),
        {},
    ]


def _quotes_b() -> list[dict]:
    surcharges = ["25%", "n/a", None, "0%", "7.5%", "-5%", "100%"]
    return [
        {
            **dict.fromkeys(B.features, 2),
            **ROUTE_FIELDS,
            "record_time": FIRST_MONDAY + timedelta(hours=5 * n),
            "city": "elm" if n % 3 else "oak",
            "ride_type": "pell" if n % 11 else None,
            "avg_est_price": 12.0 + n % 7 if n % 13 else None,
            "primetime_percentage": surcharges[n % 7],
        }
        for n in range(120)
    ]


def _weather_docs() -> list[dict]:
    def make_doc(
        city: str, day_offset: int, snowfall: float | None, n_hours: int = 24
    ) -> dict:
        midnight = (
            int((FIRST_MONDAY - datetime(1970, 1, 1)).total_seconds())
            + day_offset * 86400
            - 7200
        )
        hours = [
            {
                "time": midnight + 3600 * h,
                "precip_accumulation": snowfall,
                "pressure": 1000.1,
                "temperature": h % 5 * 1.0,
            }
            for h in range(n_hours)
        ]
        return {
            "city": city,
            "daily": {"data": [{"time": midnight}]},
            "hourly": {"data": [*hours, {}]},
        }

    documents = [
        *[
            make_doc("elm", 0, None),
            make_doc("elm", 1, 0.5),
            make_doc("elm", 1, 0.5),
            make_doc("elm", 2, 0.5),
            make_doc("elm", 3, None, 0),
        ],
        *[
            make_doc("free", 0, None),
            {**make_doc("oak", 0, None), "daily": None},
            {"city": "oak"},
            {"city": "nowhere"},
        ],
    ]
    return [{"weather_id": n, **document} for n, document in enumerate(documents)]


def _forecasts() -> list[dict]:
    return [
        {
            "record_time": datetime(2021, 2, 8) + timedelta(hours=hour),
            "provider": provider,
            "model": model,
            "city": city,
            "product": product,
            "y_forecast": price,
        }
        for provider, product in [
            ("a", "orvoGO"),
            ("a", "ORVOGO"),
            ("a", "pell"),
            ("b", "pell"),
        ]
        for model in ("forest", "ridge")
        for city in ("elm", "nowhere")
        for hour, price in [
            (0, 10.125),
            (1, 10.375),
            (2, 10.12),
            (3, 10.125),
            (168, 9.0),
        ]
    ]
