import gzip
import json
from datetime import date, datetime

import pytest

from pricecast.functions.clock import Period
from pricecast.jobs import parse
from pricecast.jobs.analysis import AnalysisRequest, write_profiles
from pricecast.jobs.export import export_polls
from pricecast.jobs.forecast_files import ForecastFiles
from pricecast.jobs.history import DeduplicatedHistory, QuoteHistory, merge_to_csv
from pricecast.jobs.snapshot import refresh_live_prices
from pricecast.operators.extracts import EXTRACT_HEADER
from pricecast.operators.serving import look_up_forecast
from pricecast.plans.parameters import RUNNING_WEEK
from pricecast.plans.shared import read_polls
from pricecast.providers import PROVIDERS, A, B
from pricecast.sources.inputs import read_table
from pricecast.sources.outputs import OutputTable
from pricecast.sources.schemas import LINES, PUBLISHED_FORECASTS, ROUTES
from tests.builders import (
    WEEK_START,
    make_document_a,
    make_document_b,
    make_df,
    make_lines,
    make_quote,
    make_polls,
    collect_sorted_tuples,
)


def test_export_preserves_all_fields_and_overwrites_previous_export(
    spark, tiny_dir, tmp_path
):
    full_period = Period(date(2021, 1, 1), date(2022, 1, 1))
    for provider in PROVIDERS.values():
        polls = read_polls(spark, tiny_dir, provider)
        assert (
            0
            < export_polls(polls, provider, RUNNING_WEEK, str(tmp_path)).read().count()
            < polls.count()
        )
        exported = export_polls(polls, provider, full_period, str(tmp_path)).read()
        assert (
            exported.orderBy("poll_id").collect() == polls.orderBy("poll_id").collect()
        )


def test_reparsing_tag_overwrites_its_rows_and_rejects(spark, tmp_path):
    # The malformed line is synthetic.
    initial_lines = make_lines(
        "a1_01.json", [json.dumps(make_document_a(price=10)), "cut {"]
    )
    initial_lines += make_lines(
        "a1_02.json", [json.dumps(make_document_a(price=20))], first_id=2
    )
    parsed = parse.parse_exports(make_df(spark, initial_lines, LINES), A, str(tmp_path))
    assert collect_sorted_tuples(parsed.rejects, "*") == [
        (1, "01", "a1_01.json", "malformed", "cut {")
    ]

    corrected_lines = make_lines("a1_01.json", [json.dumps(make_document_a(price=11))])
    parsed = parse.parse_exports(
        make_df(spark, corrected_lines, LINES), A, str(tmp_path)
    )
    assert collect_sorted_tuples(parsed.rows, "tag", "low_estimate") == [
        ("01", 9),
        ("02", 18),
    ]
    assert parsed.rejects.isEmpty()


def test_cleaning_pads_missing_fields_and_rejects_lines_with_extra_fields(
    spark, tmp_path
):
    # Synthetic lines with incorrect field counts.
    lines = ["4,elm", "6,oak" + "," * 27, "2,ash" + "," * 28]
    cleaned = parse.clean_extracts(
        make_df(spark, make_lines("a1_data_7.csv", lines), LINES), None, str(tmp_path)
    )
    assert collect_sorted_tuples(cleaned.rows, "capacity", "city", "avg_price_est") == [
        (4, "elm", None),
        (6, "oak", None),
    ]
    assert collect_sorted_tuples(cleaned.rejects, "reason", "line") == [
        ("too_many_fields", lines[2])
    ]


def test_weekly_refresh_is_idempotent(spark, tmp_path):
    history = QuoteHistory(spark, A, str(tmp_path))
    history.add(make_df(spark, [make_quote(0, 10.0), {}], A.quote_schema), "initial")
    polls = make_polls(
        [
            make_document_a(),
            make_document_a(),
            make_document_a(times=[]),
            make_document_a(WEEK_START - 1),
        ]
    )
    for _ in range(2):
        history.refresh(make_df(spark, polls, A.poll_schema), None, RUNNING_WEEK)
    assert collect_sorted_tuples(history.read(), "avg_price_est") == [
        (None,),
        (10,),
        (20,),
        (20,),
    ]
    extract = history.read(RUNNING_WEEK.label)
    assert (extract.columns, extract.count()) == (A.quote_schema.names, 2)
    assert collect_sorted_tuples(
        history.rejects(RUNNING_WEEK).read(), "poll_id", "reason"
    ) == [(2, "missing_list")]


def test_upsert_replaces_entire_rows_and_rewrites_only_affected_weeks(spark, tmp_path):
    history = DeduplicatedHistory(spark, str(tmp_path))
    initial_quotes = [
        make_quote(0, 10.0),
        make_quote(1, 11.0),
        make_quote(1, 12.0),
        make_quote(1, None),
        make_quote(200, 13.0),
    ]
    history.upsert(make_df(spark, initial_quotes, A.quote_schema), "initial")
    unaffected_partition = history.table.current_folders()[-1]

    extract = make_df(
        spark,
        [make_quote(0, None), make_quote(400, 14.0), make_quote(2, 15.0, city=None)],
        A.quote_schema,
    )
    for _ in range(2):
        history.upsert(extract, "next")
        assert [
            price
            for _, price in collect_sorted_tuples(
                history.read(), "record_time", "avg_price_est"
            )
        ] == [None, 12, 13, 14]
    assert unaffected_partition in history.table.current_folders()
    assert collect_sorted_tuples(
        history.quarantine("next").read(), "avg_price_est"
    ) == [(15,)]


def test_late_arriving_key_is_inserted_without_rewrite_and_can_be_updated(
    spark, tmp_path
):
    history = DeduplicatedHistory(spark, str(tmp_path))
    history.upsert(make_df(spark, [make_quote(0, 10.0)], A.quote_schema), "initial")
    (first_segment,) = history.table.current_folders()
    history.upsert(make_df(spark, [make_quote(1, 11.0)], A.quote_schema), "late")
    history.upsert(make_df(spark, [make_quote(1, 5.0)], A.quote_schema), "correction")
    assert collect_sorted_tuples(history.read(), "avg_price_est") == [(5,), (10,)]
    assert first_segment in history.table.current_folders()


def test_refresh_overwrites_each_snapshot_even_with_empty_input(spark, tmp_path):
    def refresh(documents_a, documents_b):
        polls = {
            A: make_df(spark, make_polls(documents_a), A.poll_schema),
            B: make_df(spark, make_polls(documents_b), B.poll_schema),
        }
        return collect_sorted_tuples(
            refresh_live_prices(polls, None, RUNNING_WEEK, str(tmp_path)),
            "product",
            "avg_price",
        )

    assert refresh([make_document_a(price=10)], [make_document_b(price=30)]) == [
        ("orvogo", 10),
        ("pell", 30),
    ]
    assert refresh([make_document_a(price=10), make_document_a(price=20)], []) == [
        ("orvogo", 15)
    ]


def test_forecast_lookup_sorts_by_time_and_rounds_half_to_even(spark, awkward_dir):
    forecasts = read_table(spark, awkward_dir, "published_forecasts")
    routes = make_df(spark, [{"city": "elm", "city_name": "Ëlm"}], ROUTES)
    result_df = look_up_forecast(forecasts, "elm", "orvoGO", "Monday", routes=routes)
    rows = result_df.collect()
    prices = [row.Price for row in rows]
    assert result_df.columns == ["Date", "Hour", "Price", "Cheapest", "Dearest", "City"]
    assert [row[:3] for row in rows[:2]] == [
        (date(2021, 2, 8), 0, 10.12),
        (date(2021, 2, 8), 1, 10.38),
    ]
    assert {row[3:] for row in rows} == {(min(prices), max(prices), "Ëlm")}


def test_rerun_with_empty_result_overwrites_its_tag_or_extract(spark, tmp_path):
    for lines, expected_count in (
        ([EXTRACT_HEADER, "4,elm"], 1),
        ([EXTRACT_HEADER], 0),
    ):
        cleaned = parse.clean_extracts(
            make_df(spark, make_lines("a1_data_01.csv", lines), LINES),
            None,
            str(tmp_path),
        )
        assert cleaned.rows.count() + cleaned.rejects.count() == expected_count
    history = QuoteHistory(spark, A, str(tmp_path))
    quotes = make_df(spark, [make_quote(0, 5.0)], A.quote_schema)
    for label, df in (
        ("kept", quotes),
        ("week 1/2", quotes),
        ("week 1/2", quotes.limit(0)),
    ):
        history.add(df, label)
    assert collect_sorted_tuples(history.table.read(), "extract") == [("kept",)]


def test_republishing_model_preserves_other_forecast_files(spark, tmp_path):
    def make_forecast(model, price):
        return (datetime(2021, 2, 8, 5), "a", model, ' "Ë", ', "orvoGO ", price)

    files = ForecastFiles(spark, str(tmp_path))
    files.publish(
        spark.createDataFrame(
            [make_forecast("forest", 1.0), make_forecast("elastic_net", 0.1 + 0.2)],
            PUBLISHED_FORECASTS,
        )
    )
    files.publish(
        spark.createDataFrame([make_forecast("forest", 2.0)], PUBLISHED_FORECASTS)
    )
    assert collect_sorted_tuples(files.read(), "*") == [
        make_forecast("elastic_net", 0.1 + 0.2),
        make_forecast("forest", 2.0),
    ]


def test_analysis_request_aggregates_across_days_and_overwrites_only_its_partition(
    spark, tmp_path
):
    rows = [
        make_quote(0, 10.0),
        make_quote(0.5, 20.0, trip_duration=0),
        make_quote(24, 30.0),
        make_quote(48, 99.0),
        make_quote(0, 5.0, "oak"),
    ]
    quotes = make_df(spark, rows, A.quote_schema)
    output_dir = str(tmp_path)
    requests = [
        AnalysisRequest("elm", ["elm"], last=date(2020, 12, 22)),
        AnalysisRequest("oak", ["oak"]),
    ]
    assert collect_sorted_tuples(
        write_profiles(quotes, A, requests, output_dir), "*"
    ) == [
        ("elm", "elm", "orvoGO", 7, 3, 2, 20.0, pytest.approx(10), 1.0),
        ("oak", "oak", "orvoGO", 7, 1, 1, 5.0, None, 0.25),
    ]
    assert write_profiles(
        quotes, A, [AnalysisRequest("elm", ["nowhere"])], output_dir
    ).isEmpty()
    assert collect_sorted_tuples(
        OutputTable(spark, f"{output_dir}/profiles", partition_by=("request",)).read(),
        "request",
    ) == [("oak",)]


def test_merge_writes_gzipped_csv_with_headers(spark, tiny_dir, tmp_path):
    history, extract = (
        read_table(spark, tiny_dir, name) for name in ("quotes_a", "quotes_a_new")
    )
    merged_df = merge_to_csv(history, extract, str(tmp_path))
    expected_df = history.union(extract)
    assert (
        merged_df.count() == expected_df.count()
        and merged_df.exceptAll(expected_df).isEmpty()
    )
    compressed_parts = [
        path.read_bytes() for path in tmp_path.glob("merged/version=*/part-*")
    ]
    csv_texts = [gzip.decompress(content).decode() for content in compressed_parts]
    assert {text.partition("\n")[0] for text in csv_texts} == {
        ",".join(history.columns)
    }
    assert 5 * sum(map(len, compressed_parts)) < sum(map(len, csv_texts))
