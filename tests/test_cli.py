"""End-to-end CLI tests, with each job reading the previous job's output."""

import json

import pytest

from pricecast import cli
from pricecast.jobs.analysis import SERIES_ANALYSES
from pricecast.jobs.history import DeduplicatedHistory, QuoteHistory
from pricecast.plans import serving
from pricecast.providers import A, B
from pricecast.sources.formats import CSV
from pricecast.sources.inputs import read_location
from pricecast.sources.outputs import OutputTable
from pricecast.streaming.documents import DocumentStore
from tests.builders import (
    make_document_a,
    make_document_b,
    generate_market_quotes,
    make_quote,
    make_polls,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql

WEEK_ARGS = "--start 2021-02-08 --end 2021-02-15"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(command_line):
        cli.main(command_line.split())
        return capsys.readouterr().out.strip()

    return run_command


def test_export_parse_clean_and_append_match_weekly_refresh(
    spark, run, tiny_dir, tmp_path
):
    polls_path = f"{tiny_dir}/polls_a.parquet"
    spellings_arg = f"--spellings {tiny_dir}/product_spellings.parquet"
    export_path = run(
        f"export --provider a --input {polls_path} {WEEK_ARGS} --output {tmp_path}"
    )
    run(
        f"parse --provider a --files {export_path} --file-name a1_20210208.json --output {tmp_path}"
    )
    run(f"clean-parsed --input {tmp_path}/parsed_a {spellings_arg} --output {tmp_path}")
    run(
        f"append --provider a --input {tmp_path}/cleaned_a --label 20210208-20210215 --history {tmp_path}/steps"
    )
    run(
        f"refresh --provider a --input {polls_path} {spellings_arg} {WEEK_ARGS} --history {tmp_path}/direct"
    )
    stepwise_df, refreshed_df = (
        QuoteHistory(spark, A, f"{tmp_path}/{name}").table.read()
        for name in ("steps", "direct")
    )
    assert refreshed_df.count() > 100
    assert_same_rows(stepwise_df.toArrow(), refreshed_df.toArrow())


def test_upsert_and_merge_exclude_rejected_rows(spark, run, tmp_path):
    # Synthetic input: one valid line and one with too many fields.
    (tmp_path / "a1_data_01.csv").write_text(
        "4,elm" + "," * 19 + "p,1606115101.5\n" + "," * 40 + "\n"
    )
    assert "too_many_fields" in run(
        f"clean --files {tmp_path}/*.csv --output {tmp_path}"
    )
    run(f"upsert --input {tmp_path}/cleaned_a --label first --history {tmp_path}")
    run(
        f"merge --provider a --history {tmp_path}/corrected_a --input {tmp_path}/cleaned_a --output {tmp_path}"
    )
    assert collect_sorted_tuples(
        DeduplicatedHistory(spark, str(tmp_path)).read(), "city", "product_id"
    ) == [("elm", "p")]
    assert collect_sorted_tuples(
        read_location(spark, f"{tmp_path}/merged", A.quote_schema, CSV), "capacity"
    ) == [(4,), (4,)]


def test_live_job_publishes_forecast_overlay(spark, run, tiny_dir, tmp_path):
    tables = {
        "polls-a": "polls_a",
        "polls-b": "polls_b",
        "spellings": "product_spellings",
        "forecasts": "published_forecasts",
        "routes": "routes",
    }
    input_args = " ".join(
        f"--{option} {tiny_dir}/{table}.parquet" for option, table in tables.items()
    )
    run(f"live {input_args} {WEEK_ARGS} --output {tmp_path}")
    overlay_df = OutputTable(spark, f"{tmp_path}/overlay").read()
    assert_same_rows(
        overlay_df.toArrow(), run_sql(serving.FORECAST_OVERLAY_SQL, tiny_dir)
    )


def test_streams_text_files_into_document_store(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "b1_01.json").write_text(json.dumps(make_document_b()) + "\n")
    run(f"stream-documents --input {tmp_path}/inbox --output {tmp_path}/store")
    assert collect_sorted_tuples(
        DocumentStore(spark, f"{tmp_path}/store").documents(B), "city"
    ) == [("elm",)]


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("weather --input {data}/weather_docs.parquet", "weather"),
        (
            "arima --provider b --input {data}/quotes_b.parquet --mid-week",
            "forecasts/arima",
        ),
        ("query --name city_products --data {data}", "city_products"),
        ("stream-quotes --input {data}/polls_a.parquet", "quotes"),
        ("stream-hours --provider b --input {data}/polls_b.parquet", "hourly_prices"),
        ("stream-board --provider b --input {data}/polls_b.parquet", "board"),
        (
            "stream-closed-hours --provider a --input {data}/polls_a.parquet",
            "closed_hours",
        ),
        (
            "stream-tracking --provider a --input {data}/polls_a.parquet "
            "--forecasts {data}/published_forecasts.parquet",
            "tracked_hours",
        ),
    ],
)
def test_command_writes_non_empty_output(
    spark, run, tiny_dir, tmp_path, command, result
):
    run(f"{command.format(data=tiny_dir)} --output {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/{result}").count() > 0


def test_processes_backlog_in_micro_batches(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("b1_01.json", "b2_01.json"):
        (tmp_path / "inbox" / name).write_text(json.dumps(make_document_b()) + "\n")
    run(
        f"stream-documents --input {tmp_path}/inbox --output {tmp_path}/store --batch-bytes 1"
    )
    assert len(list(tmp_path.glob("store/checkpoints/documents/commits/[0-9]*"))) == 2
    assert DocumentStore(spark, f"{tmp_path}/store").documents(B).count() == 2


def test_lookup_prints_same_output_for_parquet_and_csv(run, awkward_dir, tmp_path):
    forecasts_path = f"{awkward_dir}/published_forecasts.parquet"
    lookup_args = "--city elm --product orvoGO --weekday Monday"
    run(f"forecast-files --forecasts {forecasts_path} --output {tmp_path}")
    outputs = {
        run(
            f"lookup --forecasts {path} {lookup_args} --routes {awkward_dir}/routes.parquet"
        )
        for path in (forecasts_path, tmp_path)
    }
    assert len(outputs) == 1 and all(
        substring in min(outputs) for substring in ("10.38", "Cheapest", "City")
    )


def test_analysis_applies_quote_filters(spark, run, tmp_path):
    data_dir = write_tables(tmp_path, quotes_a=generate_market_quotes(n_weeks=2))
    analyses = list(SERIES_ANALYSES)
    filter_args = f"--provider a --input {data_dir}/quotes_a.parquet --cities ash --products orvoMAX --first 2020-12-22"
    run(f"analyse {filter_args} --series {' '.join(analyses)} --output {tmp_path}/out")
    for table in ["profiles", "curves", *analyses]:
        assert set(
            collect_sorted_tuples(
                spark.read.parquet(f"{tmp_path}/out/{table}"), "city", "display_name"
            )
        ) == {("ash", "orvoMAX")}
    head_output = run(f"head {filter_args} --columns 1 3")
    assert head_output.count("orvoMAX") == 5 and "record_time" not in head_output


def test_cycle_forecasts_from_merged_week_and_compare_does_not_refit(
    spark, run, tmp_path
):
    last_week = [make_quote(6 * 168 + hour, 20.0) for hour in range(8)]
    data_dir = write_tables(
        tmp_path,
        quotes_a=[make_quote(0, 99.0), *last_week[:4]],
        quotes_a_new=last_week[2:],
        polls_a=[],
    )
    common_args = (
        f"--provider a --polls {data_dir}/polls_a.parquet --output {data_dir}/out"
    )
    run(
        f"cycle --history {data_dir}/quotes_a.parquet --input {data_dir}/quotes_a_new.parquet {common_args}"
    )
    write_tables(tmp_path, polls_a=make_polls([make_document_a(price=23)]))
    run(f"compare {common_args}")
    comparison_df = OutputTable(spark, f"{data_dir}/out/comparison").read()
    assert collect_sorted_tuples(
        comparison_df, "weekofyear", "y_forecast", "actual", "residual"
    ) == [*[(6, 20, None, None)] * 7, (6, 20, 23, 3)]
    assert OutputTable(spark, f"{data_dir}/out/history").read().count() == 11
    assert OutputTable(spark, f"{data_dir}/out/forecasts/forest").latest_version() == 0


def test_end_before_start_is_usage_error(run):
    with pytest.raises(SystemExit):
        run(
            "export --provider a --input in --start 2021-02-15 --end 2021-02-08 --output out"
        )
