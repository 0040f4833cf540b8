"""Command-line interface. Run ``python -m pricecast <job> ...`` or pass ``__main__.py`` to spark-submit."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pricecast.functions.clock import WEEKDAYS, Period, before_report_date
from pricecast.jobs import analysis, parse
from pricecast.jobs.cycle import ForecastCycle
from pricecast.jobs.export import export_polls
from pricecast.jobs.forecast import publish_arima
from pricecast.jobs.forecast_files import ForecastFiles
from pricecast.jobs.history import DeduplicatedHistory, QuoteHistory, merge_to_csv
from pricecast.jobs.model_run import run_models
from pricecast.jobs.score import load_model, publish_scores
from pricecast.jobs.snapshot import refresh_live_prices
from pricecast.jobs.weather import publish_weather
from pricecast.models.arima import Arima
from pricecast.models.evaluation import overall_mse
from pricecast.models.guess import estimate_prices
from pricecast.operators.features import FeatureFrame
from pricecast.operators.serving import look_up_forecast, union_with_actuals
from pricecast.operators.splits import holdout
from pricecast.plans.catalogue import QUERIES, describe_queries
from pricecast.providers import PROVIDERS, A, B
from pricecast.session import get_session
from pricecast.sources import filesystem, schemas
from pricecast.sources.formats import FORMATS
from pricecast.sources.inputs import (
    read_lines,
    read_location,
    stream_files,
    stream_lines,
)
from pricecast.sources.outputs import publish
from pricecast.streaming.base import wait_for
from pricecast.streaming.board import PriceBoard
from pricecast.streaming.documents import DocumentStore
from pricecast.streaming.hourly import (
    FinalizedHourlyPrices,
    ForecastTracker,
    HourlyPrices,
)
from pricecast.streaming.quotes import QuoteFeed

# An option without a default is required, unless a job marks it optional with a "?" suffix.
_OPTIONS = {
    "batch-bytes": {
        "default": None,
        "type": int,
        "help": "most input to take per batch; by default, all that is new",
    },
    "cities": {"default": (), "nargs": "+", "help": "city codes; by default, all"},
    "city": {"help": "city code"},
    "columns": {
        "default": (0, None),
        "nargs": 2,
        "type": int,
        "help": "first column, from 0, and the one after the last",
    },
    "data": {"help": "folder with one <table>.parquet per input table"},
    "end": {
        "type": date.fromisoformat,
        "help": "date on whose report-clock midnight the period ends",
    },
    "every": {
        "default": None,
        "help": "refresh interval, such as '1 hour'; without it, catch up and stop",
    },
    "family": {"default": "forest", "help": "the model whose forecast answers"},
    "file-name": {
        "default": None,
        "help": "name to give all input files, such as a1_20210208.json",
    },
    "files": {"nargs": "+", "help": "input files, folders or patterns"},
    "first": {
        "default": None,
        "type": date.fromisoformat,
        "help": "first date; by default, the earliest",
    },
    "forecasts": {
        "help": "location of the published forecasts, as Parquet or as written by forecast-files"
    },
    "format": {
        "default": "parquet",
        "choices": FORMATS,
        "help": "format of the polls, quotes or documents read",
    },
    "history": {"help": "location of the quote history"},
    "hour": {
        "type": int,
        "choices": range(24),
        "metavar": "HOUR",
        "help": "hour of day on the report clock",
    },
    "input": {"help": "location of the input"},
    "label": {"help": "name of the extract; using a name again replaces that extract"},
    "last": {
        "default": None,
        "type": date.fromisoformat,
        "help": "last date, included; by default, the latest",
    },
    "mid-week": {
        "default": False,
        "action": "store_true",
        "help": "set the unfinished last week aside",
    },
    "model": {
        "help": "location of a saved model, such as <output of a model run>/models/forest"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
    "output": {"help": "output folder"},
    "polls": {"help": "location of the provider's polls"},
    "polls-a": {"help": "location of provider A's polls"},
    "polls-b": {"help": "location of provider B's polls"},
    "product": {"help": "product name or ride type"},
    "products": {
        "default": (),
        "nargs": "+",
        "help": "product names or ride types; by default, all",
    },
    "provider": {"choices": PROVIDERS},
    "request": {
        "default": "request",
        "help": "name of the choice; using a name again replaces its tables",
    },
    "routes": {"help": "location of the routes"},
    "series": {
        "default": (),
        "nargs": "+",
        "choices": analysis.SERIES_ANALYSES,
        "help": "further analyses to write",
    },
    "spellings": {
        "default": None,
        "help": "location of provider A's product spellings",
    },
    "start": {
        "type": date.fromisoformat,
        "help": "date on whose report-clock midnight the period starts",
    },
    "until": {
        "default": None,
        "type": date.fromisoformat,
        "help": "leave out quotes from this report-clock date on",
    },
    "weekday": {"type": str.lower, "choices": WEEKDAYS},
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="pricecast", description="Ride-price ingestion, analysis and forecasting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        if command is _query:
            subparser.epilog, subparser.formatter_class = (
                describe_queries(),
                RawDescriptionHelpFormatter,
            )
        subparser.set_defaults(command=command)
        for option_spec in options:
            option = option_spec.removesuffix("?")
            is_required = option == option_spec and "default" not in _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required=is_required, **_OPTIONS[option]
            )
    args = parser.parse_args(argv)
    if "provider" in args:
        args.provider = PROVIDERS[args.provider]
    if "start" in args:
        if args.end < args.start:
            parser.error("--end is before --start")
        args.period = Period(args.start, args.end)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricecast").setLevel(logging.INFO)
    args.command(get_session(), args)


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options.split()
        return command

    return register


def _read_input(spark: SparkSession, args: Namespace, schema: StructType) -> DataFrame:
    return read_location(spark, args.input, schema, FORMATS[args.format])


def _read_spellings(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        read_location(spark, args.spellings, schemas.PRODUCT_SPELLINGS)
        if args.spellings
        else None
    )


def _read_forecasts(spark: SparkSession, args: Namespace) -> DataFrame:
    if filesystem.glob(spark, f"{args.forecasts}/version=*/forecast=*"):
        return ForecastFiles(spark, args.forecasts).read()
    return read_location(spark, args.forecasts, schemas.PUBLISHED_FORECASTS)


def _read_polls(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_location(spark, args.polls, args.provider.poll_schema)


def _build_request(args: Namespace) -> analysis.AnalysisRequest:
    return analysis.AnalysisRequest(
        getattr(args, "request", ""), args.cities, args.products, args.first, args.last
    )


def _read_quotes(spark: SparkSession, args: Namespace) -> DataFrame:
    quotes = _read_input(spark, args, args.provider.quote_schema)
    return (
        quotes.filter(before_report_date(col("record_time"), args.until))
        if args.until
        else quotes
    )


def _read_poll_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    schema = getattr(args, "provider", A).poll_schema
    return stream_files(
        spark, args.input, schema, FORMATS[args.format], args.batch_bytes
    )


def _show_reject_counts(rejects: DataFrame) -> None:
    rejects.groupBy("reason").count().orderBy("reason").show(truncate=False)


@_register_command("export", "provider input format start end output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a period of polls as JSON Lines and print the output directory."""
    polls = _read_input(spark, args, args.provider.poll_schema)
    print(
        *export_polls(polls, args.provider, args.period, args.output).current_folders()
    )


@_register_command("parse", "provider files file-name output")
def _parse(spark: SparkSession, args: Namespace) -> None:
    """Flatten JSON Lines exports and print rejected line counts."""
    lines = read_lines(spark, args.files, args.file_name)
    _show_reject_counts(parse.parse_exports(lines, args.provider, args.output).rejects)


@_register_command("clean", "files file-name spellings output")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean provider A's parsed CSV files into quotes and print rejected line counts."""
    lines = read_lines(spark, args.files, args.file_name)
    _show_reject_counts(
        parse.clean_extracts(lines, _read_spellings(spark, args), args.output).rejects
    )


@_register_command("clean-parsed", "input spellings output")
def _clean_parsed(spark: SparkSession, args: Namespace) -> None:
    """Clean the parse job's provider A output into quotes."""
    schema = schemas.struct_of(
        schemas.EXTRACT_A, line_id=schemas.LONG, tag=schemas.TEXT
    )
    parse.clean_parsed(
        read_location(spark, args.input, schema),
        _read_spellings(spark, args),
        args.output,
    )


@_register_command("weather", "input format output")
def _weather(spark: SparkSession, args: Namespace) -> None:
    """Flatten weather documents into one table."""
    publish_weather(_read_input(spark, args, schemas.WEATHER_DOCS), args.output)


@_register_command("merge", "provider history input format output")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a quote history and a new extract into CSV files, keeping every row."""
    schema = args.provider.quote_schema
    history = read_location(spark, args.history, schema, FORMATS[args.format])
    merge_to_csv(history, _read_input(spark, args, schema), args.output)


@_register_command("append", "provider input format label history")
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append a quote extract to a stored history, creating the history if needed."""
    QuoteHistory(spark, args.provider, args.history).add(
        _read_input(spark, args, args.provider.quote_schema), args.label
    )


@_register_command("refresh", "provider input format spellings start end history")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Convert a period of polls to quotes and add them to a stored history."""
    history = QuoteHistory(spark, args.provider, args.history)
    history.refresh(
        _read_input(spark, args, args.provider.poll_schema),
        _read_spellings(spark, args),
        args.period,
    )
    _show_reject_counts(history.rejects(args.period).read())


@_register_command("upsert", "input format label history")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert an extract of provider A's quotes into a deduplicated history."""
    DeduplicatedHistory(spark, args.history).upsert(
        _read_input(spark, args, A.quote_schema), args.label
    )


@_register_command(
    "analyse", "provider input format cities products first last request series output"
)
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Write hourly profiles, daily curves and optional series analyses for the selected cities, products and dates."""
    quotes = _read_input(spark, args, args.provider.quote_schema)
    analysis.write_profiles(
        quotes, args.provider, [_build_request(args)], args.output
    ).show(truncate=False)
    for analysis_type in args.series:
        analysis.write_series(
            quotes, args.provider, _build_request(args), analysis_type, args.output
        )


@_register_command("head", "provider input format cities products first last columns")
def _head(spark: SparkSession, args: Namespace) -> None:
    """Print a column range of the five earliest quotes for the selected cities, products and dates."""
    quotes = _read_input(spark, args, args.provider.quote_schema)
    analysis.get_earliest_quotes(
        quotes, args.provider, _build_request(args), slice(*args.columns)
    ).show(truncate=40)


@_register_command("cycle", "provider history input format polls spellings output")
def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Merge an extract into a history, publish a random forest forecast as CSV and compare it with actual prices."""
    history = read_location(
        spark, args.history, args.provider.quote_schema, FORMATS[args.format]
    )
    extract = _read_input(spark, args, args.provider.quote_schema)
    cycle = ForecastCycle(spark, args.provider, args.output)
    cycle.run(
        history, extract, _read_polls(spark, args), _read_spellings(spark, args)
    ).describe("residual").show()


@_register_command("compare", "provider polls spellings output")
def _compare(spark: SparkSession, args: Namespace) -> None:
    """Compare a cycle's published forecast with actual prices, without refitting."""
    cycle = ForecastCycle(spark, args.provider, args.output)
    cycle.compare(_read_polls(spark, args), _read_spellings(spark, args)).describe(
        "residual"
    ).show()


@_register_command("models", "provider input format until mid-week output")
def _models(spark: SparkSession, args: Namespace) -> None:
    """Tune, save and forecast with all six model families, and print the run results."""
    run_models(
        _read_quotes(spark, args), args.provider, args.output, args.mid_week
    ).orderBy("seq").show(truncate=False)


@_register_command("arima", "provider input format until mid-week output")
def _arima(spark: SparkSession, args: Namespace) -> None:
    """Validate and forecast with ARIMA only, and print the error of each fold."""
    features = FeatureFrame.build(_read_quotes(spark, args), args.provider)
    split = holdout(features.weeks, drop_last=args.mid_week)
    _, errors = publish_arima(
        features, Arima(args.provider.covariates), split, args.output
    )
    errors.orderBy("fold").show(len(features.weeks), truncate=False)


@_register_command("score", "provider model input format until output")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict an extract's hourly prices with a saved model, and print the mean squared error."""
    features = FeatureFrame.build(_read_quotes(spark, args), args.provider)
    print(
        overall_mse(
            publish_scores(load_model(spark, args.model), features, args.output)
        )
    )


@_register_command("guess", "provider model input format until city product hour")
def _estimate(spark: SparkSession, args: Namespace) -> None:
    """Print a saved model's price estimate for a typical ride, given a city, product and hour of day."""
    quotes = _read_quotes(spark, args)
    provider = args.provider
    series = quotes.filter(
        (col("city") == args.city) & (col(provider.product_column) == args.product)
    )
    estimates = estimate_prices(
        load_model(spark, args.model), FeatureFrame.build(series, provider)
    )
    estimates.filter(col("hour") == args.hour).show(truncate=False)


@_register_command("forecast-files", "forecasts output")
def _forecast_files(spark: SparkSession, args: Namespace) -> None:
    """Publish forecasts as CSV files, partitioned by provider and model."""
    ForecastFiles(spark, args.output).publish(_read_forecasts(spark, args))


@_register_command("lookup", "forecasts city product weekday family routes?")
def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Print a weekday's forecast prices for a city and product, with the lowest and highest price."""
    routes = read_location(spark, args.routes, schemas.ROUTES) if args.routes else None
    result = look_up_forecast(
        _read_forecasts(spark, args),
        args.city,
        args.product,
        args.weekday,
        args.family,
        routes,
    )
    result.show(result.count(), truncate=False)


@_register_command(
    "live", "polls-a polls-b format spellings forecasts routes start end output"
)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Refresh the snapshots of actual hourly prices and the chart table that overlays them on the forecasts."""
    polls = {
        provider: read_location(spark, path, provider.poll_schema, FORMATS[args.format])
        for provider, path in {A: args.polls_a, B: args.polls_b}.items()
    }
    actual_prices = refresh_live_prices(
        polls, _read_spellings(spark, args), args.period, args.output
    )
    routes = read_location(spark, args.routes, schemas.ROUTES)
    publish(
        union_with_actuals(_read_forecasts(spark, args), actual_prices, routes),
        f"{args.output}/overlay",
    )


@_register_command("stream-documents", "input output every batch-bytes")
def _stream_documents(spark: SparkSession, args: Namespace) -> None:
    """Append incoming JSON Lines files to the document store."""
    lines = stream_lines(spark, args.input, args.batch_bytes)
    wait_for(DocumentStore(spark, args.output, args.every).start(lines))


@_register_command("stream-quotes", "input format spellings output every batch-bytes")
def _stream_quotes(spark: SparkSession, args: Namespace) -> None:
    """Convert provider A's incoming polls to quotes."""
    wait_for(
        QuoteFeed(spark, args.output, args.every).start(
            _read_poll_stream(spark, args), _read_spellings(spark, args)
        )
    )


@_register_command(
    "stream-hours", "provider input format spellings output every batch-bytes"
)
def _stream_hours(spark: SparkSession, args: Namespace) -> None:
    """Update hourly prices incrementally, including late-arriving polls."""
    job = HourlyPrices(spark, args.output, args.every)
    wait_for(
        job.start(
            _read_poll_stream(spark, args), args.provider, _read_spellings(spark, args)
        )
    )


@_register_command(
    "stream-closed-hours", "provider input format spellings output every batch-bytes"
)
def _stream_closed_hours(spark: SparkSession, args: Namespace) -> None:
    """Append each hour's final price once its window has closed."""
    job = FinalizedHourlyPrices(spark, args.output, args.every)
    wait_for(
        job.start(
            _read_poll_stream(spark, args), args.provider, _read_spellings(spark, args)
        )
    )


@_register_command(
    "stream-board", "provider input format spellings output every batch-bytes"
)
def _stream_board(spark: SparkSession, args: Namespace) -> None:
    """Update the table of latest prices as polls arrive."""
    job = PriceBoard(spark, args.output, args.every)
    wait_for(
        job.start(
            _read_poll_stream(spark, args), args.provider, _read_spellings(spark, args)
        )
    )


@_register_command(
    "stream-tracking",
    "provider input format spellings forecasts output every batch-bytes",
)
def _stream_tracking(spark: SparkSession, args: Namespace) -> None:
    """Update actual hourly prices and publish each model's running error as polls arrive."""
    job = ForecastTracker(spark, args.output, args.every)
    polls = _read_poll_stream(spark, args)
    wait_for(
        job.start(
            polls,
            args.provider,
            _read_spellings(spark, args),
            lambda: _read_forecasts(spark, args),
        )
    )


@_register_command("query", "name data output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, write its result as Parquet and print the first rows."""
    publish(QUERIES[args.name](spark, args.data), f"{args.output}/{args.name}").show(
        truncate=40
    )
