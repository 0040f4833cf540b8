"""Parse raw text lines into rows and store them alongside the rejected lines.

Output is partitioned by the batch tag in the input file name. Rerunning a tag overwrites its partition.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from pricecast.functions.text import file_tag
from pricecast.operators import documents, extracts, quotes
from pricecast.providers import A, Provider
from pricecast.sources.outputs import OutputTable, publish

_LINEAGE_COLUMNS = ("line_id", "tag")
_REJECT_COLUMNS = ("file_name", "reason", "line")


class ParseResult(NamedTuple):
    """The contents of an output directory: parsed rows, and rejected lines with their text and rejection reason."""

    rows: DataFrame
    rejects: DataFrame


def parse_exports(
    lines_df: DataFrame, provider: Provider, output_dir: str
) -> ParseResult:
    """Flatten a provider's JSON Lines exports into uncleaned rows (provider A) or final quotes (provider B)."""
    provider_df = _with_file_tag(_ensure_parallelism(lines_df)).filter(
        col("file_name").startswith(provider.code)
    )
    reason = documents.rejection_reason(col(provider.code), provider).alias("reason")
    validated_df = documents.with_document(provider_df, provider).select(
        *provider_df.columns, reason, f"{provider.code}.*"
    )
    flatten = quotes.flatten_a if provider is A else quotes.quotes_b
    flattened_df = flatten(
        _nullify_valid_lines(validated_df),
        keep=[*_LINEAGE_COLUMNS, *_REJECT_COLUMNS],
        outer=True,
    )
    return _write_parse_result(
        flattened_df, provider_df, f"{output_dir}/parsed_{provider.code}"
    )


def clean_extracts(
    lines_df: DataFrame, spellings_df: DataFrame | None, output_dir: str
) -> ParseResult:
    """Normalize provider A's parsed CSV files to the quote schema."""
    tagged_df = _with_file_tag(_ensure_parallelism(lines_df))
    parsed_df = _nullify_valid_lines(extracts.parse_extract_lines(tagged_df))
    return _write_parse_result(
        quotes.clean_a(
            parsed_df, spellings_df, keep=[*_LINEAGE_COLUMNS, *_REJECT_COLUMNS]
        ),
        tagged_df,
        f"{output_dir}/cleaned_a",
    )


def clean_parsed(
    parsed_df: DataFrame, spellings_df: DataFrame | None, output_dir: str
) -> ParseResult:
    """Normalize provider A's :func:`parse_exports` rows to the quote schema and store them with the cleaned CSVs."""
    cleaned_df = quotes.clean_a(parsed_df, spellings_df, keep=_LINEAGE_COLUMNS)
    valid_df = cleaned_df.withColumns(
        dict.fromkeys(_REJECT_COLUMNS, lit(None).cast("string"))
    )
    return _write_parse_result(valid_df, parsed_df, f"{output_dir}/cleaned_a")


def quarantine_exports(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the export lines, from any provider, that parsing would drop."""
    return publish(
        documents.rejected_lines(_ensure_parallelism(lines_df)),
        f"{output_dir}/quarantine",
    )


def _ensure_parallelism(lines_df: DataFrame) -> DataFrame:
    """Repartition the input unless it already has enough partitions to use most cores.

    Parsing a line costs far more than shuffling it, so this pays off when the input is a few compressed files.
    """
    n_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        lines_df
        if 2 * lines_df.rdd.getNumPartitions() > n_cores
        else lines_df.repartition(n_cores, "line_id")
    )


def _with_file_tag(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("tag", file_tag(col("file_name")))


def _nullify_valid_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line", when(isnotnull("reason"), col("line")))


def _write_parse_result(
    result_df: DataFrame, input_df: DataFrame, path: str
) -> ParseResult:
    """Store rows and rejects in a single write, so each line is parsed once and a tag's outputs change together.

    Every tag in the input is overwritten, even if it no longer produces any output.
    """
    output_df = result_df.withColumn(
        "outcome", when(isnull("reason"), "rows").otherwise("rejects")
    )
    tags = [row.tag for row in input_df.select("tag").distinct().collect()]
    stored_df = (
        OutputTable(output_df.sparkSession, path, output_df.schema, ("tag", "outcome"))
        .write(output_df, replaces=tags)
        .read()
    )
    return ParseResult(
        rows=stored_df.filter(col("outcome") == "rows").drop(
            "outcome", *_REJECT_COLUMNS
        ),
        rejects=stored_df.filter(col("outcome") == "rejects").select(
            *_LINEAGE_COLUMNS, *_REJECT_COLUMNS
        ),
    )
