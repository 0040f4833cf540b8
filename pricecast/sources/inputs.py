"""Batch and streaming readers for input tables and raw text files."""

from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pricecast.functions.text import cast_csv_field
from pricecast.session import SMALL_SPLITS_CONF, tune_session
from pricecast.sources import filesystem, schemas
from pricecast.sources.formats import CSV, PARQUET, FileFormat
from pricecast.sources.outputs import OutputTable
from pricecast.sources.schemas import TEXT, struct_of

TABLE_SCHEMAS = {
    "routes": schemas.ROUTES,
    "product_spellings": schemas.PRODUCT_SPELLINGS,
    "polls_a": schemas.POLLS_A,
    "polls_b": schemas.POLLS_B,
    "export_lines": schemas.LINES,
    "extract_lines": schemas.LINES,
    "quotes_a": schemas.QUOTES_A,
    "quotes_a_new": schemas.QUOTES_A,
    "quotes_b": schemas.QUOTES_B,
    "weather_docs": schemas.WEATHER_DOCS,
    "published_forecasts": schemas.PUBLISHED_FORECASTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema.

    Built-in queries start here, so this also applies :func:`tune_session` to externally created sessions.
    """
    return PARQUET.read(
        tune_session(spark, SMALL_SPLITS_CONF),
        f"{data_dir}/{name}.parquet",
        TABLE_SCHEMAS[name],
    )


def read_location(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read plain files at ``path``, or the current snapshot of another job's output without its rejected lines."""
    if not filesystem.glob(spark, f"{path}/version=*"):
        df = (
            read_csv(spark, path, schema)
            if file_format is CSV
            else file_format.read(spark, path, schema)
        )
        return df.select(schema.names)
    partitions = filesystem.glob(spark, f"{path}/version=*/*=*")
    if not partitions:
        return OutputTable(spark, path, schema, file_format=file_format).read()
    partition_column = basename(partitions[0]).partition("=")[0]
    snapshot_df = OutputTable(
        spark, path, struct_of(schema, outcome=TEXT), (partition_column,)
    ).read()
    return snapshot_df.filter(~col("outcome").eqNullSafe("rejects")).drop("outcome")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that share a header, written by any tool, matching columns to the schema by name.

    Missing columns and unparseable values become null; extra columns are ignored.
    """
    raw_df = CSV.read(spark, path, schema=None)
    missing_columns = {
        name: lit(None).cast(TEXT)
        for name in schema.names
        if name not in raw_df.columns
    }
    typed_columns = [
        cast_csv_field(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return raw_df.withColumns(missing_columns).select(typed_columns)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. See :func:`read_table` for the batch equivalent."""
    return stream_files(
        tune_session(spark), f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name]
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat = PARQUET,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a single file, or the files arriving in a folder, oldest first.

    ``batch_bytes`` splits a backlog into micro-batches, so a failure loses only the current batch's progress.
    """
    if filesystem.is_file(spark, path):
        # The file source accepts only folders and globs, so build a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return _stream_reader(spark, batch_bytes).load(
        path, file_format.name, schema, **file_format.read_options
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], file_name: str | None = None
) -> DataFrame:
    """Read text files into ``line_id``, ``file_name`` and ``line`` columns.

    Jobs parse the provider and batch tag from the file name. Pass ``file_name`` to override it for files that
    do not follow the naming convention, such as an export's part files.
    """
    file_name_col = col("_metadata.file_name") if file_name is None else lit(file_name)
    return spark.read.text(list(paths)).select(
        monotonically_increasing_id().alias("line_id"),
        file_name_col.alias("file_name"),
        col("value").alias("line"),
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream text files arriving in a folder, with the same schema as :func:`read_lines` but a null ``line_id``."""
    return (
        _stream_reader(spark, batch_bytes)
        .text(folder)
        .select(
            lit(None).cast("long").alias("line_id"),
            col("_metadata.file_name").alias("file_name"),
            col("value").alias("line"),
        )
    )


def _stream_reader(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )
