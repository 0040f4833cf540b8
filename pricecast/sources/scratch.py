"""Scratch storage for intermediate results, on a shared filesystem so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from posixpath import dirname
from urllib.parse import unquote

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricecast.sources import filesystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricecast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's folder in the checkpoint directory."""
    root = get_checkpoint_dir(spark).rstrip("/")
    return f"{root}/pricecast-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    It is stored as Parquet, so later reads can prune columns and joins get accurate size estimates.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.select(df.columns) if partition_by else materialized_df


class RollingCheckpoint:
    """Checkpoints iterative state, writing each version to a new folder before deleting the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folder: str | None = None

    def advance(self, state: RDD) -> RDD:
        folder = new_scratch_path(self._spark, "stage")
        state.saveAsPickleFile(folder, batchSize=1)
        if self._own_folder:
            fs, hadoop_path = filesystem.get_filesystem_and_path(
                self._spark, self._own_folder
            )
            fs.delete(hadoop_path, True)
        self._own_folder = folder
        return state.context.pickleFile(folder, minPartitions=1)


def get_materialized_size(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by :func:`materialize`."""
    files = materialized_df.inputFiles()
    return (
        filesystem.get_folder_size(
            materialized_df.sparkSession, unquote(dirname(files[0]))
        )
        if files
        else 0
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small, single-partition DataFrame. Using Arrow embeds the rows in the plan, avoiding a Python task."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)
