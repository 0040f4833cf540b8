"""Run vectorized Python functions over size-limited Arrow batches."""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricecast.llm.columns import with_struct_fields

# Takes one column of a batch and returns a mapping from output names to columns of the same length.
BatchFunction = Callable[[pa.Array], Mapping[str, Any]]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, as intermediate arrays are many times the text's size."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "2m")


def with_batch_columns(
    df: DataFrame, input_col: Column, schema: str, batch_fn: BatchFunction
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``input_col``. Only that column is serialized to Python."""
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    @arrow_udf(spark_type)
    def compute(batch: pa.Array) -> pa.Array:
        columns = batch_fn(batch)
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in fields], fields=fields
        )

    limit_batch_size(df.sparkSession)
    return with_struct_fields(df, compute(input_col))


def cache_per_worker[T](
    spark: SparkSession, source: Any, build: Callable[[Any], T]
) -> Callable[[], T]:
    """Broadcast a fixed-size vocabulary and return a getter that runs ``build`` once per Python worker, not per task."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in order: each word's ``vocabulary`` index and source row index."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
        words = pc.dictionary_encode(tokens.flatten().filter(is_word))
        row_indices = pc.list_parent_indices(tokens).filter(is_word)
        return cls(
            words.dictionary,
            words.indices.to_numpy().astype(np.int64),
            row_indices.to_numpy(),
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
