"""Helpers for building multi-step, per-row computations as native Spark expressions."""

import codecs
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    get,
    lit,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    substring,
    transform,
    when,
)

CODE_POINT_BYTES = 4


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing any existing columns of the same names.

    The struct passes through a generator, so the optimizer cannot inline it into every filter and column that uses it.
    """
    temp_col = temp_column_name("fields")
    exploded_df = df.select("*", explode(F.array(struct)).alias(temp_col))
    return exploded_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def prevent_inlining(value: Column) -> Column:
    """Make the value appear partition-dependent, so the optimizer does not inline it into a downstream filter."""
    return when(spark_partition_id() >= 0, value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once even if the body references it for every array element."""
    return get(transform(F.array(value), lambda x: body(x)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the result of folding ``combine`` over each prefix of an integer array.

    Appending copies the array, so results are accumulated in blocks: n values cost O(n^1.5) element copies, not O(n^2).
    """

    def scan(array: Column) -> Column:
        block_size = sqrt(size(array)).cast("int") + 1

        def append(acc: Column, value: Column) -> Column:
            return concat(acc, F.array(combine(element_at(acc, -1), value)))

        def append_block(acc: Column, start: Column) -> Column:
            block = aggregate(
                F.slice(array, start + 1, block_size), F.slice(acc, -1, 1), append
            )
            return concat(acc, F.slice(block, 2, block_size))

        zero = F.array(lit(0)).cast("array<int>")
        return aggregate(sequence(lit(0), size(array), block_size), zero, append_block)

    return let(values, scan)


def to_code_points(text: Column | str) -> Column:
    """Encode the text as fixed-width UTF-32, which unlike a string supports constant-time random access."""
    return encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Return the text between two code point offsets into the output of :func:`to_code_points`."""
    slice_bytes = substring(
        code_points, start * CODE_POINT_BYTES + 1, (end - start) * CODE_POINT_BYTES
    )
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")
