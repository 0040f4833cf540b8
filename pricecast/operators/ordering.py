"""Row numbers and exact quantiles for groups too large for a single task.

A window function sends an entire group to one task. These operators instead range-partition the rows into
evenly sized, sorted blocks and exchange only per-block counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from pricecast.functions.columns import all_of
from pricecast.operators.joins import broadcast_if_small
from pricecast.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str], split_copies: bool = False
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as ``BLOCK_COLUMN``.

    Rows that tie on ``order_by`` must be exact duplicates. With ``split_copies``, a large group of
    duplicates is also spread across several blocks.
    """
    if split_copies:
        # Sort first so that duplicates get the same tie-breakers when a task is retried.
        tagged_df = df.sortWithinPartitions(*order_by).withColumn(
            "_copy", monotonically_increasing_id()
        )
        partitioned_df = tagged_df.repartitionByRange(*order_by, "_copy").drop("_copy")
    else:
        partitioned_df = df.repartitionByRange(*order_by)
    return partitioned_df.sortWithinPartitions(*order_by).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_keys: Mapping[str, Sequence[str]],
    split_copies: bool = False,
) -> DataFrame:
    """Add 1-based row numbers in the given sort order.

    ``partition_keys`` maps each output column to the keys that partition its numbering; an empty sequence
    numbers the whole table. The keys must be a prefix of ``order_by``.
    """
    keys = list(max(partition_keys.values(), key=len))
    sorted_df = sort_into_blocks(df, order_by, split_copies)
    blocks_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    counts_df = blocks_df.groupBy(BLOCK_COLUMN, *keys).agg(
        count("*").alias("_rows"), F.min("_id").alias("_first")
    )
    offsets_df = counts_df.select(
        *[col(key).alias(f"_run_{key}") for key in (BLOCK_COLUMN, *keys)],
        *[
            (
                _exclusive_cumsum("_rows", group_keys, "_first") + 1 - col("_first")
            ).alias(f"_shift_{name}")
            for name, group_keys in partition_keys.items()
        ],
    )
    join_condition = all_of(
        col(key).eqNullSafe(col(f"_run_{key}")) for key in (BLOCK_COLUMN, *keys)
    )
    row_numbers = [
        (col("_id") + col(f"_shift_{name}")).alias(name) for name in partition_keys
    ]
    return blocks_df.join(broadcast_if_small(offsets_df), join_condition).select(
        *df.columns, *row_numbers
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each ``keys`` group, for use in reports."""
    numbered_df = with_row_numbers(df, [*keys, *order_by], {"position": keys})
    return numbered_df.withColumn("position", col("position").cast("int"))


def exact_quantiles(
    frequencies: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per key from distinct rows of ``key``, ``value`` and ``count``.

    Per-block totals identify the blocks that contain a target rank; only those are ranked row by row.
    """
    blocks_df = materialize(sort_into_blocks(frequencies, [key, "value"]))
    totals_df = blocks_df.groupBy(key, BLOCK_COLUMN).agg(F.sum("count").alias("_rows"))
    totals_df = totals_df.withColumns(
        {
            "_before": _exclusive_cumsum("_rows", [key], BLOCK_COLUMN),
            "_n": F.sum("_rows").over(Window.partitionBy(key)),
        }
    )
    ranks = {
        name: (col("_n") - 1) * probability for name, probability in quantiles.items()
    }
    target_ranks = array(
        *[round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil)]
    )
    has_target = exists(
        target_ranks, lambda rank: _contains_rank(col("_before"), col("_rows"), rank)
    )

    candidates_df = blocks_df.join(
        broadcast_if_small(totals_df.filter(has_target)), [key, BLOCK_COLUMN]
    ).withColumn(
        "_rank",
        col("_before") + _exclusive_cumsum("count", [key, BLOCK_COLUMN], "value"),
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(
            when(_contains_rank(col("_rank"), col("count"), rank), col("value"))
        )

    def interpolate(rank: Column) -> Column:
        low = get_value_at(floor(rank))
        high = get_value_at(ceil(rank))
        return low + (high - low) * F.max(rank - floor(rank))

    return candidates_df.groupBy(key).agg(
        *[interpolate(rank).alias(name) for name, rank in ranks.items()]
    )


def _exclusive_cumsum(value_col: str, keys: Sequence[str], order_by: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(cumulative_window) - col(value_col)


def _contains_rank(start: Column, size: Column, rank: Column) -> Column:
    return (start <= rank) & (rank < start + size)
