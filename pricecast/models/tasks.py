"""Partitioning helpers that distribute groups of rows across CPU-bound tasks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit

from pricecast.session import get_shuffle_partitions

_MIN_PARTITIONS = 16
_MAX_PARTITIONS = 50_000


def replicate_rows(n: int) -> Column:
    """Repeat each row ``n`` times, numbering the copies from 0."""
    return explode(lit(list(range(n))).cast("array<int>"))


def group_by_task(
    df: DataFrame, derived_cols: Mapping[str, Column] | None = None, /, **sizes: int
) -> GroupedData:
    """Group by integer columns with values in ``range(size)``, using one partition per group.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce many small but expensive fits into
    one task. ``derived_cols`` are added after the shuffle.
    """
    task_id, n_tasks = lit(0), 1
    for name, size in sizes.items():
        task_id = task_id * size + col(name)
        n_tasks = n_tasks * size
    n_partitions = max(1, min(n_tasks, _MAX_PARTITIONS))
    partitioned = df.withColumn("task", task_id.cast("int")).repartitionById(
        n_partitions, "task"
    )
    return (
        partitioned.withColumns(dict(derived_cols)) if derived_cols else partitioned
    ).groupBy("task")


def group_by_keys(
    df: DataFrame, *keys: str, n_groups: int | None = None
) -> GroupedData:
    """Group by keys, pinning the configured shuffle partition count so that AQE cannot coalesce partitions.

    If the expected ``n_groups`` is given, use enough partitions that few groups share one instead.
    """
    n_partitions = (
        get_shuffle_partitions(df.sparkSession)
        if n_groups is None
        else max(2 * n_groups, _MIN_PARTITIONS)
    )
    return df.repartition(min(n_partitions, _MAX_PARTITIONS), *keys).groupBy(*keys)
