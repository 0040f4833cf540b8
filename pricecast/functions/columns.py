"""General helpers for predicates and aggregates."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    map_from_arrays,
    signum,
    sqrt,
    try_divide,
    try_element_at,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return all_of(col(name).isNotNull() for name in names)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small, non-empty mapping, returning null for missing keys."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Uses min and max because variance has rounding error."""
    return F.min(column) < F.max(column)


def stable_mean(column: Column | str) -> Column:
    """Return the group mean, exact when all values are equal so that a flat fare stays a constant series."""
    return when(has_multiple_values(column), avg(column)).otherwise(F.min(column))


def pearson(x: Column, y: Column) -> list[Column]:
    """Aggregate non-null pairs into ``n_pairs`` and Pearson ``correlation`` (null if either input is constant)."""
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    corr = try_divide(covar_pop(x, y), sqrt(var_pop(paired_x) * var_pop(paired_y)))
    clamped_corr = when(F.abs(corr) > 1, signum(corr)).otherwise(corr)
    return [
        count(paired_x).alias("n_pairs"),
        when(
            has_multiple_values(paired_x) & has_multiple_values(paired_y), clamped_corr
        ).alias("correlation"),
    ]


def mean_squared_error(error: Column) -> Column:
    """Return an aggregate expression for the mean squared error."""
    return avg(error * error)
