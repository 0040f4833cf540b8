"""Chronological train/test splits that prevent future data from leaking into training."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    sort_array,
    struct,
    weekofyear,
    when,
)

from pricecast.operators.features import SERIES_KEY
from pricecast.operators.ordering import with_row_numbers
from pricecast.operators.series import with_positions

_FOLD_ROLES_SCHEMA = "array<struct<fold:int,role:string>>"


class Fold(NamedTuple):
    """The training and test units of one fold, as week start dates (Mondays) or row block numbers."""

    train: Sequence
    test: Sequence


def holdout(weeks: Sequence[date], n_weeks: int = 1, drop_last: bool = False) -> Fold:
    """Hold out the last ``n_weeks`` for testing and use all earlier weeks for training.

    ``drop_last`` excludes the final, incomplete week before splitting.
    """
    if n_weeks < 1:
        raise ValueError("the holdout needs at least one week")
    usable_weeks = sorted(weeks)[: -1 if drop_last else None]
    return Fold(usable_weeks[:-n_weeks], usable_weeks[-n_weeks:])


def sliding_folds(units: Sequence, lag: int | None = 1, ahead: int = 1) -> list[Fold]:
    """Build a sliding-window fold at each boundary between units.

    Each fold trains on up to ``lag`` units before the boundary and tests on up to ``ahead`` units after it.
    ``lag=None`` gives an expanding window that trains on all earlier units.
    """
    if ahead < 1 or (lag is not None and lag < 1):
        raise ValueError("a fold needs at least one unit to train and one to test")
    sorted_units = sorted(units)
    max_train_size = lag or len(sorted_units)
    return [
        Fold(sorted_units[:i][-max_train_size:], sorted_units[i:][:ahead])
        for i in range(1, len(sorted_units))
    ]


def assign_folds(
    df: DataFrame, folds: Sequence[Fold], unit_col: str = "week_start"
) -> DataFrame:
    """Replicate each row for every ``fold`` it belongs to, adding its ``role`` (``train`` or ``test``)."""
    roles_by_unit: dict[object, list[Column]] = {}
    for fold_index, fold in enumerate(folds):
        for role, units in fold._asdict().items():
            for unit in units:
                roles_by_unit.setdefault(unit, []).append(
                    struct(lit(fold_index), lit(role))
                )
    assignments = when(lit(False), lit(None).cast(_FOLD_ROLES_SCHEMA))
    for unit, fold_roles in roles_by_unit.items():
        assignments = assignments.when(
            col(unit_col) == unit, array(*fold_roles).cast(_FOLD_ROLES_SCHEMA)
        )
    return df.select("*", inline(assignments))


def get_fold_value(values: Sequence, data_type: str) -> Column:
    """Return the element of ``values`` at the row's ``fold`` index."""
    return get(lit(list(values)).cast(f"array<{data_type}>"), col("fold"))


def summarize_holdout(df: DataFrame, split: Fold) -> DataFrame:
    """Return each week's ``role`` (``train``, ``holdout`` or ``excluded``), row count and mean price."""
    week = col("week_start")
    role = when(week.isin(*split.train), "train").when(
        week.isin(*split.test), "holdout"
    )
    return df.groupBy(week).agg(
        weekofyear(week).alias("weekofyear"),
        role.otherwise("excluded").alias("role"),
        count("*").alias("n_rows"),
        avg("price").alias("mean_price"),
    )


def summarize_folds(
    df: DataFrame, folds: Sequence[Fold], unit_col: str = "week_start"
) -> DataFrame:
    """Return the ``units``, row count, time range and mean price per fold and role, including empty ones.

    Rows are pre-aggregated by unit to avoid replicating them for each fold.
    """
    unit_stats_df = df.groupBy(unit_col).agg(
        count("*").alias("n"),
        F.sum("price").alias("total"),
        F.min("hour_start").alias("first"),
        F.max("hour_start").alias("last"),
    )
    all_roles_df = df.sparkSession.range(0, len(folds), 1, 1).select(
        col("id").cast("int").alias("fold"),
        explode(lit(list(Fold._fields))).alias("role"),
    )
    combined_df = assign_folds(unit_stats_df, folds, unit_col).unionByName(
        all_roles_df, allowMissingColumns=True
    )
    return combined_df.groupBy("fold", "role").agg(
        sort_array(collect_list(unit_col)).alias("units"),
        coalesce(F.sum("n"), lit(0)).alias("n_rows"),
        F.min("first").alias("first_hour"),
        F.max("last").alias("last_hour"),
        (F.sum("total") / F.sum("n")).alias("mean_price"),
    )


def positional_split(
    df: DataFrame, n_folds: int, lag: int | None = 10, ahead: int = 1
) -> tuple[DataFrame, list[Fold]]:
    """Split the time-ordered model rows into ``n_folds`` equal blocks and build sliding-window folds over them.

    Returns the rows with a ``block`` column and the folds, ready for ``assign_folds(..., unit_col="block")``.
    Remainder rows fall after the last full block and are used only for testing.
    """
    numbered_df = with_row_numbers(df, ["hour_start", *SERIES_KEY], {"_number": []})
    block_size = numbered_df.count() // n_folds
    block = (
        expr(f"(_number - 1) div {block_size}")
        if block_size
        else lit(None).cast("long")
    )
    folds = sliding_folds(range(n_folds + ahead), lag, ahead)[:n_folds]
    return numbered_df.withColumn("block", block).drop("_number"), folds


def with_half_split(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``role`` to each hourly series: ``train`` for the first half (rounded down) and ``test`` for the rest."""
    role = when(col("position") < floor(col("n") / 2), "train").otherwise("test")
    return with_positions(series, keys).withColumn("role", role)
