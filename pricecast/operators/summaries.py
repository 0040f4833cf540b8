"""Exploratory summaries: column profiles, distributions, correlations, and head and tail rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    desc_nulls_last,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from pricecast.functions import clock
from pricecast.functions.columns import (
    not_null,
    numeric_columns,
    pearson,
    has_multiple_values,
)
from pricecast.operators.ordering import exact_quantiles
from pricecast.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_TYPE_CATEGORIES = {
    TimestampNTZType: "time",
    StringType: "text",
    IntegralType: "integer",
    FractionalType: "float",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type category, and non-null and null counts."""
    counts_df = df.agg(
        F.count("*").alias("n_rows"), array(*map(F.count, df.columns)).alias("filled")
    )
    return counts_df.select(
        "n_rows", posexplode("filled").alias("index", "n_filled")
    ).select(
        _index_to_label(df.columns).alias("column_name"),
        (col("index") + 1).alias("position"),
        _index_to_label(
            [_get_type_category(field.dataType) for field in df.schema]
        ).alias("kind"),
        "n_rows",
        "n_filled",
        (col("n_rows") - col("n_filled")).alias("n_null"),
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    All statistics are derived from value counts computed in a single scan. Unlike with the ``percentile``
    aggregate, no task ever holds an entire column.
    """
    numeric_cols = numeric_columns(df)
    values_df = df.select(_unpivot_columns(numeric_cols)).filter(not_null("value"))
    frequencies_df = materialize(values_df.groupBy("index", "value").count())

    value, count = col("value"), col("count")
    mean = when(
        has_multiple_values(value), F.sum(value * count) / F.sum(count)
    ).otherwise(F.min(value))
    # The tables below are safe to broadcast: each has one row per column.
    means_df = broadcast(frequencies_df.groupBy("index").agg(mean.alias("mean")))
    sum_of_squares = F.sum(count * (value - col("mean")) ** 2)
    moments_df = (
        frequencies_df.join(means_df, "index")
        .groupBy("index", "mean")
        .agg(
            F.sum(count).alias("n"),
            sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    stats_df = moments_df.join(
        broadcast(exact_quantiles(frequencies_df, "index", QUARTILES)), "index"
    )
    return _fill_missing_indexes(stats_df, len(numeric_cols), zero="n").select(
        _index_to_label(numeric_cols).alias("column_name"),
        "n",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def approximate_quartiles(
    df: DataFrame, key: str, measures: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles per key and measure.

    Quartiles come from a mergeable sketch, with an error in rank of at most ``rank_error`` times the count.
    """
    probabilities = list(QUARTILES.values())
    accuracy = int(1 / rank_error)
    summary_structs = [
        struct(
            lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.min(name).cast("double").alias("min_value"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "quartiles"
            ),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in measures
    ]
    aggregated_df = (
        df.filter(not_null(key))
        .groupBy(key)
        .agg(array(*summary_structs).alias("summaries"))
    )
    unpivoted_df = aggregated_df.select(key, inline("summaries")).filter(col("n") > 0)
    quartiles = [
        get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return unpivoted_df.select(
        key, "measure", "n", "min_value", *quartiles, "max_value"
    )


def correlations_with(quotes: DataFrame, target_col: str) -> DataFrame:
    """Rank all numeric and calendar columns by their Pearson correlation with ``target_col``."""
    calendar_cols = clock.calendar_parts(
        col("record_time"), "hour", "day", "dayofweek", "minute"
    )
    df = quotes.filter(not_null(target_col)).select("*", *calendar_cols)
    numeric_cols = numeric_columns(df)
    pairs_df = df.select(
        col(target_col).alias("target"), _unpivot_columns(numeric_cols)
    )
    correlations_df = pairs_df.groupBy("index").agg(
        *pearson(col("value"), col("target"))
    )
    labelled_df = _fill_missing_indexes(
        correlations_df, len(numeric_cols), zero="n_pairs"
    ).select(_index_to_label(numeric_cols).alias("variable"), "n_pairs", "correlation")
    return rank_correlations(labelled_df)


def correlations_by(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str], target_col: str
) -> DataFrame:
    """Compute the Pearson correlation of each ``variable`` with ``target_col``, grouped by ``keys``."""
    unpivoted_df = df.filter(not_null(target_col)).unpivot(
        [*keys, target_col], list(variables), "variable", "value"
    )
    return unpivoted_df.groupBy(*keys, "variable").agg(
        *pearson(col("value"), col(target_col))
    )


def rank_correlations(correlations: DataFrame, *keys: str) -> DataFrame:
    """Add ``position``, the rank by descending correlation. Each window partition has only one row per variable."""
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("correlation", 6).desc_nulls_last(), "variable"
    )
    return correlations.withColumn("position", row_number().over(rank_window))


def head_and_tail(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows ordered by all columns, with ``position`` starting at 1 from each end.

    Each task keeps only its local top ``n`` rows, which avoids a global sort.
    """

    def take_top_n(side: str, order_by: list[Column]) -> DataFrame:
        position = row_number().over(Window.orderBy(*order_by))
        return (
            df.orderBy(*order_by)
            .limit(n)
            .select(lit(side).alias("side"), position.alias("position"), "*")
        )

    head_df = take_top_n("head", [asc_nulls_first(name) for name in df.columns])
    return head_df.unionByName(
        take_top_n("tail", [desc_nulls_last(name) for name in df.columns])
    )


def _get_type_category(data_type: DataType) -> str:
    return next(
        (
            label
            for cls, label in _TYPE_CATEGORIES.items()
            if isinstance(data_type, cls)
        ),
        data_type.typeName(),
    )


def _unpivot_columns(columns: Sequence[str]) -> Column:
    """Unpivot columns into ``index`` and ``value`` rows. An integer index is cheaper to group by than a name."""
    return posexplode(array(*[col(name).cast("double") for name in columns])).alias(
        "index", "value"
    )


def _index_to_label(labels: Sequence[str]) -> Column:
    return get(lit(list(labels)), col("index"))


def _fill_missing_indexes(
    statistics: DataFrame, n_columns: int, zero: str
) -> DataFrame:
    """Add a row for each column that has no values, filling the count column named by ``zero`` with 0."""
    indexes_df = statistics.sparkSession.range(0, n_columns, 1, 1).select(
        col("id").cast("int").alias("index")
    )
    return indexes_df.join(broadcast(statistics), "index", "left").fillna(0, [zero])
