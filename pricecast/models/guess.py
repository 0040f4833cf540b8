"""Price estimates for requests that specify only a city, a product and an hour of day."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, posexplode

from pricecast.models.selection import Model
from pricecast.operators.features import SERIES_KEY, FeatureFrame, average_feature_rows
from pricecast.sources.scratch import materialize


def estimate_prices(model: Model, frame: FeatureFrame) -> DataFrame:
    """Predict ``price_guess`` from the average features of each city, product and hour of day.

    An averaged row spans several weekdays. It is scored once per weekday, and the predictions are weighted by
    each weekday's share; for a linear model this equals the prediction for the average row.
    """
    # Materialize because a forest model scans its prediction input several times.
    averages = materialize(average_feature_rows(frame.rows, frame.encoding.numeric))
    weekdays = averages.select(
        "*", posexplode("dayofweek_shares").alias("weekday", "weekday_share")
    )
    monday = lit(max(frame.weeks, default=None)).cast("date")
    hour_start = monday.cast("timestamp_ntz") + make_dt_interval("weekday", "hour")
    requests = weekdays.filter(col("weekday_share") > 0).withColumns(
        {"week_start": monday, "hour_start": hour_start}
    )
    predictions = model.predict(
        replace(frame.only(frame.weeks[-1:]), rows=requests.drop("dayofweek_shares"))
    )
    weighted_price = F.sum(col("weekday_share") * col("y_pred"))
    return predictions.groupBy(*SERIES_KEY, "hour", "n_hours").agg(
        weighted_price.alias("price_guess")
    )
