"""Daily write volume forecast for the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from aliquot.functions.times import utc_date
from aliquot.workspace import materialize

TEST_WEEKS = 4
BASELINE_WEEKS = 8
LEVEL_HALF_LIFE_WEEKS = 3

# A weighted mean lags behind a trend. The forecast corrects for this fraction of the lag.
TREND_DAMPING = 0.25

# Outlier thresholds are computed per season so that growth isn't mistaken for a spike.
OUTLIER_QUANTILE = 0.95
SEASON_WEEKS = 16


def forecast_write_volume(landed: DataFrame) -> DataFrame:
    """Return actual and forecast daily writes per destination for the last four weeks.

    The forecast is trained on all earlier days and is an exponentially weighted level times a
    day-of-week factor. Outliers are clipped first so that spikes stand out instead of inflating
    the forecast. ``baseline`` is the mean for the same weekday over the last eight training weeks.
    After the initial aggregation, every step processes only one row per destination and day.
    """
    daily_counts = landed.groupBy(
        "destination", utc_date("modified_at").alias("write_date")
    ).agg(count("*").alias("actual"))
    daily_counts = materialize(daily_counts)
    last_day = lit(daily_counts.agg(F.max("write_date")).first()[0]).cast("date")
    baseline_offset = lit(7 * (TEST_WEEKS + BASELINE_WEEKS) - 1)
    day_offsets = sequence(
        lit(0), greatest(datediff(last_day, "first_day"), baseline_offset)
    )
    daily_series = (
        daily_counts.groupBy("destination")
        .agg(F.min("write_date").alias("first_day"))
        .withColumn("age", explode(day_offsets))
        .withColumn("write_date", date_sub(last_day, col("age")))
        .join(daily_counts, ["destination", "write_date"], "left")
        .fillna({"actual": 0})
        .selectExpr(
            "*", "age % 7 AS weekday", f"age div 7 - {TEST_WEEKS} AS weeks_back"
        )
    )

    destination_window = Window.partitionBy("destination")
    weekday_window = Window.partitionBy("destination", "weekday")
    season_window = Window.partitionBy(
        "destination", floor(col("weeks_back") / SEASON_WEEKS)
    )
    train_actual = expr("if(weeks_back >= 0 AND write_date >= first_day, actual, NULL)")
    cap = percentile(train_actual, OUTLIER_QUANTILE).over(season_window)
    weight = when(
        train_actual.isNotNull(), F.pow(0.5, col("weeks_back") / LEVEL_HALF_LIFE_WEEKS)
    )
    clipped = col("usual")
    age = col("weeks_back")

    def ewma(value: Column) -> Column:
        return try_divide(
            *(F.sum(term).over(destination_window) for term in (weight * value, weight))
        )

    slope = try_divide(
        ewma(age * clipped) - ewma(age) * ewma(clipped), ewma(age**2) - ewma(age) ** 2
    )
    trend_lag = greatest(-zeroifnull(slope) * ewma(age), -ewma(clipped))
    level = ewma(clipped) + TREND_DAMPING * trend_lag
    weekday_factor = try_divide(
        avg(clipped).over(weekday_window), avg(clipped).over(destination_window)
    )
    baseline_actual = when(
        col("weeks_back").between(0, BASELINE_WEEKS - 1), col("actual")
    )
    return (
        daily_series.withColumn(
            "usual", when(train_actual > cap, cap).otherwise(train_actual)
        )
        .withColumn("baseline", avg(baseline_actual).over(weekday_window))
        .withColumn("forecast", coalesce(level * weekday_factor, level, lit(0.0)))
        .where("weeks_back < 0")
        .select("destination", "write_date", "actual", "baseline", "forecast")
    )
