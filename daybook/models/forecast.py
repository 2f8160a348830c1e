"""Week-ahead hourly traffic forecast based on daily and weekly seasonality and trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    median,
    sqrt,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from daybook.functions.calendar import HOUR_US, floor_div, local_day, local_hour
from daybook.functions.measures import zero_if_null
from daybook.models.fitting import fit_and_predict
from daybook.schema import BUSINESS_ZONE
from daybook.session import create_small_df
from daybook.sources.workspace import materialize_with_metrics

WEEK_HOURS = 168

# Age at which an hour's sample weight decays to a quarter. Weights never reach zero.
DECAY_HOURS = 12 * WEEK_HOURS

# Time scale of the trend feature, which lets the ridge penalty shrink it on a short history.
TREND_HOURS = 8 * WEEK_HOURS

# An hour is a burst if its traffic exceeds this multiple of the baseline for its time of day.
BURST_FACTOR = 3

# Sample weight for hours in an outage, defined as a day with no events.
OUTAGE_WEIGHT = 0.01


def forecast_traffic(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Return ``actual`` and ``forecast`` event counts for the log's last 168 complete hours.

    One ridge Poisson regression is fitted to all hours before that week. Older hours, outages and
    bursts are downweighted because they are less predictive of the forecast week.
    """
    spark = events.sparkSession
    hour = col("hour")
    counts, bounds = materialize_with_metrics(
        events.groupBy(
            floor_div(unix_micros("event_time"), HOUR_US).alias("hour")
        ).count(),
        "hourly_traffic",
        first=F.min(hour),
        last=F.max(hour),
    )
    if bounds["last"] is None:
        return create_small_df(
            spark, "hour_start timestamp, actual bigint, forecast double"
        )

    week_start = bounds["last"] - WEEK_HOURS
    hour_start = timestamp_micros(hour * HOUR_US)
    hourly_traffic = (
        spark.range(min(bounds["first"], week_start), bounds["last"])
        .toDF("hour")
        .join(counts, "hour", "left")
        .select(
            hour,
            hour_start.alias("hour_start"),
            local_day(hour_start, zone).alias("day"),
            local_hour(hour_start, zone).alias("time_of_day"),
            zero_if_null("count").alias("actual"),
        )
    )

    is_running = F.sum("actual").over(Window.partitionBy("day")) > 0
    uptime_count = when(col("is_running"), col("actual"))
    baseline = (
        zero_if_null(median(uptime_count).over(Window.partitionBy("time_of_day"))) + 1
    )
    train_df = (
        hourly_traffic.filter(hour < week_start)
        .withColumn("is_running", is_running)
        .withColumn("burst_from", BURST_FACTOR * (baseline + sqrt(baseline)))
    )
    weight = (
        when(col("is_running"), 1.0).otherwise(OUTAGE_WEIGHT)
        * (col("burst_from") / greatest("burst_from", "actual")) ** 2
        * (DECAY_HOURS / (DECAY_HOURS + week_start - hour)) ** 2
    )
    features = [
        *(col("time_of_day") == value for value in range(24)),
        *(weekday("day") == value for value in range(7)),
        (hour - week_start) / TREND_HOURS,
    ]
    test_df = hourly_traffic.filter(hour >= week_start)
    test_df = fit_and_predict(
        train_df, test_df, features, "actual", "poisson", weight=weight
    )
    return test_df.select("hour_start", "actual", col("prediction").alias("forecast"))
