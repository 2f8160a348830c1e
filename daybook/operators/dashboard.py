"""Dashboard panel queries, computed for multiple time ranges at once.

``ranges`` has the columns ``range_id``, ``range_start`` and ``range_end``. Most panels are derived
from :func:`aggregate_range_activity`, so several of them can share one scan of the event log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, desc

from daybook.functions.calendar import DAY_US, HOUR_US, bucket_start, local_day
from daybook.functions.measures import (
    RED_THRESHOLD_PCT,
    YELLOW_THRESHOLD_PCT,
    sum_event_amount,
    error_status,
    net_amount,
    when_event_type,
    percent,
    sum_or_zero,
)
from daybook.operators.analyses import (
    ACTIVITY_GRAIN_US,
    TOP_N,
    activity_measures,
    error_measures,
    get_first_visits,
)
from daybook.operators.ranges import aggregate_by_slot
from daybook.operators.ranking import top_per_group
from daybook.schema import BUSINESS_ZONE, EVENT_TYPES


def aggregate_range_activity(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate ``events`` and ``amount`` by range, event type and slot of up to 15 minutes."""
    return aggregate_by_slot(
        events, ranges, ["event_type"], activity_measures(), ACTIVITY_GRAIN_US
    )


def _aggregate_by_range(
    df: DataFrame, ranges: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate by range, padding each with a row of nulls to preserve empty ranges."""
    padded = df.unionByName(ranges.select("range_id"), allowMissingColumns=True)
    return padded.groupBy("range_id").agg(*measures)


def total_events(activity: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the events in each range."""
    return _aggregate_by_range(
        activity, ranges, sum_or_zero("events").alias("total_events")
    )


def error_rate(
    activity: DataFrame,
    ranges: DataFrame,
    yellow_threshold: float = YELLOW_THRESHOLD_PCT,
    red_threshold: float = RED_THRESHOLD_PCT,
) -> DataFrame:
    """Compute each range's overall error percentage and status; null for an empty range."""
    status = error_status(col("error_rate_pct"), yellow_threshold, red_threshold)
    rates = _aggregate_by_range(activity, ranges, *error_measures())
    return rates.select("range_id", "error_rate_pct", status.alias("status"))


def net_revenue(activity: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute purchases minus refunds per range, attributing refunds to their own event time."""
    return _aggregate_by_range(activity, ranges, net_amount().alias("net_amount"))


def type_counts(activity: DataFrame) -> DataFrame:
    """Count events by type in each range."""
    return activity.groupBy("range_id", "event_type").agg(F.sum("events").alias("cnt"))


def compute_type_shares(activity: DataFrame) -> DataFrame:
    """Return :func:`type_counts` with each type's percentage of its range, for pie chart labels."""
    total = F.sum("cnt").over(Window.partitionBy("range_id"))
    return type_counts(activity).withColumn(
        "pct", percent(col("cnt"), total, decimals=1)
    )


def _series_time(bucket_us: int) -> Column:
    if bucket_us <= 0 or bucket_us % ACTIVITY_GRAIN_US:
        raise ValueError("the buckets of a series must be whole quarter hours")
    return bucket_start("event_time", bucket_us).alias("time")


def series_by_type(activity: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Return each range's series in long format: ``time``, ``metric`` (event type), ``value``."""
    return activity.groupBy(
        "range_id", _series_time(bucket_us), col("event_type").alias("metric")
    ).agg(F.sum("events").alias("value"))


def series_wide(activity: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Return each range's time series with one column per event type, null where it is absent."""
    counts = [
        F.sum(when_event_type(name, "events")).alias(name) for name in EVENT_TYPES
    ]
    return activity.groupBy("range_id", _series_time(bucket_us)).agg(*counts)


def compute_daily_revenue(activity: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Sum purchase and refund amounts per range and day, with an ``MM-dd`` label."""
    day = local_day(zone=zone)
    return activity.groupBy(
        "range_id", day.alias("day"), date_format(day, "MM-dd").alias("day_label")
    ).agg(
        sum_event_amount("purchase").alias("purchase_amount"),
        sum_event_amount("refund").alias("refund_amount"),
    )


def new_visitors(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the users whose first-ever page view falls in each range.

    First visits are computed over the whole log before filtering by range; filtering first would
    count returning users as new.
    """
    first_visits = get_first_visits(events).select(
        col("first_seen").alias("event_time")
    )
    counts = aggregate_by_slot(
        first_visits, ranges, [], [count("*").alias("users")], DAY_US
    )
    return _aggregate_by_range(
        counts, ranges, sum_or_zero("users").alias("new_visitors")
    )


def top_users(events: DataFrame, ranges: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` most active users in each range, breaking ties by lowest user id."""
    counts = (
        aggregate_by_slot(
            events, ranges, ["user_id"], [count("*").alias("events")], DAY_US
        )
        .groupBy("range_id", "user_id")
        .agg(F.sum("events").alias("event_cnt"))
    )
    ranked_users = top_per_group(
        counts, ["range_id"], [desc("event_cnt"), "user_id"], n
    )
    return ranked_users.select("range_id", "rank", "user_id", "event_cnt")
