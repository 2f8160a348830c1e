"""Detect ingestion outages and volume spikes, which the error rate does not reveal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    get,
    lead,
    sequence,
    sort_array,
    when,
)

from daybook.functions.calendar import local_day
from daybook.functions.measures import when_event_type, sum_or_zero
from daybook.operators.analyses import activity
from daybook.schema import BUSINESS_ZONE, EVENT_TYPES

# Each day is compared with the median of this many preceding days, and may differ by this factor.
BASELINE_DAYS = 7
TOLERATED_FACTOR = 2


def volume_anomalies(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Return the actual and expected event counts and a ``status`` per complete day and event type.

    Days without rows count as zero, and the day of the latest event is excluded as incomplete. The
    events are scanned once, and all later steps operate on daily aggregates.
    """
    counts = [
        sum_or_zero(when_event_type(name, "events")).alias(name) for name in EVENT_TYPES
    ]
    active_days = (
        activity(events).groupBy(local_day(zone=zone).alias("busy_day")).agg(*counts)
    )
    fill_dates = sequence("busy_day", date_sub("next_busy_day", 1))
    daily_counts = (
        active_days.withColumn(
            "next_busy_day", lead("busy_day").over(Window.orderBy("busy_day"))
        )
        .withColumn("day", explode(fill_dates))
        .unpivot(["day", "busy_day"], list(EVENT_TYPES), "event_type", "events")
        .withColumn("events", expr("IF(day = busy_day, events, 0)"))
    )

    baseline_window = (
        Window.partitionBy("event_type").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    )
    median = get(
        sort_array(collect_list("events").over(baseline_window)), BASELINE_DAYS // 2
    )
    baseline = when(count("*").over(baseline_window) == BASELINE_DAYS, median)
    actual = col("events")
    expected = col("expected")
    status = (
        when(expected.isNull(), "unknown")
        .when((actual == 0) & (expected > 0), "missing")
        .when(actual * TOLERATED_FACTOR < expected, "low")
        .when(actual > expected * TOLERATED_FACTOR, "high")
        .otherwise("normal")
    )
    with_baseline = daily_counts.select(
        "day", "event_type", "events", baseline.alias("expected")
    )
    return with_baseline.withColumn("status", status)
