"""Standard analyses over the full event log. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, desc_nulls_last

from daybook.functions.calendar import MINUTE_US, bucket_start, local_day, local_hour
from daybook.functions.measures import (
    is_event_type,
    when_event_type,
    percent,
    revenue_measures,
    sum_or_zero,
)
from daybook.operators.ranking import with_share
from daybook.schema import BUSINESS_ZONE

# Hour and day boundaries in every time zone align with 15-minute UTC buckets.
ACTIVITY_GRAIN_US = 15 * MINUTE_US

TOP_N = 10


def activity(events: DataFrame) -> DataFrame:
    """Roll up the log to an ``events`` count and total ``amount`` per type and 15-minute bucket.

    Analyses by type, hour and day build on this rollup, so time zone conversion runs on a few rows
    instead of every event. They also accept it in place of raw events, so they can share one scan.
    """
    if "events" in events.columns:
        return events
    return events.groupBy(
        bucket_start("event_time", ACTIVITY_GRAIN_US).alias("event_time"), "event_type"
    ).agg(*activity_measures())


def activity_measures() -> list[Column]:
    """Return the aggregates for the activity rollup: ``events`` and ``amount``."""
    return [count("*").alias("events"), F.sum("amount").alias("amount")]


def error_measures() -> list[Column]:
    """Return aggregates over the activity rollup: ``errors``, ``total`` and ``error_rate_pct``."""
    errors = sum_or_zero(when_event_type("error", "events"))
    total = F.sum("events")
    return [
        errors.alias("errors"),
        total.alias("total"),
        percent(errors, total).alias("error_rate_pct"),
    ]


def get_first_visits(events: DataFrame) -> DataFrame:
    """Return each visitor's earliest page view as ``user_id`` and ``first_seen``."""
    views = events.filter(is_event_type("page_view"))
    return views.groupBy("user_id").agg(F.min("event_time").alias("first_seen"))


def event_type_share(events: DataFrame) -> DataFrame:
    """Return the count and percentage of events per type, in descending order of count."""
    event_count = F.sum("events") if "events" in events.columns else count("*")
    counts = events.groupBy("event_type").agg(event_count.alias("cnt"))
    return with_share(counts, "cnt", decimals=1).orderBy(desc("cnt"), "event_type")


def top_users(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` users by total event count, breaking ties by lowest id."""
    counts = events.groupBy("user_id").agg(count("*").alias("event_cnt"))
    return counts.orderBy(desc("event_cnt"), "user_id").limit(n)


def hour_of_day_profile(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Count events per local hour of day, across all days."""
    return (
        activity(events)
        .groupBy(local_hour(zone=zone).alias("hour_of_day"))
        .agg(F.sum("events").alias("cnt"))
        .orderBy("hour_of_day")
    )


def daily_error_rate(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Compute errors as a percentage of each day's total events, including the errors."""
    by_day = activity(events).groupBy(local_day(zone=zone).alias("day"))
    return by_day.agg(*error_measures()).orderBy("day")


def daily_revenue(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Compute purchases, refunds and net revenue per day.

    Refunds are attributed to the day they occur. Days with traffic but no payments report zeros.
    """
    by_day = activity(events).groupBy(local_day(zone=zone).alias("day"))
    return by_day.agg(*revenue_measures()).orderBy("day")


def count_new_visitors_per_day(
    visitors: DataFrame, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Count visitors by the local day of ``first_seen``. The result is unordered."""
    by_day = visitors.groupBy(local_day("first_seen", zone).alias("day"))
    return by_day.agg(count("*").alias("new_visitors"))


def daily_new_visitors(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Count users by first page view day. Without full history, returning users count as new."""
    return count_new_visitors_per_day(get_first_visits(events), zone).orderBy("day")


def sales_measures() -> list[Column]:
    """Return purchase aggregates: ``purchase_cnt`` and gross ``revenue`` (null if no amounts)."""
    return [count("*").alias("purchase_cnt"), F.sum("amount").alias("revenue")]


def top_courses(events: DataFrame, courses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` catalogued courses by gross revenue, breaking ties by lowest id.

    Sales are pre-aggregated, so the join processes one row per course.
    """
    sales = (
        events.filter(is_event_type("purchase"))
        .groupBy("course_id")
        .agg(*sales_measures())
    )
    return (
        sales.join(courses, "course_id")
        .select("course_id", "title", "category", "purchase_cnt", "revenue")
        .orderBy(desc_nulls_last("revenue"), "course_id")
        .limit(n)
    )


def summarize_load(events: DataFrame) -> DataFrame:
    """Return a single row with the event count and the first and last event times."""
    return events.agg(
        count("*").alias("total"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
