"""Tables derived from the event log, for queries that are too expensive to run on raw events."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    hll_union_agg,
    least,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DateType, LongType

from daybook.functions.calendar import local_day
from daybook.functions.measures import sum_or_zero
from daybook.models.recommendations import recommend_courses
from daybook.operators import audience, catalogue, copies, sketches
from daybook.operators.periods import business_day, filter_days
from daybook.schema import EVENT_SCHEMA, extend_schema
from daybook.sources.store import Store, Table

DAILY_ROLLUP = Table(
    "daily_rollup",
    "day date, event_type string, events bigint, users bigint, amount_sum bigint",
    day_column="day",
)
VISITORS = Table(
    "visitors",
    "user_id string, first_seen timestamp, last_seen timestamp, action string",
)
VISITOR_SKETCHES = Table(
    "visitor_sketches", "hour timestamp, sketch binary", order=("hour",)
)
DISTINCT_EVENTS = Table(
    "distinct_events",
    extend_schema(
        EVENT_SCHEMA,
        copies=LongType(),
        conflicting=BooleanType(),
        event_date=DateType(),
    ),
    day_column="event_date",
    order=("event_time",),
)
COURSE_DAILY_METRICS = Table(
    "course_daily_metrics",
    "day date, course_id string, category string, page_views bigint, visitors bigint, "
    "new_visitors bigint, enrolls bigint, purchase_amount bigint, refund_amount bigint, "
    "net_amount bigint",
    day_column="day",
    order=("course_id",),
)
USERS = Table(
    "users",
    "user_id string, first_event timestamp, last_event timestamp, active_days bigint, "
    "sessions bigint, courses_enrolled bigint, net_amount bigint, top_category string",
)
RECOMMENDATIONS = Table(
    "recommendations", "user_id string, rank int, course_id string, score double"
)


def refresh_daily_rollup(
    store: Store, events: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Recompute event counts, distinct users and amounts by day and type, for ``days`` if given.

    Distinct counts are not additive, so a day with late-arriving rows is recomputed from all its
    events. Returns the full stored rollup.
    """
    if days is not None:
        events = filter_days(events, days)
    rollup = events.groupBy(business_day(events).alias("day"), "event_type").agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        sum_or_zero("amount").alias("amount_sum"),
    )
    return store.publish(DAILY_ROLLUP, rollup, days)


def _merge_visitors(existing: DataFrame, updates: DataFrame) -> DataFrame:
    joined = existing.select(
        "user_id", struct("first_seen", "last_seen").alias("known")
    ).join(updates, "user_id", "full")
    first_seen = least("first_seen", "known.first_seen").alias("first_seen")
    last_seen = greatest("last_seen", "known.last_seen").alias("last_seen")
    action = (
        when(col("known").isNull(), "inserted")
        .when(col("known") == struct(first_seen, last_seen), "unchanged")
        .otherwise("updated")
    )
    return joined.select("user_id", first_seen, last_seen, action.alias("action"))


def upsert_visitors(store: Store, events: DataFrame) -> DataFrame:
    """Upsert visitors from ``events``, keeping each one's earliest and latest page view time.

    The table retains first visits after their partitions are retired from the live table. Returns
    the stored table, with the ``action`` that this call applied to each visitor.
    """
    with store.change() as txn:
        existing = txn.before.read(VISITORS)
        txn.replace(
            VISITORS, _merge_visitors(existing, audience.get_visitor_spans(events))
        )
    return txn.after.read(VISITORS)


def update_visitor_sketches(store: Store, events: DataFrame) -> DataFrame:
    """Merge ``events`` into the stored hourly HLL sketches. Reprocessing events has no effect."""
    with store.change() as txn:
        merged = (
            txn.before.read(VISITOR_SKETCHES)
            .unionByName(sketches.build_hourly_visitor_sketches(events))
            .groupBy("hour")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
        txn.replace(VISITOR_SKETCHES, merged)
    return txn.after.read(VISITOR_SKETCHES)


def publish_distinct_events(store: Store, events: DataFrame) -> DataFrame:
    """Publish a copy of the event log, deduplicated by event id and partitioned by day."""
    deduplicated = copies.dedup_events(events).withColumn("event_date", local_day())
    return store.publish(DISTINCT_EVENTS, deduplicated).drop("event_date")


def publish_course_metrics(
    store: Store, events: DataFrame, courses: DataFrame
) -> DataFrame:
    """Publish daily per-course metrics for course creators."""
    return store.publish(
        COURSE_DAILY_METRICS, catalogue.course_daily_metrics(events, courses)
    )


def publish_users(store: Store, events: DataFrame, courses: DataFrame) -> DataFrame:
    """Publish one profile per user, since the source data has no user table."""
    return store.publish(USERS, audience.user_summary(events, courses))


def publish_recommendations(
    store: Store, events: DataFrame, courses: DataFrame
) -> DataFrame:
    """Publish ten course recommendations for each user."""
    return store.publish(RECOMMENDATIONS, recommend_courses(events, courses))
