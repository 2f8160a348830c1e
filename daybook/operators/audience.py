"""Audience metrics: daily KPIs, cohort retention, rolling active users and user summaries.

Distinct user counts are exact. Events are first deduplicated to one row per user and period, so a
user's window partition is bounded by the number of periods, regardless of their event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    unix_date,
    when,
)

from daybook.functions.calendar import local_day, local_week
from daybook.functions.measures import (
    count_event_type,
    is_event_type,
    net_amount,
    when_event_type,
    zero_if_null,
    percent,
    sum_or_zero,
)
from daybook.operators.joins import salted_join
from daybook.schema import BUSINESS_ZONE, LEARNER_KEY
from daybook.sources.workspace import materialize_with_metrics


def compute_daily_kpis(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Count page views, distinct visitors, signups and enrolments per day."""
    return events.groupBy(local_day(zone=zone).alias("day")).agg(
        count_event_type("page_view").alias("page_views"),
        count_distinct(when_event_type("page_view", "user_id")).alias("visitors"),
        count_event_type("signup").alias("signups"),
        count_event_type("enroll").alias("enrolls"),
    )


def get_visitor_spans(events: DataFrame) -> DataFrame:
    """Return each visitor's first and last page view times as ``first_seen`` and ``last_seen``."""
    return (
        events.filter(is_event_type("page_view"))
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def cohort_retention(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Compute weekly page view retention by first-visit cohort, including zero-activity weeks."""
    page_views = events.filter(is_event_type("page_view"))
    weekly_active_users = (
        page_views.select("user_id", local_week(zone=zone).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("users"))
    )
    cohorts = weekly_active_users.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("week", "users"))).alias("users_by_week")
    )
    last_week = cohorts.agg(F.max(array_max(map_keys("users_by_week")))).scalar()
    max_offset = (datediff("last_week", "cohort_week") / 7).cast("int")
    cohort_size = col("users_by_week")[col("cohort_week")]
    retained_users = zero_if_null(
        col("users_by_week")[date_add("cohort_week", col("week_offset") * 7)]
    )
    return (
        cohorts.withColumn("last_week", last_week)
        .withColumn("week_offset", explode(sequence(lit(0), max_offset)))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_users"),
            retained_users.alias("active_users"),
            percent(retained_users, cohort_size).alias("retention_pct"),
        )
    )


def rolling_active_users(
    events: DataFrame,
    window_sizes: Sequence[int] = (1, 7, 28),
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Count distinct visitors for each day over trailing windows of ``window_sizes`` days.

    On any day a user is counted through their latest visit, which is valid until their next one.
    Visits are aggregated by day and validity period (``stands``) before being exploded across
    dates, which avoids replicating each user for every day of a window.
    """
    days_to_next = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    visit_counts, metrics = materialize_with_metrics(
        events.filter(is_event_type("page_view"))
        .select("user_id", local_day(zone=zone).alias("day"))
        .distinct()
        .withColumn("stands", least(days_to_next, lit(max(window_sizes))))
        .groupBy("day", "stands")
        .agg(count("*").alias("users")),
        "visit_tallies",
        last_day=F.max(unix_date("day")),
    )
    date_spine = visit_counts.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    visitor_aggs = [
        sum_or_zero(when(col("age") < days, col("users"))).alias(f"visitors_{days}d")
        for days in window_sizes
    ]
    return (
        visit_counts.withColumn("age", explode(sequence(lit(0), col("stands") - 1)))
        .withColumn("day", date_add("day", "age"))
        .filter(unix_date("day") <= metrics["last_day"])
        .unionByName(
            date_spine.select(explode("days").alias("day")), allowMissingColumns=True
        )
        .groupBy("day")
        .agg(*visitor_aggs)
    )


def user_summary(
    events: DataFrame, courses: DataFrame, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Summarise each user's time span, activity, net spend and most viewed category."""
    activity = events.groupBy("user_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        count_distinct(when_event_type("page_view", local_day(zone=zone))).alias(
            "active_days"
        ),
        count_distinct(when_event_type("page_view", "session_id")).alias("sessions"),
        net_amount().alias("net_amount"),
    )
    is_viewed_category = col("category").isNotNull() & (col("views") > 0)
    most_viewed = F.min(when(is_viewed_category, struct(-col("views"), "category")))
    course_engagement = (
        events.filter(
            is_event_type("page_view", "enroll") & col("course_id").isNotNull()
        )
        .groupBy(*LEARNER_KEY)
        .agg(
            count_event_type("page_view").alias("views"),
            bool_or(is_event_type("enroll")).alias("enrolled"),
        )
        .transform(
            salted_join, courses.select("course_id", "category"), ["course_id"], "left"
        )
        .groupBy("user_id", "category")
        .agg(F.sum("views").alias("views"), count_if("enrolled").alias("enrolled"))
        .groupBy("user_id")
        .agg(
            F.sum("enrolled").alias("enrolled"),
            most_viewed["category"].alias("top_category"),
        )
    )
    return activity.join(course_engagement, "user_id", "left").select(
        "user_id",
        "first_event",
        "last_event",
        "active_days",
        "sessions",
        zero_if_null("enrolled").alias("courses_enrolled"),
        "net_amount",
        "top_category",
    )
