"""Course and category metrics for content and pricing analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from daybook.functions.calendar import local_day
from daybook.functions.measures import (
    count_event_type,
    effective_price,
    exact_ratio,
    is_discounted,
    is_event_type,
    when_event_type,
    revenue_measures,
)
from daybook.operators.joins import salted_join
from daybook.schema import BUSINESS_ZONE, LEARNER_KEY


def filter_course_views(events: DataFrame) -> DataFrame:
    """Return course page views, excluding home and search page views."""
    return events.filter(is_event_type("page_view") & col("course_id").isNotNull())


def get_course_interactions(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Return one row per user and catalogued course they viewed or enrolled in, with its category.

    ``touched_at`` is the earliest time of either, and ``enrolled_at`` the first enrolment, if any.
    """
    return (
        events.filter(is_event_type("page_view", "enroll"))
        .groupBy(*LEARNER_KEY)
        .agg(
            F.min("event_time").alias("touched_at"),
            F.min(when_event_type("enroll", "event_time")).alias("enrolled_at"),
        )
        .transform(salted_join, courses.select("course_id", "category"), ["course_id"])
    )


def course_pricing(courses: DataFrame) -> DataFrame:
    """Compute total, free and discounted course counts and the mean paid price per category."""
    is_paid = ~col("is_free")
    mean_price = exact_ratio(
        F.sum(when(is_paid, effective_price())), count_if(is_paid), 2
    )
    return courses.groupBy("category").agg(
        count("*").alias("courses"),
        count_if("is_free").alias("free_courses"),
        count_if(is_paid & is_discounted()).alias("discounted_courses"),
        mean_price.alias("avg_paid_price"),
    )


def course_daily_metrics(
    events: DataFrame, courses: DataFrame, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Compute traffic, new visitors, enrolments and revenue per catalogued course and day.

    The catalogue is joined after aggregating to one row per course and day.
    """
    has_viewed = col("page_views") > 0
    first_day = F.min(when(has_viewed, col("day"))).over(
        Window.partitionBy(*LEARNER_KEY)
    )
    measures = {
        "page_views": F.sum("page_views"),
        "visitors": count_if(has_viewed),
        "new_visitors": count_if(col("day") == col("first_day")),
        "enrolls": F.sum("enrolls"),
        "purchase_amount": F.sum("purchase_amount"),
        "refund_amount": F.sum("refund_amount"),
        "net_amount": F.sum("net_amount"),
    }
    return (
        events.filter(col("course_id").isNotNull())
        .groupBy(*LEARNER_KEY, local_day(zone=zone).alias("day"))
        .agg(
            count_event_type("page_view").alias("page_views"),
            count_event_type("enroll").alias("enrolls"),
            *revenue_measures(),
        )
        .withColumn("first_day", first_day)
        .groupBy("day", "course_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(courses.select("course_id", "category"), "course_id")
        .select("day", "course_id", "category", *measures)
    )
