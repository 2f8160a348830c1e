"""Conversion funnels from page view and signup to enrolment and purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from daybook.functions.calendar import local_day, micros_between
from daybook.functions.measures import (
    effective_price,
    is_event_type,
    when_event_type,
    percent,
    sum_or_zero,
)
from daybook.operators.joins import salted_join
from daybook.operators.ranking import lower_median
from daybook.schema import BUSINESS_ZONE, LEARNER_KEY
from daybook.sources.workspace import materialize


def course_funnel(events: DataFrame) -> DataFrame:
    """Compute user counts and rates for the view, enrol, purchase, refund funnel per viewed course.

    Each step must come strictly after the previous one. Such a sequence exists if the first
    enrolment after the first view precedes the last purchase before the last refund. Computing
    the first view and last refund up front needs one join, where joining step by step needs three.
    """
    event_time = col("event_time")
    course_events = events.filter(col("course_id").isNotNull()).select(
        *LEARNER_KEY, "event_type", "event_time"
    )
    funnel_bounds = (
        course_events.filter(is_event_type("page_view", "refund"))
        .groupBy(*LEARNER_KEY)
        .agg(
            F.min(when_event_type("page_view", event_time)).alias("first_view"),
            F.max(when_event_type("refund", event_time)).alias("last_refund"),
        )
        .filter(col("first_view").isNotNull())
    )
    enrolled_at = F.min(
        when_event_type("enroll", when(event_time > col("first_view"), event_time))
    )
    last_purchase = F.max(when_event_type("purchase", event_time))
    last_purchase_before_refund = F.max(
        when_event_type("purchase", when(event_time < col("last_refund"), event_time))
    )
    step_conditions = {
        "enrolled": enrolled_at.isNotNull(),
        "purchased": last_purchase > enrolled_at,
        "refunded": last_purchase_before_refund > enrolled_at,
    }
    counts = (
        salted_join(
            course_events.filter(is_event_type("enroll", "purchase")),
            funnel_bounds,
            LEARNER_KEY,
            "right",
        )
        .groupBy(*LEARNER_KEY)
        .agg(*[condition.alias(step) for step, condition in step_conditions.items()])
        .groupBy("course_id")
        .agg(
            count("*").alias("viewed"),
            *[count_if(step).alias(step) for step in step_conditions]
        )
    )
    return counts.withColumns(
        {
            "enroll_pct": percent(col("enrolled"), col("viewed")),
            "purchase_pct": percent(col("purchased"), col("enrolled")),
            "refund_pct": percent(col("refunded"), col("purchased")),
        }
    )


def unpaid_enrollments(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Return paid-course enrolments with no later purchase, the amount due and errors since."""
    enrolled_at = col("enrolled_at")
    last_purchase = col("last_purchase")
    prices = courses.filter(~col("is_free")).select(
        "course_id", effective_price().alias("amount_due")
    )
    unpaid = (
        events.filter(is_event_type("enroll", "purchase"))
        .groupBy(*LEARNER_KEY)
        .agg(
            F.min(when_event_type("enroll", "event_time")).alias("enrolled_at"),
            F.max(when_event_type("purchase", "event_time")).alias("last_purchase"),
        )
        .filter(
            enrolled_at.isNotNull()
            & (last_purchase.isNull() | (last_purchase < enrolled_at))
        )
    )
    errors = events.filter(is_event_type("error") & col("course_id").isNotNull())
    with_errors = (
        salted_join(
            errors.select(*LEARNER_KEY, "event_time"), unpaid, LEARNER_KEY, "right"
        )
        .groupBy(*LEARNER_KEY, "enrolled_at")
        .agg(count_if(col("event_time") >= enrolled_at).alias("errors_after"))
    )
    with_prices = salted_join(with_errors, prices, ["course_id"])
    return with_prices.select(*LEARNER_KEY, "enrolled_at", "amount_due", "errors_after")


def signup_conversion(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Count users who enrolled and who purchased per signup day, with the median time to purchase.

    Uses each user's earliest signup and ignores events before it.
    """
    signups = (
        events.filter(is_event_type("signup"))
        .groupBy("user_id")
        .agg(F.min("event_time").alias("signed_up"))
    )
    conversions = events.filter(is_event_type("enroll", "purchase")).select(
        "user_id", "event_type", "event_time"
    )
    elapsed_us = micros_between("signed_up", "event_time")
    time_to_convert_us = when(elapsed_us >= 0, elapsed_us)
    histogram = materialize(
        salted_join(conversions, signups, ["user_id"], "right")
        .groupBy("user_id", "signed_up")
        .agg(
            F.min(when_event_type("enroll", time_to_convert_us)).alias("enroll_us"),
            F.min(when_event_type("purchase", time_to_convert_us)).alias("purchase_us"),
        )
        .groupBy(local_day("signed_up", zone).alias("signup_day"), "purchase_us")
        .agg(count("*").alias("users"), count("enroll_us").alias("enrolled")),
        "signup_waits",
    )
    counts = histogram.groupBy("signup_day").agg(
        F.sum("users").alias("signups"),
        F.sum("enrolled").alias("enrolled"),
        sum_or_zero(when(col("purchase_us").isNotNull(), col("users"))).alias(
            "purchased"
        ),
    )
    medians = lower_median(histogram, ["signup_day"], "purchase_us", "users")
    return counts.join(medians, "signup_day", "left").withColumnRenamed(
        "purchase_us", "median_purchase_us"
    )
