"""Revenue analyses: refund attribution and category rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get,
    grouping_id,
    lit,
    struct,
    when,
)

from daybook.functions.calendar import local_day, local_week, micros_between
from daybook.functions.measures import (
    sum_event_amount,
    is_event_type,
    net_amount,
    when_event_type,
    revenue_measures,
    sum_or_zero,
)
from daybook.operators.history import with_history
from daybook.operators.joins import salted_join
from daybook.schema import BUSINESS_ZONE, LEARNER_KEY

# Aggregation levels of the category report, indexed by Spark's grouping id for (week, category).
ROLLUP_LEVELS = ("week_category", "week", "category", "total")


def _match_refunds_to_purchases(events: DataFrame) -> DataFrame:
    """Return purchases and refunds, with each refund's latest earlier purchase in ``reverses``.

    Refunds sort before purchases with the same timestamp, so they never match them. Ties between
    purchases are broken by the highest event id, then the highest amount.
    """
    payments = events.filter(is_event_type("purchase", "refund")).withColumn(
        "is_purchase", is_event_type("purchase")
    )
    can_match = col("is_purchase") & col("course_id").isNotNull()
    history = with_history(
        payments,
        LEARNER_KEY,
        ["event_time", "is_purchase", "event_id", "amount"],
        purchase=when(can_match, struct("event_id", "event_time", "amount")),
    )
    return history.withColumns(
        {
            "event_type": when(col("is_purchase"), "purchase").otherwise("refund"),
            "reverses": when(~col("is_purchase"), col("purchase")),
        }
    )


def refund_match(events: DataFrame) -> DataFrame:
    """Match each refund to the latest earlier purchase for the same user and course.

    ``purchase_id``, ``delay_us`` and ``is_full`` are null for unmatched refunds.
    """
    same_amount = coalesce(col("amount") == col("reverses.amount"), lit(False))
    refunds = _match_refunds_to_purchases(events).filter(is_event_type("refund"))
    return refunds.select(
        col("event_id").alias("refund_id"),
        col("reverses.event_id").alias("purchase_id"),
        *LEARNER_KEY,
        "amount",
        micros_between("reverses.event_time", "event_time").alias("delay_us"),
        when(col("reverses").isNotNull(), same_amount).alias("is_full"),
    )


def revenue_by_purchase_day(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Compute daily revenue, attributing each refund to the day of its original purchase.

    Unmatched refunds stay on their own day and are reported separately.
    """
    booked_at = coalesce("reverses.event_time", "event_time")
    is_matched = col("reverses").isNotNull()
    refund_amount = when_event_type("refund", "amount")
    return (
        _match_refunds_to_purchases(events)
        .groupBy(local_day(booked_at, zone).alias("day"))
        .agg(
            sum_event_amount("purchase").alias("purchase_amount"),
            sum_or_zero(when(is_matched, refund_amount)).alias("matched_refund_amount"),
            sum_or_zero(when(~is_matched, refund_amount)).alias(
                "unmatched_refund_amount"
            ),
            net_amount().alias("kept_amount"),
        )
    )


def category_revenue_rollup(
    events: DataFrame, courses: DataFrame, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Aggregate buyers and revenue by week and category, with subtotals and a grand total.

    Payments are pre-aggregated by buyer, course and week before the catalogue join and the cube.
    """
    user_totals = (
        events.filter(is_event_type("purchase", "refund"))
        .groupBy(local_week(zone=zone).alias("week"), *LEARNER_KEY, "event_type")
        .agg(F.sum("amount").alias("amount"))
        .transform(salted_join, courses.select("course_id", "category"), ["course_id"])
    )
    cube = user_totals.cube("week", "category").agg(
        get(lit(list(ROLLUP_LEVELS)), grouping_id().cast("int")).alias("level"),
        count_distinct(when_event_type("purchase", "user_id")).alias("buyers"),
        *revenue_measures(),
    )
    return cube.select(
        "level",
        "week",
        "category",
        "buyers",
        "purchase_amount",
        "refund_amount",
        "net_amount",
    )
