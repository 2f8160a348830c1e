"""Data quality checks beyond the table's constraints: violation counts per rule, zeros included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from daybook.functions.calendar import HOUR_US
from daybook.functions.measures import (
    count_event_type,
    effective_price,
    is_event_type,
    when_event_type,
    sum_or_zero,
)
from daybook.operators.joins import salted_join
from daybook.operators.revenue import refund_match
from daybook.schema import LEARNER_KEY, SESSION_KEY

# Minimum and maximum hours between a purchase and a valid refund, both inclusive.
REFUND_HOURS = (1, 72)


def _aggregate_by_rule(rows: DataFrame, **rules: Column) -> DataFrame:
    """Evaluate each rule's aggregate over ``rows`` and unpivot to one row per rule."""
    totals = rows.agg(*[agg_expr.alias(rule) for rule, agg_expr in rules.items()])
    return totals.unpivot([], list(rules), "rule", "violations")


def _excess_count(count: Column) -> Column:
    return greatest(count - 1, lit(0))


def _is_not_true(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~coalesce(condition, lit(False))


def audit_event_rows(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Count duplicate ids, unknown courses, fields invalid for the event type, and wrong prices.

    Events are pre-aggregated by course and price paid before the join to the catalogue.
    """
    has_course = col("course_id").isNotNull()
    nullability_rules = {
        "amount_shape": col("amount").isNotNull()
        != is_event_type("purchase", "refund"),
        "error_code_shape": col("error_code").isNotNull() != is_event_type("error"),
        "course_shape": when(has_course, is_event_type("signup")).otherwise(
            is_event_type("enroll", "purchase", "refund")
        ),
    }
    event_counts = events.groupBy(
        "course_id",
        is_event_type("purchase").alias("is_purchase"),
        when_event_type("purchase", "amount").alias("paid"),
    ).agg(
        F.count("*").alias("rows"),
        *[
            count_if(is_violation).alias(rule)
            for rule, is_violation in nullability_rules.items()
        ],
    )
    in_catalogue = col("is_free").isNotNull()
    is_mispriced = col("is_free") | _is_not_true(col("paid") == effective_price())
    row_violations = _aggregate_by_rule(
        event_counts.join(courses, "course_id", "left"),
        orphan_course=sum_or_zero(when(has_course & ~in_catalogue, col("rows"))),
        **{rule: sum_or_zero(rule) for rule in nullability_rules},
        wrong_price=sum_or_zero(
            when(col("is_purchase") & in_catalogue & is_mispriced, col("rows"))
        ),
    )
    duplicate_violations = _aggregate_by_rule(
        events, duplicate_event_id=F.count("*") - count_distinct("event_id")
    )
    return duplicate_violations.unionByName(row_violations)


def _audit_sessions_and_signups(events: DataFrame) -> DataFrame:
    """Count session entry and signup violations, aggregating by session then user with no join."""
    sort_key = struct("event_time", "event_id", "event_type", "course_id")
    sessions = events.groupBy(*SESSION_KEY).agg(
        F.min(when(~is_event_type("refund"), sort_key)).alias("entry"),
        F.min(when_event_type("refund", sort_key)).alias("first_refund"),
        count_event_type("signup").alias("signups"),
    )
    is_invalid_entry = (col("entry.event_type") != "page_view") | col(
        "entry.course_id"
    ).isNotNull()
    first_event = least("entry", "first_refund")
    session_sort_key = struct(
        first_event["event_time"],
        first_event["event_id"],
        first_event["event_type"],
        "session_id",
    )
    users = sessions.groupBy("user_id").agg(
        count_if(is_invalid_entry).alias("bad_entries"),
        F.sum("signups").alias("signups"),
        min_by("signups", session_sort_key).alias("in_first_session"),
    )
    return _aggregate_by_rule(
        users,
        session_entry=sum_or_zero("bad_entries"),
        repeat_signup=sum_or_zero(_excess_count(col("signups"))),
        late_signup=sum_or_zero(col("signups") - col("in_first_session")),
    )


def _audit_funnel(events: DataFrame) -> DataFrame:
    """Check that enrolments are unique and follow a view, and purchases follow an enrolment."""
    event_time = col("event_time")
    has_course = col("course_id").isNotNull()
    first_times = (
        events.filter(is_event_type("page_view", "enroll") & has_course)
        .groupBy(*LEARNER_KEY)
        .agg(
            F.min(when_event_type("page_view", event_time)).alias("first_view"),
            F.min(when_event_type("enroll", event_time)).alias("first_enroll"),
        )
    )
    conversions = events.filter(is_event_type("enroll", "purchase")).select(
        *LEARNER_KEY, "event_type", event_time
    )
    lacks_prior_view = is_event_type("enroll") & _is_not_true(
        col("first_view") < event_time
    )
    lacks_prior_enroll = is_event_type("purchase") & _is_not_true(
        col("first_enroll") < event_time
    )
    learners = (
        salted_join(conversions, first_times, LEARNER_KEY, "left")
        .groupBy(*LEARNER_KEY)
        .agg(
            count_event_type("enroll").alias("enrolls"),
            count_if(lacks_prior_view).alias("unviewed"),
            count_if(lacks_prior_enroll).alias("unenrolled"),
        )
    )
    return _aggregate_by_rule(
        learners,
        repeat_enroll=sum_or_zero(when(has_course, _excess_count(col("enrolls")))),
        enroll_without_view=sum_or_zero("unviewed"),
        purchase_without_enroll=sum_or_zero("unenrolled"),
    )


def audit_event_order(events: DataFrame) -> DataFrame:
    """Count violations of the event order: home page, signup, view, enrolment, purchase, refund."""
    min_delay_us, max_delay_us = (hours * HOUR_US for hours in REFUND_HOURS)
    is_valid_refund = col("is_full") & col("delay_us").between(
        min_delay_us, max_delay_us
    )
    refund_violations = _aggregate_by_rule(
        refund_match(events), bad_refund=count_if(_is_not_true(is_valid_refund))
    )
    return (
        _audit_sessions_and_signups(events)
        .unionByName(_audit_funnel(events))
        .unionByName(refund_violations)
    )
