"""Propensity models for enrolment after a first view and for a refund after a purchase.

Both score *examples*: a user, a course, a ``time``, and an ``outcome`` label that matures after a
fixed horizon. Features are the course price and the historical outcome rates of user and course.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    timestamp_micros,
    unix_micros,
    when,
)

from daybook.functions.calendar import (
    DAY_US,
    floor_div,
    timestamp_literal,
    micros_between,
)
from daybook.functions.measures import (
    effective_price,
    is_discounted,
    is_event_type,
    zero_if_null,
)
from daybook.models.fitting import WEEK, fit_and_predict, get_log_end_time
from daybook.operators.catalogue import filter_course_views
from daybook.operators.history import with_history
from daybook.operators.joins import salted_join
from daybook.schema import LEARNER_KEY
from daybook.sources.workspace import materialize, materialize_with_metrics

ENROLL_HORIZON = timedelta(hours=1)
REFUND_HORIZON = timedelta(hours=72)

# Pseudo-count for smoothing historical rates towards the base rate.
PRIOR_CASES = 8

# Prices are scaled as price / (price + TYPICAL_PRICE), so an outlier cannot dominate a score.
TYPICAL_PRICE = 100_000


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _compute_historical_totals(
    examples: DataFrame, key: str, horizon: timedelta
) -> DataFrame:
    """Per ``key`` and active day, count examples and positives from earlier, fully matured days.

    Running sums are computed over daily totals, so each window partition has one row per day.
    """
    lag_days = 1 + math.ceil(horizon / timedelta(days=1))
    window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -lag_days)
    )
    sums = [
        zero_if_null(F.sum(name).over(window)).alias(f"{key}_{name}")
        for name in ("cases", "hits")
    ]
    return (
        examples.groupBy(key, "day")
        .agg(count("*").alias("cases"), count_if("outcome").alias("hits"))
        .select(key, "day", *sums)
    )


def _build_features(base_rate: float) -> list[Column]:
    price = when(col("is_free"), 0.0).otherwise(greatest(effective_price(), lit(0.0)))
    features = [col("is_free"), is_discounted(), price / (price + TYPICAL_PRICE)]
    for key in LEARNER_KEY:
        total = col(f"{key}_cases")
        positives = col(f"{key}_hits")
        rate = (positives + PRIOR_CASES * base_rate) / (total + PRIOR_CASES)
        features.append(log(rate / (1 - rate)))
    return features


def _fit_and_score(
    examples: DataFrame, courses: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Train on examples whose labels matured before ``cutoff``, and score those at or after it."""
    is_mature = col("time") < timestamp_literal(cutoff - horizon)
    with_day = examples.withColumn("day", floor_div(unix_micros("time"), DAY_US))
    prices = courses.select("course_id", "price", "discount_price", "is_free")
    examples, train_metrics = materialize_with_metrics(
        salted_join(with_day, prices, ["course_id"]),
        "cases",
        cases=count_if(is_mature),
        hits=count_if(is_mature & col("outcome")),
    )
    enriched = examples
    for key in LEARNER_KEY:
        enriched = salted_join(
            enriched, _compute_historical_totals(examples, key, horizon), [key, "day"]
        )
    enriched = materialize(enriched, "described_cases")
    scored = fit_and_predict(
        enriched.filter(is_mature),
        enriched.filter(col("time") >= timestamp_literal(cutoff)),
        _build_features((train_metrics["hits"] + 1) / (train_metrics["cases"] + 2)),
        "outcome",
        "binomial",
    )
    return scored.select(
        *LEARNER_KEY, "time", "outcome", col("prediction").alias("score")
    )


def enroll_propensity(
    events: DataFrame, courses: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Predict enrolment within an hour for each first course view at or after ``cutoff``.

    The cutoff defaults to one week before the latest event.
    """
    first_views = (
        filter_course_views(events)
        .groupBy(*LEARNER_KEY)
        .agg(F.min("event_time").alias("time"))
    )
    enrolls = events.filter(is_event_type("enroll")).select(*LEARNER_KEY, "event_time")
    within_horizon = micros_between("time", "event_time").between(
        0, _to_micros(ENROLL_HORIZON)
    )
    examples = (
        salted_join(enrolls, first_views, LEARNER_KEY, "right")
        .groupBy(*LEARNER_KEY, "time")
        .agg((count_if(within_horizon) > 0).alias("outcome"))
    )
    scored = _fit_and_score(
        examples, courses, cutoff or get_log_end_time(events) - WEEK, ENROLL_HORIZON
    )
    return scored.withColumnsRenamed({"time": "first_view", "outcome": "enrolled"})


def refund_risk(
    events: DataFrame, courses: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Predict the risk of a refund within 72 hours for each purchase at or after ``cutoff``.

    Purchases in the last 72 hours are excluded because their labels have not matured. The cutoff
    defaults to two weeks before the start of that period.
    """
    end = get_log_end_time(events) - REFUND_HORIZON
    # In reverse time order, the last refund preceding a purchase is its next refund.
    payments = events.filter(is_event_type("purchase", "refund")).withColumns(
        {"backwards": -unix_micros("event_time"), "is_refund": is_event_type("refund")}
    )
    history = with_history(
        payments,
        LEARNER_KEY,
        ["backwards", "is_refund"],
        next_refund=when(col("is_refund"), col("backwards")),
    )
    within_horizon = col("backwards") - col("next_refund") <= _to_micros(REFUND_HORIZON)
    examples = (
        history.filter(~col("is_refund"))
        .groupBy(*LEARNER_KEY, timestamp_micros(-col("backwards")).alias("time"))
        .agg((count_if(within_horizon) > 0).alias("outcome"))
        .filter(col("time") <= timestamp_literal(end))
    )
    scored = _fit_and_score(examples, courses, cutoff or end - 2 * WEEK, REFUND_HORIZON)
    return scored.withColumnsRenamed({"time": "purchased_at", "outcome": "refunded"})
