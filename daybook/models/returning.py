"""Retention model that predicts which existing users will return within a week."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    log,
    log1p,
    sqrt,
    unix_micros,
    when,
)

from daybook.functions.calendar import DAY_US, floor_div, to_micros
from daybook.functions.measures import is_event_type
from daybook.models.fitting import WEEK, fit_and_predict, get_log_end_time
from daybook.sources.workspace import materialize_with_metrics

# Half-lives, in days, of the exponentially decayed activity features.
HALF_LIVES = (3, 14)


def _build_features_as_of(
    user_days: DataFrame, as_of_day: int, first_day: int
) -> DataFrame:
    """Build features and the ``returned`` label for each user seen before ``as_of_day``.

    Activity is normalized by the time that the log covers. Raw counts would grow with the log, so
    a model trained on a shorter history would overestimate every user's score.
    """
    day = col("day")
    is_past = day < as_of_day

    def decayed_active_share(half_life: int) -> Column:
        decay = 0.5 ** (1 / half_life)
        total_weight = (1 - decay ** max(as_of_day - first_day, 1)) / (1 - decay)
        return F.sum(when(is_past, F.pow(decay, as_of_day - 1 - day))) / total_weight

    user_features = user_days.groupBy("user_id").agg(
        (as_of_day - F.max(when(is_past, col("last_active")))).alias("days_away"),
        (count_if(is_past) / max(as_of_day - first_day, 1)).alias("active_share"),
        *[
            decayed_active_share(half_life).alias(f"active_{half_life}")
            for half_life in HALF_LIVES
        ],
        bool_or(~is_past & col("has_viewed")).alias("returned"),
    )
    return user_features.filter(col("days_away").isNotNull())


def predict_returning_users(
    events: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Predict the probability of a page view at or after ``cutoff`` for each user seen before it.

    The model learns visit rates at an earlier training cutoff, labeled only from rows before
    ``cutoff``: one week earlier, or halfway through a shorter history. The label observation period
    is used as the exposure, so scores cover a full week in either case. The cutoff defaults to one
    week before the latest event.
    """
    since_cutoff_us = unix_micros("event_time") - to_micros(
        cutoff or get_log_end_time(events) - WEEK
    )
    user_days, metrics = materialize_with_metrics(
        events.groupBy("user_id", floor_div(since_cutoff_us, DAY_US).alias("day")).agg(
            (F.max(since_cutoff_us) / DAY_US).alias("last_active"),
            bool_or(is_event_type("page_view")).alias("has_viewed"),
        ),
        "user_days",
        first_day=F.min("day"),
    )
    first_day = metrics["first_day"] or 0
    train_cutoff_day = max(-WEEK.days, first_day // 2)
    features = [
        log1p("days_away"),
        log("active_share"),
        *[sqrt(f"active_{half_life}") for half_life in HALF_LIVES],
    ]
    scored = fit_and_predict(
        _build_features_as_of(
            user_days.filter(col("day") < 0), train_cutoff_day, first_day
        ),
        _build_features_as_of(user_days, 0, first_day),
        features,
        "returned",
        "binomial",
        exposure=max(-train_cutoff_day, 1) / WEEK.days,
    )
    return scored.select("user_id", "returned", col("prediction").alias("score"))
