"""Session analyses: duration, navigation paths and concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from daybook.functions.calendar import (
    SECOND_US,
    floor_div,
    local_day,
    micros_between,
    start_of_day,
)
from daybook.functions.measures import sum_event_amount, count_event_type, is_event_type
from daybook.operators.history import with_history
from daybook.operators.ranking import with_share
from daybook.schema import BUSINESS_ZONE, SESSION_KEY

# Paths are concatenated in chunks of at most this many steps.
STEPS_PER_CHUNK = 10_000


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return in-session events. Refunds are excluded because they reuse a session id days later."""
    return events.filter(~is_event_type("refund"))


def get_session_spans(events: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per session with ``started_at``, ``ended_at`` and any extra ``measures``."""
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *measures,
        )
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's start time, duration, event counts and purchase amount."""
    measures = {
        "page_views": count_event_type("page_view"),
        "enrolls": count_event_type("enroll"),
        "purchases": count_event_type("purchase"),
        "errors": count_event_type("error"),
        "purchase_amount": sum_event_amount("purchase"),
    }
    spans = get_session_spans(
        events, *[measure.alias(name) for name, measure in measures.items()]
    )
    duration = micros_between("started_at", "ended_at").alias("duration_us")
    return spans.select(*SESSION_KEY, "started_at", duration, *measures)


def user_timeline(events: DataFrame) -> DataFrame:
    """Return each user's events with a sequence number, previous event type and time gap."""
    timeline = with_history(
        events,
        ["user_id"],
        ["event_time", "event_id", "event_type"],
        prev_type=col("event_type"),
        prev_time=col("event_time"),
    )
    gap = micros_between("prev_time", "event_time").alias("gap_us")
    return timeline.select(
        "user_id", "event_id", "event_type", "event_time", "seq", "prev_type", gap
    )


def _concat_in_order(text_col: str, order_col: str) -> Column:
    sorted_items = sort_array(collect_list(struct(order_col, text_col)))
    return array_join(sorted_items.getField(text_col), ">")


def session_paths(events: DataFrame) -> DataFrame:
    """Return the session count and share of each navigation path, such as ``home>course>enroll``.

    Consecutive identical steps are deduplicated before aggregation, so a task never buffers more
    of a session than the path it outputs.
    """
    page = when(col("course_id").isNull(), "home").otherwise("course")
    step = when(is_event_type("page_view"), page).otherwise(col("event_type"))
    steps = with_history(
        filter_session_events(events).withColumn("step", step),
        SESSION_KEY,
        ["event_time", "event_id", "step"],
        prev_step=col("step"),
    )
    paths = (
        steps.filter(~col("step").eqNullSafe(col("prev_step")))
        .groupBy(*SESSION_KEY, floor_div(col("seq"), STEPS_PER_CHUNK).alias("piece"))
        .agg(_concat_in_order("step", "seq").alias("steps"))
        .groupBy(*SESSION_KEY)
        .agg(_concat_in_order("steps", "piece").alias("path"))
    )
    return with_share(
        paths.groupBy("path").agg(count("*").alias("sessions")), "sessions"
    )


def _compute_concurrency_deltas(spans: DataFrame, zone: str) -> DataFrame:
    """Count the sessions opened and the net ``change`` in open sessions per day and timestamp.

    A session that crosses midnight is reopened each day, so every day's count starts from zero.
    A session is still open at its last event and closes one microsecond later.
    """
    last_day = local_day("ended_at", zone)
    opens_at = unix_micros(greatest("started_at", start_of_day("day", zone)))
    closes_at = when(col("day") == last_day, unix_micros("ended_at") + 1)
    deltas = array(
        struct(opens_at.alias("at"), lit(1).alias("change")),
        struct(closes_at.alias("at"), lit(-1).alias("change")),
    )
    return (
        spans.withColumn(
            "day", explode(sequence(local_day("started_at", zone), last_day))
        )
        .select("day", inline(deltas))
        .filter(col("at").isNotNull())
        .groupBy("day", "at")
        .agg(
            count_if(col("change") > 0).alias("opened"), F.sum("change").alias("change")
        )
    )


def concurrent_sessions(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Return each day's session count, peak concurrency and the time the peak was first reached.

    The running total is computed within each second and then across a day's seconds, so both
    window sizes are bounded regardless of traffic.
    """

    def first_peak_time(level_col: str, time_col: str) -> Column:
        return min_by(time_col, struct(-col(level_col), time_col)).alias(time_col)

    second_window = Window.partitionBy("day", "second").orderBy("at")
    per_second = (
        _compute_concurrency_deltas(get_session_spans(events), zone)
        .withColumn("second", floor_div(col("at"), SECOND_US))
        .withColumn("level", F.sum("change").over(second_window))
        .groupBy("day", "second")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("change").alias("change"),
            F.max("level").alias("rise"),
            first_peak_time("level", "at"),
        )
    )
    day_window = Window.partitionBy("day").orderBy("second")
    prior_concurrency = F.sum("change").over(day_window) - col("change")
    per_day = (
        per_second.withColumn("level", prior_concurrency + col("rise"))
        .groupBy("day")
        .agg(
            F.sum("opened").alias("sessions"),
            F.max("level").alias("peak_sessions"),
            first_peak_time("level", "at"),
        )
    )
    return per_day.withColumn("peak_at", timestamp_micros("at")).drop("at")
