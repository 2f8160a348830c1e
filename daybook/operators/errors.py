"""Error trigger attribution and incident detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    session_window,
    struct,
    unix_micros,
    when,
)

from daybook.functions.calendar import HOUR_US, hour_start
from daybook.functions.measures import (
    RED_THRESHOLD_PCT,
    YELLOW_THRESHOLD_PCT,
    count_event_type,
    error_status,
    is_event_type,
    when_event_type,
    percent,
)
from daybook.operators.history import with_history
from daybook.operators.joins import prefilter_by_keys
from daybook.operators.ranking import with_share
from daybook.schema import SESSION_KEY


def error_breakdown(events: DataFrame) -> DataFrame:
    """Count errors by code and by the type of the session's last strictly earlier non-error event.

    Errors sort before other events with the same timestamp, so those never count as the trigger.
    """
    flagged_events = events.withColumns(
        {
            "is_trigger": ~is_event_type("error"),
            "error_code": when_event_type("error", "error_code"),
        }
    )
    history = with_history(
        prefilter_by_keys(
            flagged_events, events.filter(is_event_type("error")), SESSION_KEY
        ),
        SESSION_KEY,
        ["event_time", "is_trigger", "event_id", "event_type", "error_code"],
        sample_from=flagged_events,
        trigger_type=when(col("is_trigger"), col("event_type")),
    )
    counts = (
        history.filter(is_event_type("error"))
        .groupBy("error_code", "trigger_type")
        .agg(count("*").alias("errors"))
    )
    return with_share(counts, "errors")


def error_incidents(
    events: DataFrame,
    yellow_threshold: float = YELLOW_THRESHOLD_PCT,
    red_threshold: float = RED_THRESHOLD_PCT,
) -> DataFrame:
    """Group consecutive hours with an error rate of at least ``yellow_threshold`` into incidents.

    Each incident includes its affected user count and most frequent error code. Detection runs on
    hourly aggregates, which have fewer than 9,000 rows per year.
    """
    incidents = (
        events.groupBy(hour_start().alias("hour"))
        .agg(count_event_type("error").alias("errors"), count("*").alias("total"))
        .withColumn("rate", percent(col("errors"), col("total")))
        .filter(col("rate") >= yellow_threshold)
        .groupBy(session_window("hour", "1 hour").alias("run"))
        .agg(
            F.sum("errors").alias("errors"),
            F.sum("total").alias("total"),
            F.max("rate").alias("peak_rate_pct"),
        )
        .select(
            col("run.start").alias("started_at"),
            col("run.end").alias("ended_at"),
            "errors",
            "total",
            "peak_rate_pct",
            error_status(col("peak_rate_pct"), yellow_threshold, red_threshold).alias(
                "status"
            ),
        )
    )
    incident_hours = sequence(
        unix_micros("started_at"), unix_micros("ended_at") - 1, lit(HOUR_US)
    )

    # Emulate grouping sets to count errors by user and by error code in one aggregation.
    null_string = lit(None).cast("string")
    grouping_sets = array(
        struct("user_id", null_string.alias("error_code")),
        struct(null_string.alias("user_id"), "error_code"),
    )
    error_counts = (
        events.filter(is_event_type("error"))
        .select(unix_micros(hour_start()).alias("hour"), inline(grouping_sets))
        .groupBy("hour", "user_id", "error_code")
        .count()
    )
    frequency_sort_key = when(
        col("error_code").isNotNull(), struct(-col("count"), "error_code")
    )
    return (
        error_counts.join(incidents.withColumn("hour", explode(incident_hours)), "hour")
        .groupBy(*incidents.columns, "user_id", "error_code")
        .agg(F.sum("count").alias("count"))
        .groupBy(*incidents.columns)
        .agg(
            count("user_id").alias("users_hit"),
            F.min(frequency_sort_key)["error_code"].alias("top_error_code"),
        )
    )
