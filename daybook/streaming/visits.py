"""Streaming sessionization: split sessions into visits at inactivity gaps as events arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.calendar import (
    MINUTE_US,
    bucket_start,
    storage_day,
    micros_between,
)
from daybook.functions.measures import sum_event_amount
from daybook.jobs.compaction import merge_small_writes
from daybook.operators.sessions import filter_session_events
from daybook.schema import SESSION_KEY
from daybook.sources.store import Transaction, Store, Table
from daybook.streaming.runner import start_stream

# An inactivity gap longer than this ends a visit.
IDLE_TIMEOUT_US = 30 * MINUTE_US

# Partial visits, partitioned by end day. They are merged into complete visits on read.
VISIT_PIECES = Table(
    "visit_pieces",
    "session_id string, user_id string, started_at timestamp, ended_at timestamp, events bigint, "
    "purchase_amount bigint, end_day date",
    day_column="end_day",
)


def _build_visit_fragments(events: DataFrame, idle_us: int) -> DataFrame:
    """Aggregate events by session and time bucket.

    Buckets are ``idle_us`` wide, so no gap within a bucket can exceed the idle timeout.
    """
    return (
        events.groupBy(
            *SESSION_KEY, bucket_start("event_time", idle_us).alias("bucket")
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("events"),
            sum_event_amount("purchase").alias("purchase_amount"),
            storage_day(F.max("event_time")).alias("end_day"),
        )
        .drop("bucket")
    )


def _merge_visit_intervals(fragments: DataFrame, idle_us: int) -> DataFrame:
    """Merge each session's visits and fragments that overlap or are at most ``idle_us`` apart."""
    window = Window.partitionBy(*SESSION_KEY).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "follows_pause", micros_between(max_previous_end, "started_at") > idle_us
        )
        .withColumn("visit", count_if("follows_pause").over(window))
        .groupBy(*SESSION_KEY, "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("purchase_amount").alias("purchase_amount"),
            F.max("end_day").alias("end_day"),
        )
    )


def track_visits(
    events: DataFrame,
    store: Store,
    every: str | None = None,
    idle_us: int = IDLE_TIMEOUT_US,
) -> StreamingQuery:
    """Start a stream that stores all visits, including open ones, for :func:`read_visits`.

    A late event can extend a stored visit or merge two visits. Spark's built-in session windows
    cannot be used here because they only emit sessions finalized by the watermark. Instead, each
    micro-batch appends its own visit fragments without reading existing state. Fragments are
    merged during compaction and on read.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            VISIT_PIECES,
            _merge_visit_intervals(_build_visit_fragments(batch_df, idle_us), idle_us),
        )
        merge_small_writes(
            txn, VISIT_PIECES, lambda df: _merge_visit_intervals(df, idle_us)
        )

    session_events = filter_session_events(events).select(
        *SESSION_KEY, "event_type", "event_time", "amount"
    )
    return start_stream(session_events, store, VISIT_PIECES.name, process_batch, every)


def read_visits(store: Store, idle_us: int = IDLE_TIMEOUT_US) -> DataFrame:
    """Return one row per visit. ``idle_us`` must match the value used by :func:`track_visits`."""
    return _merge_visit_intervals(store.read(VISIT_PIECES), idle_us).drop(
        "visit", "end_day"
    )
