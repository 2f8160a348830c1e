"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.schema import EVENT_COLUMNS
from daybook.sources.inputs import read_courses, stream_input
from daybook.sources.store import Store
from daybook.sources.tables import LIVE_EVENTS
from daybook.sources.warehouse import create_empty_warehouse
from daybook.streaming import ingest, leaderboard, metrics, refunds, visitors, visits


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, Store], StreamingQuery],
    source: str = "event_log",
) -> Store:
    store = create_empty_warehouse(spark).live
    start_query(stream_input(spark, data_dir, source), store).awaitTermination()
    return store


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest buffered JSON messages and report each as stored (with its event) or quarantined."""
    store = _run_stream_to_completion(
        spark, data_dir, ingest.ingest_messages, "event_messages"
    )
    return ingest.message_outcomes(store)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream by dropping redelivered rows."""
    store = _run_stream_to_completion(spark, data_dir, ingest.ingest_distinct)
    return store.read(LIVE_EVENTS).select(*EVENT_COLUMNS)


def stream_hourly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts by hour and event type."""
    return _run_stream_to_completion(spark, data_dir, metrics.hourly_by_type).read(
        metrics.HOURLY_BY_TYPE
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows whose error rate status is yellow or red."""
    return _run_stream_to_completion(spark, data_dir, metrics.error_alerts).read(
        metrics.ERROR_ALERTS
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of purchases, refunds and net revenue per day."""
    return _run_stream_to_completion(spark, data_dir, metrics.daily_revenue).read(
        metrics.DAILY_REVENUE
    )


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of buffered messages by hour received."""
    store = _run_stream_to_completion(
        spark, data_dir, metrics.arrival_lag, "event_messages"
    )
    return store.read(metrics.ARRIVAL_LAG)


def stream_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of users by the date of their earliest page view."""
    return _run_stream_to_completion(spark, data_dir, visitors.new_visitors).read(
        visitors.NEW_VISITORS
    )


def stream_top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten courses by gross revenue for each day."""

    def start_query(events: DataFrame, store: Store) -> StreamingQuery:
        return leaderboard.top_courses(events, read_courses(spark, data_dir), store)

    return _run_stream_to_completion(spark, data_dir, start_query).read(
        leaderboard.LEADERBOARD
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than thirty minutes."""
    return visits.read_visits(
        _run_stream_to_completion(spark, data_dir, visits.track_visits)
    )


def stream_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to purchases from the preceding 72 hours, keeping unmatched refunds."""
    return refunds.read_pairs(
        _run_stream_to_completion(spark, data_dir, refunds.match_refunds)
    )
