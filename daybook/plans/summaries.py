"""Queries that write a table derived from the event log and return the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.jobs import summaries
from daybook.operators.periods import collect_distinct_days
from daybook.operators.validation import filter_valid_events
from daybook.schema import EVENT_COLUMNS
from daybook.sources.inputs import read_courses, read_events, read_input
from daybook.sources.warehouse import create_empty_warehouse


def daily_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by day and type, then refresh the days affected by incoming events."""
    store = create_empty_warehouse(spark).reports
    events = read_events(spark, data_dir)
    summaries.refresh_daily_rollup(store, events)
    incoming_events = filter_valid_events(
        read_input(spark, data_dir, "event_batches")
    ).select(*EVENT_COLUMNS)
    affected_days = collect_distinct_days(incoming_events)
    rollup = summaries.refresh_daily_rollup(
        store, events.unionByName(incoming_events), affected_days
    )
    return rollup.withColumn("refreshed", col("day").isin(affected_days))


def first_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of first and last visits from the archive, then upsert from the event log."""
    store = create_empty_warehouse(spark).reports
    summaries.upsert_visitors(store, read_input(spark, data_dir, "event_archive"))
    return summaries.upsert_visitors(store, read_events(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events deduplicated by event id, flagging ids with conflicting duplicates."""
    store = create_empty_warehouse(spark).reports
    return summaries.publish_distinct_events(store, read_events(spark, data_dir))


def course_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily traffic, enrolments and revenue per course for course creators."""
    events = read_events(spark, data_dir)
    courses = read_courses(spark, data_dir)
    return summaries.publish_course_metrics(
        create_empty_warehouse(spark).reports, events, courses
    )


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one profile per user with activity, spend and favourite category."""
    events = read_events(spark, data_dir)
    courses = read_courses(spark, data_dir)
    return summaries.publish_users(
        create_empty_warehouse(spark).reports, events, courses
    )
