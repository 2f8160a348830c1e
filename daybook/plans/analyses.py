"""Standard analyses over the full event log."""

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import reports
from daybook.operators import analyses
from daybook.sources.inputs import read_courses, read_events
from daybook.sources.warehouse import create_empty_warehouse


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of events for each event type."""
    return analyses.event_type_share(read_events(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users."""
    return analyses.top_users(read_events(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic distribution by local hour of day."""
    return analyses.hour_of_day_profile(read_events(spark, data_dir))


def daily_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors as a share of each day's events."""
    return analyses.daily_error_rate(read_events(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, refunds and net revenue by day."""
    return analyses.daily_revenue(read_events(spark, data_dir))


def daily_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the date of their first page view."""
    return analyses.daily_new_visitors(read_events(spark, data_dir))


def top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten courses by gross revenue."""
    return analyses.top_courses(
        read_events(spark, data_dir), read_courses(spark, data_dir)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of the event log."""
    return analyses.summarize_load(read_events(spark, data_dir))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven standard analyses as tables and return their metrics in long format."""
    store = create_empty_warehouse(spark).reports
    events = read_events(spark, data_dir)
    courses = read_courses(spark, data_dir)
    return reports.unpivot_analyses(reports.publish_analyses(store, events, courses))
