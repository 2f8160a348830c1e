"""Data quality checks and profiling, before and after loading."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import audits, profiles, validation, volume
from daybook.sources.inputs import read_courses, read_events, read_input


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each constraint in the incoming event and course batches."""
    return validation.validate_batches(
        read_input(spark, data_dir, "event_batches"),
        read_input(spark, data_dir, "course_batches"),
    )


def audit_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit events for duplicate ids, unknown courses, malformed rows and incorrect prices."""
    return audits.audit_event_rows(
        read_events(spark, data_dir), read_courses(spark, data_dir)
    )


def audit_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit events for ordering violations."""
    return audits.audit_event_order(read_events(spark, data_dir))


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the row and ordering audits into one report covering all thirteen rules."""
    return audit_event_rows(spark, data_dir).unionByName(
        audit_event_order(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate and distinct count for each column of the event log."""
    return profiles.profile_columns(read_events(spark, data_dir))


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew by user and by course."""
    return profiles.skew_profile(read_events(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an event type is missing or deviates sharply from its prior-week volume."""
    return volume.volume_anomalies(read_events(spark, data_dir))
