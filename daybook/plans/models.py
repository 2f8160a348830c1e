"""Models trained on earlier weeks of the event log and scored on the most recent data."""

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.summaries import publish_recommendations
from daybook.models import conversion, forecast, returning, segments
from daybook.sources.inputs import read_courses, read_events
from daybook.sources.warehouse import create_empty_warehouse


def enroll_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the enrolment probability for each first view of a course in the last week."""
    return conversion.enroll_propensity(
        read_events(spark, data_dir), read_courses(spark, data_dir)
    )


def refund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a refund within 72 hours for each recent purchase."""
    return conversion.refund_risk(
        read_events(spark, data_dir), read_courses(spark, data_dir)
    )


def return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each user known as of a week ago has since returned."""
    return returning.predict_returning_users(read_events(spark, data_dir))


def course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ten course recommendations per user and return the stored table."""
    events = read_events(spark, data_dir)
    courses = read_courses(spark, data_dir)
    return publish_recommendations(
        create_empty_warehouse(spark).reports, events, courses
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity counts and assign one of five behavioural segments."""
    return segments.user_segments(read_events(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual event counts for each hour of the last week."""
    return forecast.forecast_traffic(read_events(spark, data_dir))
