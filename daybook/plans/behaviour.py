"""User behaviour queries: sessions, funnels, refunds, retention and errors."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import audience, catalogue, errors, funnels, revenue, sessions
from daybook.sources.inputs import read_courses, read_events


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's events in order, with the previous event type and the time since it."""
    return sessions.user_timeline(read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's start time, duration, activity and spend."""
    return sessions.summarize_sessions(read_events(spark, data_dir))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session navigation paths and their frequencies."""
    return sessions.session_paths(read_events(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day."""
    return sessions.concurrent_sessions(read_events(spark, data_dir))


def course_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per course at each ordered funnel step: view, enrol, purchase and refund."""
    return funnels.course_funnel(read_events(spark, data_dir))


def unpaid_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolments in paid courses with no subsequent purchase."""
    return funnels.unpaid_enrollments(
        read_events(spark, data_dir), read_courses(spark, data_dir)
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrolment and purchase conversion, and time to purchase, by signup date."""
    return funnels.signup_conversion(read_events(spark, data_dir))


def refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase."""
    return revenue.refund_match(read_events(spark, data_dir))


def revenue_by_purchase_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with refunds attributed to the original purchase date."""
    return revenue.revenue_by_purchase_day(read_events(spark, data_dir))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers and revenue by week and category, including all subtotals."""
    events = read_events(spark, data_dir)
    courses = read_courses(spark, data_dir)
    return revenue.category_revenue_rollup(events, courses)


def course_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise free and discounted courses and the mean effective price per category."""
    return catalogue.course_pricing(read_courses(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, visitors, signups and enrolments per day."""
    return audience.compute_daily_kpis(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of new visitors."""
    return audience.cohort_retention(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct visitor counts over each day's trailing 1, 7 and 28 days."""
    return audience.rolling_active_users(read_events(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by error code and preceding event type."""
    return errors.error_breakdown(read_events(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours with an elevated error rate, with their impact and top error code."""
    return errors.error_incidents(read_events(spark, data_dir))
