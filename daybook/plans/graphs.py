"""Queries on graphs derived from the event log."""

from pyspark.sql import DataFrame, SparkSession

from daybook.graph import accounts, co_enrolment, communities, navigation
from daybook.sources.inputs import read_courses, read_events


def co_enrolled_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-enrolled courses for each course."""
    events = read_events(spark, data_dir)
    courses = read_courses(spark, data_dir)
    return co_enrolment.co_enrolled_courses(events, courses)


def course_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of courses with shared learners."""
    events = read_events(spark, data_dir)
    courses = read_courses(spark, data_dir)
    return communities.course_communities(events, courses)


def course_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's centrality in the graph of transitions between course pages."""
    events = read_events(spark, data_dir)
    courses = read_courses(spark, data_dir)
    return navigation.course_navigation_rank(events, courses)


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor reaches a purchase from each page."""
    return navigation.purchase_reach_probability(read_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user ids linked by shared sessions."""
    return accounts.linked_accounts(read_events(spark, data_dir))
