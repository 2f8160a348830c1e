"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.summaries import update_visitor_sketches
from daybook.operators import sketches
from daybook.sources.inputs import read_courses, read_events, read_input
from daybook.sources.warehouse import create_empty_warehouse


def approx_range_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors for each saved range from stored hourly sketches."""
    hourly_sketches = update_visitor_sketches(
        create_empty_warehouse(spark).reports, read_events(spark, data_dir)
    )
    return sketches.estimate_range_visitors(
        hourly_sketches, read_input(spark, data_dir, "dashboard_ranges")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users and courses with over 1% of events) without counting every key."""
    return sketches.find_heavy_hitters(read_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session duration per day."""
    return sketches.estimate_session_quantiles(read_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return sketches.estimate_audience_overlap(
        read_events(spark, data_dir), read_courses(spark, data_dir)
    )
