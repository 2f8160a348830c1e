"""Dashboard panel queries, computed for every saved time range."""

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.measures import is_event_type
from daybook.jobs import reports
from daybook.jobs.archiving import read_event_history
from daybook.jobs.loading import load_once
from daybook.operators import dashboard
from daybook.sources.inputs import read_events, read_input
from daybook.sources.warehouse import create_empty_warehouse


def _read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dashboard_ranges")


def _load_range_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.aggregate_range_activity(
        read_events(spark, data_dir), _read_ranges(spark, data_dir)
    )


def range_total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each saved range."""
    return dashboard.total_events(
        _load_range_activity(spark, data_dir), _read_ranges(spark, data_dir)
    )


def range_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate and traffic-light status for each saved range."""
    return dashboard.error_rate(
        _load_range_activity(spark, data_dir), _read_ranges(spark, data_dir)
    )


def range_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users whose first-ever page view falls within each saved range."""
    return dashboard.new_visitors(
        read_events(spark, data_dir), _read_ranges(spark, data_dir)
    )


def range_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue (purchases minus refunds) for each saved range."""
    payments = read_events(spark, data_dir).filter(is_event_type("purchase", "refund"))
    ranges = _read_ranges(spark, data_dir)
    return dashboard.net_revenue(
        dashboard.aggregate_range_activity(payments, ranges), ranges
    )


def range_hourly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts for each saved range, with one row per hour and event type."""
    return dashboard.series_by_type(_load_range_activity(spark, data_dir))


def range_hourly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts for each saved range, pivoted to one column per event type."""
    return dashboard.series_wide(_load_range_activity(spark, data_dir))


def range_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily purchases and refunds for each saved range."""
    return dashboard.compute_daily_revenue(_load_range_activity(spark, data_dir))


def range_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type for each saved range."""
    return dashboard.type_counts(_load_range_activity(spark, data_dir))


def range_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of events by type for each saved range."""
    return dashboard.compute_type_shares(_load_range_activity(spark, data_dir))


def range_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users in each saved range."""
    return dashboard.top_users(
        read_events(spark, data_dir), _read_ranges(spark, data_dir)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eight panel tables for the last seven days and return their unpivoted metrics."""
    store = create_empty_warehouse(spark).reports
    return reports.unpivot_dashboard(
        reports.refresh_dashboard(store, read_events(spark, data_dir))
    )


def tiered_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight panels for each saved range across the live and archive tiers."""
    warehouse = create_empty_warehouse(spark)
    load_once(warehouse.live, read_events(spark, data_dir), validate=False)
    warehouse.archive.export(read_input(spark, data_dir, "event_archive"))
    return reports.compute_range_metrics(
        read_event_history(warehouse), _read_ranges(spark, data_dir)
    )
