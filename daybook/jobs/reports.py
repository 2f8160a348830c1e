"""Jobs that compute a set of report tables and atomically replace the previous set."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from daybook.functions.calendar import local_day, local_hour
from daybook.functions.measures import sum_or_zero
from daybook.operators import analyses, dashboard
from daybook.operators.periods import get_latest_event_time, filter_time_range
from daybook.operators.ranges import create_single_range
from daybook.session import run_concurrently
from daybook.sources.store import Snapshot, Store, Table
from daybook.sources.workspace import materialize

log = logging.getLogger(__name__)

DASHBOARD_SPAN = timedelta(days=7)

LOAD_SUMMARY = Table(
    "load/summary",
    "total bigint, first_event_time timestamp, last_event_time timestamp",
)
LOAD_TYPE_SHARE = Table("load/type_share", "event_type string, cnt bigint, pct double")

# Output schema of each analysis. The first column is the row key.
ANALYSES = {
    name: Table(f"analysis/{name}", schema)
    for name, schema in {
        "type_share": "event_type string, cnt bigint, pct double",
        "top_users": "user_id string, event_cnt bigint",
        "hours": "hour_of_day int, cnt bigint",
        "error_rate": "day date, errors bigint, total bigint, error_rate_pct double",
        "revenue": "day date, purchase_amount bigint, refund_amount bigint, net_amount bigint",
        "new_visitors": "day date, new_visitors bigint",
        "top_courses": (
            "course_id string, title string, category string, purchase_cnt bigint, revenue bigint"
        ),
    }.items()
}

# Output schema of each dashboard panel.
PANELS = {
    name: Table(f"dashboard/{name}", schema)
    for name, schema in {
        "total": "total_events bigint",
        "error_rate": "error_rate_pct double, status string",
        "new_visitors": "new_visitors bigint",
        "net_revenue": "net_amount bigint",
        "hourly": "time timestamp, metric string, value bigint",
        "daily_revenue": "day date, day_label string, purchase_amount bigint, refund_amount bigint",
        "type_counts": "event_type string, cnt bigint",
        "top_users": "user_id string, event_cnt bigint",
    }.items()
}


def _publish(store: Store, results: Mapping[Table, DataFrame]) -> Snapshot:
    with store.change() as txn:
        writes = [partial(txn.replace, table, df) for table, df in results.items()]
        run_concurrently(store.spark, writes)
    return txn.after


def publish_load_report(store: Store, events: DataFrame) -> None:
    """Save and log a load's row count, time range and event type distribution."""
    first_col = "first_event_time"
    last_col = "last_event_time"
    by_type = events.groupBy("event_type").agg(
        count("*").alias("events"),
        F.min("event_time").alias(first_col),
        F.max("event_time").alias(last_col),
    )
    by_type = materialize(by_type, "load_report")
    summary = by_type.agg(
        sum_or_zero("events").alias("total"),
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
    )
    results = {
        LOAD_SUMMARY: summary,
        LOAD_TYPE_SHARE: analyses.event_type_share(by_type),
    }
    snapshot = _publish(store, results)
    if log.isEnabledFor(logging.INFO):
        [summary] = snapshot.read(LOAD_SUMMARY).toArrow().to_pylist()
        log.info(
            "loaded %(total)d events, %(first_event_time)s to %(last_event_time)s",
            summary,
        )
        for row in snapshot.read(LOAD_TYPE_SHARE).collect():
            log.info("%s: %d events, %.1f%%", *row)


def publish_analyses(store: Store, events: DataFrame, courses: DataFrame) -> Snapshot:
    """Run the seven standard analyses and save each as a table. Four of them share one scan."""
    activity = materialize(analyses.activity(events), "activity")
    results = {
        "type_share": analyses.event_type_share(activity),
        "top_users": analyses.top_users(events),
        "hours": analyses.hour_of_day_profile(activity),
        "error_rate": analyses.daily_error_rate(activity),
        "revenue": analyses.daily_revenue(activity),
        "new_visitors": analyses.daily_new_visitors(events),
        "top_courses": analyses.top_courses(events, courses),
    }
    return _publish(store, {ANALYSES[name]: df for name, df in results.items()})


def refresh_dashboard(
    store: Store,
    events: DataFrame,
    end: datetime | None = None,
    span: timedelta = DASHBOARD_SPAN,
) -> Snapshot:
    """Compute the eight panels for the ``span`` up to ``end`` and save each as a table.

    ``end`` defaults to the latest event time, and all panels use the same time range. Six panels
    share one scan, and only the new visitors panel needs events from before the range.
    """
    end = end or get_latest_event_time(events)
    if end is None:
        with store.change() as txn:
            for table in PANELS.values():
                txn.drop(table)
        return txn.after

    start = end - span
    recent_events = filter_time_range(events, start, end)
    time_range = create_single_range(store.spark, start, end)
    activity = materialize(analyses.activity(recent_events), "activity").withColumn(
        "range_id", lit(0)
    )
    first_visits = analyses.get_first_visits(events).select(
        col("first_seen").alias("event_time")
    )
    results = {
        "total": dashboard.total_events(activity, time_range),
        "error_rate": dashboard.error_rate(activity, time_range),
        "new_visitors": filter_time_range(first_visits, start, end).agg(
            count("*").alias("new_visitors")
        ),
        "net_revenue": dashboard.net_revenue(activity, time_range),
        "hourly": dashboard.series_by_type(activity),
        "daily_revenue": dashboard.compute_daily_revenue(activity),
        "type_counts": dashboard.type_counts(activity),
        "top_users": analyses.top_users(recent_events),
    }
    return _publish(store, {PANELS[name]: df for name, df in results.items()})


def _unpivot_metrics(df: DataFrame, row_key: Column, *id_cols: str) -> DataFrame:
    """Unpivot the bigint and double metrics into ``row_key``, ``measure`` and ``value`` rows."""
    metric_cols = [
        name
        for name, dtype in df.drop(*id_cols).dtypes
        if dtype in ("bigint", "double")
    ]
    return df.select(
        *id_cols,
        row_key.cast("string").alias("row_key"),
        *[col(name).cast("decimal(38,2)") for name in metric_cols],
    ).unpivot([*id_cols, "row_key"], metric_cols, "measure", "value")


def _union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)


def unpivot_analyses(snapshot: Snapshot) -> DataFrame:
    """Unpivot all saved analyses into ``analysis``, ``row_key``, ``measure`` and ``value``."""
    tables = {name: snapshot.read(table) for name, table in ANALYSES.items()}
    return _union_with_label(
        "analysis", {name: _unpivot_metrics(df, df[0]) for name, df in tables.items()}
    )


def _unpivot_panels(
    panels: Mapping[str, DataFrame], day_key: str, *id_cols: str
) -> DataFrame:
    hour_label = format_string(
        "%s %02d", local_day("time").cast("string"), local_hour("time")
    )
    hourly = panels["hourly"].select(
        *id_cols,
        hour_label.alias("row_key"),
        col("metric").alias("measure"),
        col("value").cast("decimal(38,2)"),
    )
    key_cols = {
        "daily_revenue": day_key,
        "type_counts": "event_type",
        "top_users": "user_id",
    }
    unpivoted = {
        name: _unpivot_metrics(
            df, col(key_cols[name]) if name in key_cols else lit("all"), *id_cols
        )
        for name, df in panels.items()
        if name != "hourly"
    }
    return _union_with_label("panel", {**unpivoted, "hourly": hourly})


def unpivot_dashboard(snapshot: Snapshot) -> DataFrame:
    """Unpivot all saved panels into ``panel``, ``row_key``, ``measure`` and ``value``."""
    panels = {name: snapshot.read(table) for name, table in PANELS.items()}
    return _unpivot_panels(panels, "day_label")


def compute_range_metrics(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the eight panels for each time range in long format, as in :func:`unpivot_dashboard`.

    Six panels share one scan. Only the new visitors panel reads days outside the ranges.
    """
    activity = materialize(
        dashboard.aggregate_range_activity(events, ranges), "activity"
    )
    panels = {
        "total": dashboard.total_events(activity, ranges),
        "error_rate": dashboard.error_rate(activity, ranges),
        "new_visitors": dashboard.new_visitors(events, ranges),
        "net_revenue": dashboard.net_revenue(activity, ranges),
        "hourly": dashboard.series_by_type(activity),
        "daily_revenue": dashboard.compute_daily_revenue(activity),
        "type_counts": dashboard.type_counts(activity),
        "top_users": dashboard.top_users(events, ranges),
    }
    metrics = _unpivot_panels(panels, "day", "range_id")
    return metrics.select("range_id", "panel", "row_key", "measure", "value")
