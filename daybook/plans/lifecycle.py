"""Daily partition maintenance: layout, statistics, compaction, archiving and retention."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, pmod, struct, xxhash64

from daybook.functions.calendar import add_days, day_literal, local_day
from daybook.functions.labels import partition_name
from daybook.functions.measures import sum_or_zero
from daybook.jobs import archiving, compaction
from daybook.jobs.deliveries import merge_events
from daybook.jobs.loading import load_once
from daybook.operators import periods, tiers
from daybook.operators.analyses import summarize_load
from daybook.schema import EVENT_COLUMNS
from daybook.sources import catalog
from daybook.sources.inputs import read_events, read_input
from daybook.sources.tables import (
    LIVE_EVENTS,
    add_events,
    read_live_events,
    read_day,
    get_retired_days,
)
from daybook.sources.user_layout import UserLayout
from daybook.sources.warehouse import Warehouse, create_empty_warehouse
from daybook.sources.workspace import (
    generate_unique_name,
    generate_unique_path,
    materialize,
)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "event_archive")


def _create_warehouse_with_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    load_once(warehouse.live, read_events(spark, data_dir), validate=False)
    return warehouse


def _create_warehouse_with_both_tiers(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_warehouse_with_log(spark, data_dir)
    warehouse.archive.export(_read_archive(spark, data_dir))
    return warehouse


def _create_user_layout(spark: SparkSession, data_dir: str) -> UserLayout:
    layout = UserLayout(spark, generate_unique_path(spark, "user_layout"))
    layout.write(read_events(spark, data_dir))
    return layout


def day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily partition names and bounds covering the event log, including empty days."""
    return periods.build_day_partitions(read_events(spark, data_dir))


def scan_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log and read only the last complete day's partition, in time order."""
    snapshot = _create_warehouse_with_log(spark, data_dir).live.snapshot()
    latest_day = max(snapshot.days(LIVE_EVENTS), default=date.max)
    return read_day(snapshot, add_days(latest_day, -1))


def recent_events(spark: SparkSession, data_dir: str, hours: int = 48) -> DataFrame:
    """Load the event log and summarise its last ``hours`` hours, using partition pruning."""
    snapshot = _create_warehouse_with_log(spark, data_dir).live.snapshot()
    end_time = periods.get_latest_event_time(
        read_live_events(snapshot, snapshot.days(LIVE_EVENTS)[-1:])
    )
    events = read_live_events(snapshot)
    if end_time is not None:
        events = periods.filter_time_range(
            events, end_time - timedelta(hours=hours), end_time
        )
    return summarize_load(events)


def analyze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log as a catalog table, then refresh and return its column statistics."""
    table_name = generate_unique_name("events")
    catalog.refresh_statistics(
        _create_warehouse_with_log(spark, data_dir).live.snapshot(), table_name
    )
    return catalog.read_statistics(spark, table_name)


def time_user_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by day and user bucket, and summarise by day, user and bucket."""
    return (
        _create_user_layout(spark, data_dir)
        .read()
        .groupBy(col("event_date").alias("day"), "user_id", "bucket")
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def user_history(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Write events partitioned by day and user bucket, and read a user's history from their bucket.

    If ``user_id`` is omitted, look up the users with the most and the fewest events.
    """
    layout, lookups = _create_user_layout(spark, data_dir), {"given": user_id}
    if user_id is None:
        event_counts = read_events(spark, data_dir).groupBy("user_id").count()
        agg_exprs = (
            min_by("user_id", struct(sign * col("count"), "user_id")).alias(label)
            for label, sign in (("most", -1), ("fewest", 1))
        )
        lookups = event_counts.agg(*agg_exprs).first().asDict()
    histories = (
        layout.read_user(user).select(lit(label).alias("lookup"), "*")
        for label, user in lookups.items()
    )
    return reduce(DataFrame.union, histories).withColumn("event_date", local_day())


def compact_days(spark: SparkSession, data_dir: str, num_appends: int = 4) -> DataFrame:
    """Load all events in several appends, compact them, and report file counts before and after."""
    live_store = create_empty_warehouse(spark).live
    events = read_events(spark, data_dir)
    for shard in range(num_appends):
        with live_store.change() as txn:
            add_events(
                txn, events.filter(pmod(xxhash64("event_id"), num_appends) == shard)
            )
    all_days = live_store.snapshot().days(LIVE_EVENTS)
    return compaction.build_compaction_report(
        compaction.compact_days(live_store, all_days)
    )


def archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log, overwriting matching daily partitions, and return the full archive."""
    archive = create_empty_warehouse(spark).archive
    archive.export(_read_archive(spark, data_dir))
    archive.export(read_events(spark, data_dir))
    return archive.read().select(
        partition_name(col("event_date")).alias("name"), *EVENT_COLUMNS
    )


def size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and archive the event log, and compare each day's size in bytes across the two tiers."""
    warehouse = _create_warehouse_with_log(spark, data_dir)
    archiving.export_live_days(warehouse)
    return archiving.publish_size_report(warehouse)


def verify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the archived rows exactly match the event log for each day."""
    return tiers.verify_archive(
        read_events(spark, data_dir), _read_archive(spark, data_dir)
    )


def archive_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive complete days whose export is missing or stale, and report the action per day."""
    return archiving.archive_pending_days(
        _create_warehouse_with_both_tiers(spark, data_dir)
    )


def retire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log and drop expired partitions whose archived copy is verified complete."""
    return archiving.drop_expired_days(
        _create_warehouse_with_both_tiers(spark, data_dir)
    )


def reopen_retired_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and drop all complete days, merge incoming events, re-export, and report per day."""
    warehouse = _create_warehouse_with_log(spark, data_dir)
    archiving.archive_pending_days(warehouse)
    initial_counts = archiving.drop_expired_days(warehouse, hot_days=1).select(
        "day", "rows_before"
    )
    retired_days = get_retired_days(warehouse.live.snapshot())

    merge_report = merge_events(
        warehouse.live, read_input(spark, data_dir, "event_batches")
    )
    # Materialize the report because it reads archive files that the next export overwrites.
    inserted_counts = materialize(
        merge_report.select("day", "inserted"), "merge_report"
    )
    export_report = archiving.archive_pending_days(warehouse)

    snapshot = warehouse.live.snapshot()
    is_reopened = col("day").isin(
        *map(day_literal, retired_days - get_retired_days(snapshot))
    )
    live_rows = read_live_events(snapshot).select(
        col("event_date").alias("day"), lit(1).alias("live_rows")
    )
    metric_columns = [
        "rows_before",
        "inserted",
        "live_rows",
        "archive_rows",
        "archive_amount",
    ]
    return (
        initial_counts.unionByName(inserted_counts, allowMissingColumns=True)
        .unionByName(live_rows, allowMissingColumns=True)
        .unionByName(export_report, allowMissingColumns=True)
        .groupBy("day")
        .agg(*[sum_or_zero(name).alias(name) for name in metric_columns])
        .select("day", is_reopened.alias("reopened"), *metric_columns)
    )


def tiered_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics across the live and archive tiers without double-counting any day."""
    return tiers.tiered_daily_metrics(
        read_events(spark, data_dir), _read_archive(spark, data_dir)
    )
