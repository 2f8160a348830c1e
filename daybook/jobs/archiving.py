"""Lifecycle jobs for day partitions: archiving, size reporting and expiry from the live table.

Decisions are made per day from row counts; the rows themselves are never collected to the driver.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from daybook.functions.calendar import add_days
from daybook.functions.labels import format_byte_size, partition_name
from daybook.functions.measures import exact_ratio, zero_if_null, sum_or_zero
from daybook.jobs.compaction import find_fragmented_days
from daybook.operators.periods import filter_days
from daybook.operators.tiers import count_rows_by_tier, proven_days, union_tiers
from daybook.session import create_small_df
from daybook.sources.store import Snapshot, Table
from daybook.sources.tables import (
    LIVE_EVENTS,
    read_live_events,
    set_retired_days,
    restore_retired_days,
    get_retired_days,
)
from daybook.sources.warehouse import Warehouse

HOT_DAYS = 7

SIZE_REPORT = Table(
    "size_report",
    "name string, row_count bigint, table_bytes bigint, archive_bytes bigint, ratio double, "
    "table_size string, archive_size string",
)


def restore_reopened_days(warehouse: Warehouse) -> Snapshot:
    """Restore retired days that have new rows, and return a live snapshot with every day complete.

    Loaders restore the retired days they append to. This also covers rows appended concurrently
    while their day was being retired.
    """
    with warehouse.live.change() as change:
        restore_retired_days(change)
    return change.after


def read_event_history(warehouse: Warehouse) -> DataFrame:
    """Read events from both tiers, using one tier per day. Archived days are read in place."""
    snapshot = restore_reopened_days(warehouse)
    return union_tiers(
        read_live_events(snapshot), warehouse.archive.read(), snapshot.days(LIVE_EVENTS)
    )


def export_live_days(warehouse: Warehouse) -> None:
    """Archive every live day. No shuffle is needed unless some days are fragmented."""
    snapshot = restore_reopened_days(warehouse)
    warehouse.archive.export(
        read_live_events(snapshot), rebalance=bool(find_fragmented_days(snapshot))
    )


def archive_pending_days(warehouse: Warehouse) -> DataFrame:
    """Export only the closed days whose archived copy is missing or does not match.

    The day of the latest event is still open and is left for a later run. Returns one row per day
    in either tier, with the ``action`` taken and the archive's resulting row count and amount.
    """
    archive = warehouse.archive
    snapshot = restore_reopened_days(warehouse)
    live_days = snapshot.days(LIVE_EVENTS)
    closed_days = live_days[:-1]
    # Days missing from the archive are always exported, so only count those in both tiers.
    exported_days = archive.exported(closed_days)
    live_events = read_live_events(snapshot, exported_days)
    archived_events = archive.read(exported_days)
    live_counts, archive_counts = count_rows_by_tier(live_events, archived_events)
    verified_days = proven_days(
        live_events, archived_events, live_counts, archive_counts
    )
    pending_days = set(closed_days) - verified_days
    fragmented_days = set(find_fragmented_days(snapshot))
    # A day stored by a single write is already colocated, so it is exported without a shuffle.
    for days, rebalance in (
        (pending_days - fragmented_days, False),
        (pending_days & fragmented_days, True),
    ):
        if days:
            archive.export(
                filter_days(read_live_events(snapshot, days), days), rebalance=rebalance
            )

    def get_action(day: date) -> str:
        if day == live_days[-1]:
            return "open"
        if day not in archive_counts:
            return "added"
        return "kept" if day in verified_days else "replaced"

    actions = [(day, get_action(day)) for day in live_days]
    archive_totals = (
        archive.read()
        .groupBy(col("event_date").alias("day"))
        .agg(count("*").alias("archive_rows"), F.sum("amount").alias("archive_amount"))
    )
    report = create_small_df(archive.spark, "day date, action string", actions)
    return report.join(archive_totals, "day", "full").fillna(0).fillna("archive_only")


def drop_expired_days(warehouse: Warehouse, hot_days: int = HOT_DAYS) -> DataFrame:
    """Drop days older than the last ``hot_days`` whose archived copy is verified as complete.

    Dropped days leave the table immediately; ``Store.unused_folders`` then lists their files.
    Returns each day's ``outcome`` (hot, dropped or blocked) and its row counts before and after.
    """
    live = warehouse.live
    with live.change(allow_appends=True) as change:
        live_events = read_live_events(change.before)
        days = change.before.days(LIVE_EVENTS)
        cutoff_day = add_days(max(days, default=date.max), -hot_days)
        archived_events = warehouse.archive.read(
            day for day in days if day <= cutoff_day
        )
        live_counts, archive_counts = count_rows_by_tier(live_events, archived_events)
        expired_counts = {
            day: row_count
            for day, row_count in live_counts.items()
            if day <= cutoff_day
        }
        dropped_days = proven_days(
            live_events, archived_events, expired_counts, archive_counts
        )
        change.drop(LIVE_EVENTS, dropped_days)
        set_retired_days(change, get_retired_days(change.before) | dropped_days)

    outcomes = [
        (
            day,
            (
                "dropped"
                if day in dropped_days
                else "blocked" if day in expired_counts else "hot"
            ),
            row_count,
        )
        for day, row_count in sorted(live_counts.items())
    ]
    remaining_counts = (
        read_live_events(change.after)
        .groupBy(col("event_date").alias("day"))
        .agg(count("*").alias("rows_after"))
    )
    report = create_small_df(
        live.spark, "day date, outcome string, rows_before bigint", outcomes
    )
    return report.join(remaining_counts, "day", "left").fillna(0)


def publish_size_report(warehouse: Warehouse) -> DataFrame:
    """Save and return each day's size in bytes in both tiers, with a total row.

    Sizes come from file listings and row counts from Parquet footers; no column data is scanned.
    """
    snapshot = warehouse.live.snapshot()
    table_files = snapshot.files(LIVE_EVENTS).withColumnRenamed("length", "table_bytes")
    archive_files = warehouse.archive.files().withColumnRenamed(
        "length", "archive_bytes"
    )
    archive_rows = warehouse.archive.read().select(
        "event_date", lit(1).alias("row_count")
    )
    measures = ["row_count", "table_bytes", "archive_bytes"]
    table_bytes = col("table_bytes")
    archive_bytes = col("archive_bytes")
    report = (
        table_files.unionByName(archive_files, allowMissingColumns=True)
        .unionByName(archive_rows, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
        .rollup("event_date")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            coalesce(partition_name(col("event_date")), lit("total")).alias("name"),
            *measures,
            zero_if_null(exact_ratio(table_bytes, archive_bytes, 1)).alias("ratio"),
            format_byte_size(table_bytes).alias("table_size"),
            format_byte_size(archive_bytes).alias("archive_size"),
        )
    )
    return warehouse.reports.publish(SIZE_REPORT, report)
