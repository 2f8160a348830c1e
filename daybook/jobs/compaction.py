"""Compact the small files written by micro-batches into fewer, larger files."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from daybook.functions.measures import sum_or_zero
from daybook.operators.periods import count_rows_per_day
from daybook.sources.files import Folder
from daybook.sources.parquet import footer_counts
from daybook.sources.store import Transaction, Snapshot, Store, Table
from daybook.sources.tables import LIVE_EVENTS, read_live_events

# A day with up to this many events is compacted into one file of roughly 100 MB.
ROWS_PER_FILE = 2_000_000

# Streams merge FAN_IN folders at once. Size tiers grow by that factor from SMALL_FILE_BYTES.
FAN_IN = 8
SMALL_FILE_BYTES = 16 * 1024


def find_fragmented_days(snapshot: Snapshot) -> list[date]:
    """Return the days whose events were stored by more than one write."""
    days = snapshot.days(LIVE_EVENTS)
    return [day for day in days if len(snapshot.folders_of(LIVE_EVENTS, [day])) > 1]


def compact_days(
    live: Store, days: Iterable[date] | None = None, rows_per_file: int = ROWS_PER_FILE
) -> Transaction:
    """Compact ``days`` (by default, the fragmented ones) into a few time-ordered files.

    A small day becomes one file. Large days are range-partitioned by time into files of about
    ``rows_per_file`` rows. Readers switch to the new files only when all of them are complete.
    """
    with live.change(allow_appends=True) as change:
        before = change.before
        days = find_fragmented_days(before) if days is None else days
        with footer_counts(live.spark):
            row_counts = count_rows_per_day(
                before.partition_columns(LIVE_EVENTS, days), "write_id"
            )
        large_days = {
            day: row_count
            for day, row_count in row_counts.items()
            if row_count > rows_per_file
        }
        change.drop(LIVE_EVENTS, row_counts)
        if small_days := row_counts.keys() - large_days.keys():
            day_partitioned = before.read(LIVE_EVENTS, small_days).repartition(
                "event_date"
            )
            change.append(LIVE_EVENTS, day_partitioned, rebalance=False)
        if large_days:
            num_files = sum(large_days.values()) // rows_per_file + 1
            # The input partition id lets a range boundary split rows with the same timestamp.
            events = before.read(LIVE_EVENTS, large_days).withColumn(
                "source", spark_partition_id()
            )
            range_partitioned = events.repartitionByRange(
                num_files, "event_time", "source"
            )
            change.append(LIVE_EVENTS, range_partitioned, rebalance=False)
    return change


def compact_table(store: Store, table: Table) -> None:
    """Compact a table that is not partitioned by day, if it consists of multiple appends."""
    with store.change(allow_appends=True) as change:
        if len(change.before.folders_of(table)) > 1:
            change.replace(table, change.before.read(table).hint("rebalance"))


def _get_size_tier(folder: Folder) -> int:
    return int(math.log(max(folder.size() / SMALL_FILE_BYTES, 1), FAN_IN))


def merge_small_writes(
    change: Transaction,
    table: Table,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run size-tiered compaction on the partitions of ``table`` written by this transaction.

    A tier is merged once it has ``FAN_IN`` folders, so a stream keeps a few dozen folders per day
    however many micro-batches it runs. Rows are rewritten only when their folder grows several
    times over, never just to absorb a small one. ``combine`` optionally aggregates the merged rows.
    """
    table_root = change.after.root.child(table.name)
    new_folders = set(change.after.folders_of(table)) - set(
        change.before.folders_of(table)
    )
    new_writes = Snapshot(change.after.root, folders={table.name: list(new_folders)})
    folders_to_merge = set()
    for days in (
        [[day] for day in new_writes.days(table)] if table.day_column else [None]
    ):
        if len(folders := change.after.folders_of(table, days)) >= FAN_IN:
            size_tiers = {
                folder: _get_size_tier(table_root.child(folder)) for folder in folders
            }
            tier_counts = Counter(size_tiers.values())
            folders_to_merge |= {
                folder
                for folder in folders
                if tier_counts[size_tiers[folder]] >= FAN_IN
            }
    if folders_to_merge:
        df = Snapshot(
            change.after.root, folders={table.name: sorted(folders_to_merge)}
        ).read(table)
        df = combine(df) if combine else df
        change.drop_folders(table, folders_to_merge)
        change.append(table, df if table.day_column else df.hint("rebalance"))


def build_compaction_report(change: Transaction) -> DataFrame:
    """Return each day's control totals after compaction, and its file counts before and after."""

    def count_files(snapshot: Snapshot, alias: str) -> DataFrame:
        return (
            snapshot.files(LIVE_EVENTS)
            .groupBy("event_date")
            .agg(count("*").alias(alias))
        )

    return (
        read_live_events(change.after)
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_event_ids"),
            sum_or_zero("amount").alias("amount_sum"),
        )
        .join(count_files(change.before, "files_before"), "event_date")
        .join(count_files(change.after, "files_after"), "event_date")
        .withColumnRenamed("event_date", "day")
    )
