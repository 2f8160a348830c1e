"""Time filters that support predicate pushdown, and helpers for the days an event log covers."""

from collections import Counter
from collections.abc import Collection
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from daybook.functions.calendar import (
    HOUR_US,
    day_literal,
    floor_div,
    from_micros,
    timestamp_literal,
    local_day,
    start_of_day,
    storage_day,
)
from daybook.functions.labels import partition_name
from daybook.schema import BUSINESS_ZONE

# Maximum number of intervals pushed down to a scan. Any excess is merged across the shortest gaps.
MAX_STRETCHES = 32


def business_day(events: DataFrame) -> Column:
    """Return each event's business day, from the partition column if present, else computed."""
    return col("event_date") if "event_date" in events.columns else storage_day()


def filter_time_range(
    events: DataFrame, start: datetime | Column, end: datetime | Column
) -> DataFrame:
    """Return the events between ``start`` and ``end``, inclusive.

    Spark cannot prune partitions from a timestamp filter, so ``event_date`` is also filtered when
    that column is present.
    """
    start, end = (
        timestamp_literal(bound) if isinstance(bound, datetime) else bound
        for bound in (start, end)
    )
    if "event_date" in events.columns:
        events = events.filter(
            col("event_date").between(storage_day(start), storage_day(end))
        )
    return events.filter(col("event_time").between(start, end))


def _collect_covering_intervals(
    spans: DataFrame, start: str, end: str
) -> list[tuple[int, int]]:
    """Merge ``spans`` into a bounded number of disjoint intervals, in epoch microseconds.

    Only one row per distinct start hour is collected to the driver, however many spans there are.
    """
    start_us = unix_micros(start)
    end_us = unix_micros(end)
    hourly = (
        spans.groupBy(floor_div(start_us, HOUR_US))
        .agg(F.min(start_us), F.max(end_us))
        .collect()
    )
    if not hourly:
        return []
    (_, min_start, max_end), *remaining = sorted(hourly)
    gaps = []
    for _, span_start, span_end in remaining:
        if span_start > max_end:
            gaps.append((max_end, span_start))
        max_end = max(max_end, span_end)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_STRETCHES - 1]
    bounds = sorted(
        [min_start, *(bound for gap in widest_gaps for bound in gap), max_end]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def prefilter_by_spans(
    events: DataFrame, spans: DataFrame, start: str, end: str
) -> DataFrame:
    """Return a superset of the events that fall between any span's ``start`` and ``end``.

    Runs a small job to convert the spans to literal bounds. Only literals enable Parquet row group
    and page skipping and partition pruning, including for the gaps between spans.
    """
    intervals = [
        [timestamp_micros(lit(bound)) for bound in bounds]
        for bounds in _collect_covering_intervals(spans, start, end)
    ]
    always_false = lit(False)
    if "event_date" in events.columns:
        date_filters = (
            col("event_date").between(*map(storage_day, bounds)) for bounds in intervals
        )
        events = events.filter(reduce(or_, date_filters, always_false))
    time_filters = (col("event_time").between(*bounds) for bounds in intervals)
    return events.filter(reduce(or_, time_filters, always_false))


def before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the events strictly before ``cutoff``."""
    return events.filter(col("event_time") < timestamp_literal(cutoff))


def filter_days(events: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the events on the given business days."""
    if not days:
        return events.limit(0)
    if min(days) > date.min:
        events = events.filter(
            col("event_time") >= start_of_day(day_literal(min(days)))
        )
    if max(days) < date.max:
        events = events.filter(
            col("event_time") < start_of_day(date_add(day_literal(max(days)), 1))
        )
    return events.filter(business_day(events).isin(*map(day_literal, days)))


def collect_distinct_days(rows: DataFrame, day: Column | None = None) -> list[date]:
    """Collect the sorted distinct values of ``day``, which defaults to the business day."""
    days = rows.select(
        (business_day(rows) if day is None else day).alias("day")
    ).distinct()
    return sorted(row.day for row in days.collect())


def count_rows_per_day(events: DataFrame, *partition_cols: str) -> dict[date, int]:
    """Count the events per business day, omitting days without events.

    If the table has additional ``partition_cols``, rows are counted per partition and then summed.
    """
    totals = Counter()
    for day, *_, row_count in (
        events.groupBy(business_day(events), *partition_cols).count().collect()
    ):
        totals[day] += row_count
    return dict(totals)


def get_latest_event_time(events: DataFrame) -> datetime | None:
    """Return the latest event time, or ``None`` if there are no events."""
    micros = events.agg(unix_micros(F.max("event_time"))).first()[0]
    return None if micros is None else from_micros(micros)


def build_day_partitions(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Build a named, half-open range per day from the first event to the last, including gaps."""
    first_day = local_day(F.min("event_time"), zone)
    last_day = local_day(F.max("event_time"), zone)
    days = events.agg(sequence(first_day, last_day).alias("days")).select(
        explode("days").alias("day")
    )
    return days.select(
        partition_name(col("day")).alias("name"),
        col("day").alias("from_day"),
        date_add("day", 1).alias("to_day"),
    )
