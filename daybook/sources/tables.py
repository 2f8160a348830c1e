"""Definitions, readers and writers for the live tables populated by the loaders."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import LongType, StringType

from daybook import schema
from daybook.functions.calendar import storage_day
from daybook.operators.periods import filter_days
from daybook.sources.archive import Archive
from daybook.sources.store import Transaction, Snapshot, Store, Table

# Lineage columns identifying a row's source batch or message; bulk loads leave these null.
ORIGIN_COLUMNS = ("batch_id", "row_id", "message_id")

LIVE_EVENTS = Table(
    "events",
    schema.extend_schema(
        schema.DATED_EVENT_SCHEMA, **dict.fromkeys(ORIGIN_COLUMNS, LongType())
    ),
    day_column="event_date",
    order=("event_time",),
)
LIVE_COURSES = Table(
    "courses", schema.extend_schema(schema.COURSE_SCHEMA, batch_id=LongType())
)
# Tracks the event batch rows already stored or quarantined. Entries remain when a day is retired.
INGESTED_ROWS = Table("taken_rows", "batch_id bigint, row_id bigint", order=("row_id",))
QUARANTINED_EVENTS = Table(
    "quarantined_events",
    schema.extend_schema(schema.EVENT_BATCH_SCHEMA, bad_columns=StringType()),
)
QUARANTINED_MESSAGES = Table("quarantined_messages", schema.EVENT_MESSAGE_SCHEMA)
UNPARTITIONED_TABLES = (
    LIVE_COURSES,
    INGESTED_ROWS,
    QUARANTINED_EVENTS,
    QUARANTINED_MESSAGES,
)

# Commit metadata key under which the live store lists the days that exist only in the archive.
RETIRED_DAYS_KEY = "retired days"


def with_origin_columns(df: DataFrame) -> DataFrame:
    """Add any missing origin columns as nulls."""
    missing = [name for name in ORIGIN_COLUMNS if name not in df.columns]
    return df.withColumns({name: lit(None).cast("bigint") for name in missing})


def get_retired_days(snapshot: Snapshot) -> set[date]:
    """Return the days that have been dropped from the live table and not restored."""
    return set(map(date.fromisoformat, snapshot.notes.get(RETIRED_DAYS_KEY, [])))


def set_retired_days(change: Transaction, days: Iterable[date]) -> None:
    """Overwrite the list of retired days in the commit metadata."""
    change.note(RETIRED_DAYS_KEY, sorted(day.isoformat() for day in days))


def _append_events(
    change: Transaction, events: DataFrame, *, rebalance: bool = True
) -> Snapshot:
    dated_events = with_origin_columns(events).withColumn("event_date", storage_day())
    return change.append(LIVE_EVENTS, dated_events, rebalance=rebalance)


def restore_retired_days(change: Transaction) -> None:
    """Restore the archived rows of each retired day that has received new live rows.

    The archive is already partitioned by day, so the rows are copied without a shuffle.
    """
    retired_days = get_retired_days(change.after)
    if to_restore := retired_days.intersection(change.after.days(LIVE_EVENTS)):
        archived = filter_days(
            Archive.beside(change.after.root).read(to_restore), to_restore
        )
        _append_events(change, archived, rebalance=False)
        set_retired_days(change, retired_days - to_restore)


def add_events(change: Transaction, events: DataFrame) -> Snapshot:
    """Append events to their business day partitions, sorted by time within each file.

    A retired day that receives rows is restored in the same transaction, so its partition never
    contains only late-arriving rows. Returns a snapshot containing only the given events.
    """
    added = _append_events(change, events)
    restore_retired_days(change)
    return added


def read_all_events(
    snapshot: Snapshot, days: Collection[date] | None = None
) -> DataFrame:
    """Read both live and retired events, optionally filtered by ``days``."""
    events = read_live_events(snapshot, days)
    retired_days = get_retired_days(snapshot)
    if retired_days := (
        retired_days if days is None else retired_days.intersection(days)
    ):
        return events.unionByName(
            filter_days(Archive.beside(snapshot.root).read(), retired_days)
        )
    return events


def read_live_events(
    source: Store | Snapshot, days: Iterable[date] | None = None
) -> DataFrame:
    """Read live events (declared columns plus ``event_date``), optionally filtered by ``days``."""
    return source.read(LIVE_EVENTS, days).drop(*ORIGIN_COLUMNS)


def read_live_courses(source: Store | Snapshot) -> DataFrame:
    """Read the live course catalogue without its origin columns."""
    return source.read(LIVE_COURSES).drop(*ORIGIN_COLUMNS)


def read_day(source: Store | Snapshot, day: date) -> DataFrame:
    """Read one day's events in time order, scanning only that day's partition."""
    events = read_live_events(source, [day]).drop("event_date")
    # Break ties by input partition ID so that even duplicates of one event sort in parallel.
    return events.orderBy("event_time", "event_id", spark_partition_id())
