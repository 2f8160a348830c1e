"""Daily new-visitor counts, corrected when an earlier page view arrives late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, isnull, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.calendar import local_day
from daybook.functions.measures import is_event_type
from daybook.jobs.compaction import merge_small_writes
from daybook.operators.copies import semi_join
from daybook.sources.store import Transaction, Snapshot, Store, Table
from daybook.streaming.runner import use_rocksdb_state_store, start_stream

NEW_VISITORS = Table("new_visitors", "day date, new_visitors bigint")

# History of each user's first-seen days. The earliest one is the current value.
FIRST_DAYS = Table("first_days", "user_id string, day date", order=("day",))


def _get_first_day_per_user(user_days: DataFrame) -> DataFrame:
    """Return each user's earliest day. Map-side aggregation avoids skew from high-volume users."""
    return user_days.groupBy("user_id").agg(F.min("day").alias("day"))


def _compute_visitor_deltas(first_days: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return +1 for each user's new first-seen day and -1 for the day it supersedes, if any."""
    increments = first_days.select("day", lit(1).alias("new_visitors"))
    if not snapshot.folders_of(FIRST_DAYS):
        return increments
    # A superseded day is always later than its replacement, so files for earlier days are skipped.
    min_epoch_day = first_days.agg(unix_date(F.min("day"))).first()[0]
    is_later = col("day") > date_from_unix_date(lit(min_epoch_day))
    candidates = snapshot.read(FIRST_DAYS).filter(is_later | isnull("day"))
    superseded = _get_first_day_per_user(semi_join(candidates, first_days, ["user_id"]))
    return increments.unionByName(
        superseded.select("day", lit(-1).alias("new_visitors"))
    )


def _apply_batch(first_days: DataFrame, change: Transaction) -> None:
    new_first_days = change.append(FIRST_DAYS, first_days).read(FIRST_DAYS)
    counts = (
        _compute_visitor_deltas(new_first_days, change.before)
        .unionByName(change.before.read(NEW_VISITORS))
        .groupBy("day")
        .agg(F.sum("new_visitors").alias("new_visitors"))
    )
    change.replace(NEW_VISITORS, counts.filter(col("new_visitors") > 0))
    merge_small_writes(change, FIRST_DAYS)


def new_visitors(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain user counts by day of first page view in ``NEW_VISITORS``.

    Each user's first-seen day is held in keyed state and emitted only when it is new or changed.
    The superseded day is looked up only among users first seen after the late-arriving page view.
    """
    user_days = events.filter(is_event_type("page_view")).select(
        "user_id", local_day().alias("day")
    )
    first_days = _get_first_day_per_user(user_days).dropDuplicates()
    with use_rocksdb_state_store(store.spark):
        return start_stream(
            first_days, store, NEW_VISITORS.name, _apply_batch, every, "update"
        )
