"""Streams that append events to the day-partitioned live table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from daybook.jobs.compaction import merge_small_writes
from daybook.operators.copies import filter_new_rows
from daybook.operators.messages import allow_duplicate_json_keys, parse_messages
from daybook.operators.periods import collect_distinct_days, prefilter_by_spans
from daybook.operators.validation import normalize_events
from daybook.schema import EVENT_COLUMNS
from daybook.session import cached
from daybook.sources.store import Transaction, Store
from daybook.sources.tables import (
    LIVE_EVENTS,
    QUARANTINED_MESSAGES,
    add_events,
    read_all_events,
)
from daybook.streaming.runner import start_stream


def ingest_messages(
    messages: DataFrame, live: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest valid messages as events and quarantine invalid ones with their raw payload."""

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        is_valid = col("is_valid")
        # Parsing costs far more than shuffling, and a micro-batch may be a single file.
        parsed = parse_messages(batch.repartition("message_id"))
        with cached(
            parsed.withColumn("payload", when(~is_valid, col("payload")))
        ) as validated:
            add_events(txn, normalize_events(validated.filter(is_valid)))
            txn.append(QUARANTINED_MESSAGES, validated.filter(~is_valid))
        merge_small_writes(txn, LIVE_EVENTS)
        merge_small_writes(txn, QUARANTINED_MESSAGES)

    with allow_duplicate_json_keys(live.spark):
        return start_stream(messages, live, "ingest_messages", apply_batch, every)


def message_outcomes(live: Store) -> DataFrame:
    """Return each processed message with a ``stored`` flag and, if stored, its event columns."""
    snapshot = live.snapshot()
    stored = snapshot.read(LIVE_EVENTS).filter(col("message_id").isNotNull())
    quarantined = snapshot.read(QUARANTINED_MESSAGES)
    return stored.select(
        "message_id", lit(True).alias("stored"), *EVENT_COLUMNS
    ).unionByName(
        quarantined.select("message_id", lit(False).alias("stored")),
        allowMissingColumns=True,
    )


def ingest_distinct(
    events: DataFrame, live: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest events, deduplicating on all columns within each batch and against stored events.

    Duplicates share a timestamp and stored files are sorted by time, so each micro-batch reads
    only the time ranges covering its events. Retired days are read from the archive.
    """

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        new_events = batch.distinct()
        if txn.before.version:
            existing = read_all_events(txn.before, collect_distinct_days(batch))
            candidates = prefilter_by_spans(existing, batch, "event_time", "event_time")
            new_events = filter_new_rows(new_events, candidates, EVENT_COLUMNS)
        add_events(txn, new_events)
        merge_small_writes(txn, LIVE_EVENTS)

    return start_stream(
        events.select(*EVENT_COLUMNS), live, "ingest_distinct", apply_batch, every
    )
