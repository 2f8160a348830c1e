"""Running hourly and daily aggregates, kept in Spark's state store and upserted into tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.calendar import hour_start, local_day, micros_between
from daybook.functions.measures import (
    count_event_type,
    error_status,
    percent,
    revenue_measures,
)
from daybook.operators.copies import last_per_key
from daybook.operators.messages import allow_duplicate_json_keys, with_event_time
from daybook.session import get_shuffle_parallelism, setting
from daybook.sources.store import Transaction, Store, Table
from daybook.streaming.runner import start_stream

# Rows are aggregated map-side and state grows only with the number of time windows, so a few
# partitions suffice for any cluster size. Each partition writes one file per micro-batch.
STATE_PARTITIONS = 4

HOURLY_BY_TYPE = Table("hourly_by_type", "time timestamp, metric string, value bigint")
ERROR_ALERTS = Table(
    "error_alerts",
    "window_start timestamp, window_end timestamp, errors bigint, total bigint, "
    "error_rate_pct double, status string",
)
DAILY_REVENUE = Table(
    "daily_revenue",
    "day date, purchase_amount bigint, refund_amount bigint, net_amount bigint",
)
ARRIVAL_LAG = Table(
    "arrival_lag",
    "hour_start timestamp, messages bigint, untimed bigint, early bigint, after_day_end bigint, "
    "max_lag_us bigint",
)


def _start_upsert_stream(
    aggregates: DataFrame,
    store: Store,
    table: Table,
    keys: Sequence[str],
    every: str | None,
    keep: Column | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated groups, deleting rows that fail the ``keep`` predicate."""

    def apply_batch(updates: DataFrame, txn: Transaction) -> None:
        existing = txn.before.read(table).withColumn("is_new", lit(False))
        combined = updates.withColumn("is_new", lit(True)).unionByName(existing)
        latest = last_per_key(combined, keys, ["is_new"])
        txn.replace(table, latest if keep is None else latest.filter(keep))

    with setting(
        aggregates.sparkSession, "spark.sql.shuffle.partitions", STATE_PARTITIONS
    ):
        return start_stream(
            aggregates, store, table.name, apply_batch, every, output_mode="update"
        )


def hourly_by_type(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts per clock hour and event type in ``HOURLY_BY_TYPE``."""
    counts = events.groupBy(
        hour_start().alias("time"), col("event_type").alias("metric")
    ).agg(count("*").alias("value"))
    return _start_upsert_stream(
        counts, store, HOURLY_BY_TYPE, ["time", "metric"], every
    )


def error_alerts(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the one-hour sliding windows with a yellow or red error rate in ``ERROR_ALERTS``.

    Windows slide every 15 minutes. An alert is removed if later events turn its status green.
    """
    error_rate = percent(col("errors"), col("total"))
    windows = (
        events.groupBy(window("event_time", "1 hour", "15 minutes"))
        .agg(count_event_type("error").alias("errors"), count("*").alias("total"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "errors",
            "total",
            error_rate.alias("error_rate_pct"),
            error_status(error_rate).alias("status"),
        )
    )
    is_alert = col("status") != "green"
    return _start_upsert_stream(
        windows, store, ERROR_ALERTS, ["window_start"], every, keep=is_alert
    )


def daily_revenue(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain purchase, refund and net revenue totals per business day in ``DAILY_REVENUE``."""
    totals = events.groupBy(local_day().alias("day")).agg(*revenue_measures())
    return _start_upsert_stream(totals, store, DAILY_REVENUE, ["day"], every)


def arrival_lag(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain message lag metrics per hour of receipt in ``ARRIVAL_LAG``.

    ``after_day_end`` counts messages received after their event's day ended, by which time that
    day may have been archived without them.
    """
    lag = micros_between("event_time", "received_at")
    metrics = [
        count("*").alias("messages"),
        count_if(lag.isNull()).alias("untimed"),
        count_if(lag < 0).alias("early"),
        count_if(local_day("received_at") > local_day("event_time")).alias(
            "after_day_end"
        ),
        F.max(lag).alias("max_lag_us"),
    ]
    # Parsing costs far more than shuffling, and a micro-batch may be a single file.
    shuffled = messages.repartition(get_shuffle_parallelism(store.spark), "message_id")
    with allow_duplicate_json_keys(store.spark):
        by_hour = with_event_time(shuffled).groupBy(
            hour_start("received_at").alias("hour_start")
        )
        return _start_upsert_stream(
            by_hour.agg(*metrics), store, ARRIVAL_LAG, ["hour_start"], every
        )
