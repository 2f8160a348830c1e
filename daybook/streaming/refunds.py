"""Match refunds to recent preceding purchases, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.calendar import DAY_US, floor_div, micros_between, storage_day
from daybook.functions.measures import is_event_type
from daybook.jobs.compaction import merge_small_writes
from daybook.operators.copies import anti_join
from daybook.schema import LEARNER_KEY
from daybook.sources.store import Transaction, Store, Table
from daybook.streaming.runner import use_rocksdb_state_store, start_stream

# Lookback window for matching a refund to earlier purchases.
REFUND_WINDOW_US = 3 * DAY_US

# Number of salt values for a buyer's purchases in one period. Refunds are replicated to every salt.
LANES = 8

_JOIN_KEY = [*LEARNER_KEY, "period", "lane"]

# One row per refund with a null purchase, plus one row for each matching purchase.
REFUND_ROWS = Table(
    "refund_rows",
    "refund_id string, purchase_id string, user_id string, course_id string, amount int, "
    "delay_us bigint, event_time timestamp, day date",
    day_column="day",
)


def _join_refunds_to_purchases(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build a stream-stream join that emits each pair once, when its second row arrives."""
    period = floor_div(unix_micros("event_time"), REFUND_WINDOW_US)
    salted_purchases = purchases.select(
        *LEARNER_KEY,
        period.alias("period"),
        pmod(F.hash("event_id"), LANES).alias("lane"),
        col("event_id").alias("purchase_id"),
        col("event_time").alias("purchased_at"),
    )
    return (
        refunds.withColumn("period", explode(array(period - 1, period)))
        .withColumn("lane", explode(sequence(lit(0), lit(LANES - 1))))
        .join(salted_purchases, _JOIN_KEY)
        .withColumn("delay_us", micros_between("purchased_at", "event_time"))
        .filter(col("delay_us").between(1, REFUND_WINDOW_US))
    )


def _apply_batch(rows: DataFrame, change: Transaction) -> None:
    change.append(REFUND_ROWS, rows.withColumn("day", storage_day()))
    merge_small_writes(change, REFUND_ROWS)


def match_refunds(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Match each refund to purchases in the preceding 72 hours; see :func:`read_pairs` for results.

    Purchases and refunds are held in keyed state. Each micro-batch looks up only its own buyers and
    appends only new rows.
    """
    refunds = events.filter(is_event_type("refund")).select(
        col("event_id").alias("refund_id"), *LEARNER_KEY, "amount", "event_time"
    )
    pairs = _join_refunds_to_purchases(
        refunds, events.filter(is_event_type("purchase"))
    )
    refund_rows = pairs.unionByName(refunds, allowMissingColumns=True)
    with use_rocksdb_state_store(store.spark):
        return start_stream(refund_rows, store, REFUND_ROWS.name, _apply_batch, every)


def read_pairs(store: Store) -> DataFrame:
    """Read all refund-purchase pairs, plus a row with a null purchase for each unmatched refund."""
    rows = store.read(REFUND_ROWS)
    keys = [*LEARNER_KEY, "event_time"]
    pairs = rows.filter(isnotnull("delay_us"))
    unmatched = anti_join(
        rows.filter(isnull("delay_us")), pairs.select(*keys).distinct(), keys
    )
    return pairs.unionByName(unmatched).drop("event_time", "day")
