"""A daily leaderboard of courses by gross revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.calendar import local_day
from daybook.functions.measures import is_event_type
from daybook.operators.analyses import TOP_N, sales_measures
from daybook.operators.periods import collect_distinct_days
from daybook.operators.ranking import top_per_group
from daybook.session import cached
from daybook.sources.store import Transaction, Store, Table
from daybook.streaming.runner import start_stream

COURSE_SALES = Table(
    "course_sales",
    "day date, course_id string, purchase_cnt bigint, revenue bigint",
    day_column="day",
)
LEADERBOARD = Table(
    "leaderboard",
    "day date, rank int, course_id string, title string, category string, purchase_cnt bigint, "
    "revenue bigint",
)


def top_courses(
    events: DataFrame,
    courses: DataFrame,
    store: Store,
    every: str | None = None,
    n: int = TOP_N,
) -> StreamingQuery:
    """Maintain daily course sales in ``COURSE_SALES`` and the daily top ``n`` in ``LEADERBOARD``.

    Only days with purchases in the micro-batch are re-aggregated and re-ranked.
    """

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        by_day = batch.groupBy(local_day().alias("day"), "course_id")
        with cached(by_day.agg(*sales_measures())) as sales:
            affected_days = collect_distinct_days(sales, col("day"))
            totals = (
                sales.unionByName(txn.before.read(COURSE_SALES, affected_days))
                .groupBy("day", "course_id")
                .agg(*[F.sum(name).alias(name) for name in ("purchase_cnt", "revenue")])
            )
            txn.replace(COURSE_SALES, totals, affected_days)

        enriched = txn.after.read(COURSE_SALES, affected_days).join(
            courses, "course_id"
        )
        top_n = top_per_group(
            enriched, ["day"], [desc_nulls_last("revenue"), "course_id"], n
        )
        unchanged = txn.before.read(LEADERBOARD).filter(~col("day").isin(affected_days))
        txn.replace(
            LEADERBOARD, unchanged.unionByName(top_n.select(*unchanged.columns))
        )

    purchases = events.filter(is_event_type("purchase")).select(
        "course_id", "event_time", "amount"
    )
    return start_stream(purchases, store, LEADERBOARD.name, apply_batch, every)
