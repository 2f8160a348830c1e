"""A copy of the event log optimized for single-user lookups.

Rows are partitioned as ``event_date=.../bucket=N/`` and sorted by user and time. A lookup scans one
bucket per day, and the sort order lets Parquet skip nearly all of it. The date remains the outer
partition key to spread a high-volume user across days, and large buckets are written in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType

from daybook.functions.calendar import storage_day
from daybook.schema import DATED_EVENT_SCHEMA, EVENT_COLUMNS, extend_schema
from daybook.sources.parquet import write_parquet

USER_BUCKETS = 16


class UserLayout:
    """Events partitioned by day and user bucket. Readers must use the writer's ``buckets``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = USER_BUCKETS):
        self.spark = spark
        self.path = path
        self.buckets = buckets

    def write(self, events: DataFrame) -> None:
        """Write events in the bucketed layout. The path must not exist yet."""
        bucketed = events.select(
            *EVENT_COLUMNS,
            storage_day().alias("event_date"),
            self._bucket_of(col("user_id")).alias("bucket"),
        )
        write_parquet(
            bucketed, self.path, ["event_date", "bucket"], ["user_id", "event_time"]
        )

    def read(self) -> DataFrame:
        """Read all events, including the ``event_date`` and ``bucket`` partition columns."""
        schema = extend_schema(DATED_EVENT_SCHEMA, bucket=IntegerType())
        return self.spark.read.schema(schema).parquet(self.path)

    def read_user(self, user_id: str) -> DataFrame:
        """Read one user's events in time order, scanning only that user's bucket."""
        in_bucket = col("bucket") == self._bucket_of(lit(user_id))
        user_events = self.read().filter(in_bucket & (col("user_id") == user_id))
        return user_events.select(*EVENT_COLUMNS).orderBy("event_time", "event_id")

    def _bucket_of(self, user_id: Column) -> Column:
        return pmod(xxhash64(user_id), lit(self.buckets)).cast("int")
