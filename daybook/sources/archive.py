"""Archive tier: plain zstd Parquet partitioned by date, which any engine can query in place."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.calendar import storage_day
from daybook.schema import DATED_EVENT_SCHEMA, EVENT_SCHEMA
from daybook.session import create_small_df
from daybook.sources.files import Folder
from daybook.sources.parquet import write_parquet


class Archive:
    """Archived events under ``PATH/event_date=yyyy-MM-dd/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def beside(cls, live_folder: Folder) -> "Archive":
        """Return the archive in the ``archive`` directory next to ``live_folder``."""
        return cls(
            live_folder.spark,
            f"{live_folder.path.rstrip('/').rpartition('/')[0]}/archive",
        )

    def export(self, events: DataFrame, *, rebalance: bool = True) -> None:
        """Write ``events`` with dynamic partition overwrite, leaving other days unchanged.

        Spark stages the new files and commits them once all tasks have finished. Pass
        ``rebalance=False`` to skip the shuffle for events read from well-sized daily partitions.
        """
        dated_events = events.select(
            *[col(field.name).cast(field.dataType) for field in EVENT_SCHEMA],
            storage_day().alias("event_date"),
        )
        write_parquet(
            dated_events,
            self.path,
            ["event_date"],
            ["event_time"],
            rebalance=rebalance,
            mode="overwrite",
            partitionOverwriteMode="dynamic",
            compression="zstd",
        )

    def exported(self, days: Iterable[date]) -> list[date]:
        """Return the ``days`` that have an archive partition, without reading any data."""
        names = set(Folder(self.spark, self.path).names())
        return [day for day in days if f"event_date={day}" in names]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read archived events with ``event_date``. The result is empty before the first export.

        If ``days`` is given, only those partitions are listed and scanned.
        """
        if days is None:
            paths = [] if self._is_empty() else [self.path]
        else:
            paths = [f"{self.path}/event_date={day}" for day in self.exported(days)]
        if not paths:
            return create_small_df(self.spark, DATED_EVENT_SCHEMA)
        return (
            self.spark.read.schema(DATED_EVENT_SCHEMA)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def files(self) -> DataFrame:
        """Return the ``event_date`` and ``length`` in bytes of each data file."""
        if self._is_empty():
            return create_small_df(self.spark, "event_date date, length bigint")
        files = self.spark.read.format("binaryFile").load(self.path)
        return files.select(col("event_date").cast("date"), "length")

    def _is_empty(self) -> bool:
        names = Folder(self.spark, self.path).names()
        return not any(name.startswith("event_date=") for name in names)
