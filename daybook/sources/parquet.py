"""The shared Parquet writer, and settings for metadata-only row counts."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybook.session import setting


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager:
    """Write timestamps as 64-bit microseconds inside a ``with`` block.

    Spark's default encoding has no min/max statistics, which prevents data skipping by time.
    """
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


@contextmanager
def footer_counts(spark: SparkSession) -> Iterator[None]:
    """Read row counts from Parquet footers for tables loaded and counted in a ``with`` block.

    This aggregate pushdown requires Spark's V2 Parquet reader and a count grouped by all partition
    columns.
    """
    v1_sources_key = "spark.sql.sources.useV1SourceList"
    v1_sources = [
        name for name in spark.conf.get(v1_sources_key).split(",") if name != "parquet"
    ]
    with (
        setting(spark, v1_sources_key, ",".join(v1_sources)),
        setting(spark, "spark.sql.parquet.aggregatePushdown", True),
    ):
        yield


def _limit_partition_coalescing(spark: SparkSession) -> AbstractContextManager:
    """Stop AQE from coalescing small partitions into one task, as each file adds write overhead."""
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order: Sequence[str] = (),
    *,
    rebalance: bool = True,
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write a small number of evenly sized files per partition, each sorted by ``order``.

    Rebalancing sends a small partition to one task and splits a large one across many, so a skewed
    date partition is written in parallel. Pass ``rebalance=False`` to skip the shuffle when rows
    are already grouped by partition.
    """
    with ExitStack() as stack:
        stack.enter_context(use_microsecond_timestamps(rows.sparkSession))
        if partition_by and rebalance:
            stack.enter_context(_limit_partition_coalescing(rows.sparkSession))
            rows = rows.hint("rebalance", *partition_by)
        if order:
            rows = rows.sortWithinPartitions(*partition_by, *order)
        rows.write.options(**options).parquet(path, mode, list(partition_by))
