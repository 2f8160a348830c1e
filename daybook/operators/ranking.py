"""Percent of total, top-N and median, computed without moving a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

from daybook.functions.measures import percent

# The median is first narrowed to a band of 2**22 values (about four seconds in microseconds).
MEDIAN_BAND_BITS = 22


def with_share(counts: DataFrame, column: str, decimals: int = 2) -> DataFrame:
    """Add ``pct``: each row's ``column`` as a percentage of the column's total."""
    total = counts.agg(F.sum(column)).scalar()
    counts_with_total = counts.withColumn("_total", total)
    share = percent(col(column), col("_total"), decimals)
    return counts_with_total.withColumn("pct", share).drop("_total")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark applies the limit on the map side too, so only ``n`` rows per group and task are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def lower_median(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact lower median of the integer column ``value_col`` for each group.

    ``histogram`` has one row per group and value, with its frequency in ``weight_col``. The first
    window covers a group's value bands and the second covers the values in one band, so both
    window sizes are bounded by the value range rather than the row count.
    """
    banded = histogram.filter(col(value_col).isNotNull()).select(
        *group_cols,
        value_col,
        weight_col,
        shiftright(value_col, MEDIAN_BAND_BITS).alias("band")
    )
    group_window = Window.partitionBy(*group_cols)
    median_rank = shiftright(F.sum("size").over(group_window) + 1, 1)
    preceding_count = F.sum("size").over(group_window.orderBy("band")) - col("size")
    median_band = (
        banded.groupBy(*group_cols, "band")
        .agg(F.sum(weight_col).alias("size"))
        .withColumn("wanted", median_rank - preceding_count)
        .filter(col("wanted").between(1, col("size")))
    )
    return (
        banded.join(median_band, [*group_cols, "band"])
        .withColumn("reached", F.sum(weight_col).over(group_window.orderBy(value_col)))
        .filter(col("reached") >= col("wanted"))
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias(value_col))
    )
