"""Detect hot (skewed) keys and compute the boundaries for splitting them into slices.

Aggregations handle hot keys through map-side partial aggregation. A window does not: it sorts all
rows of a key in one task. Nor does a join adjacent to an aggregation on the same key, which
adaptive query execution will not split. :mod:`history` and :mod:`joins` therefore split hot keys
into slices using the boundaries computed here.

Sampling only affects how the work is partitioned. Every row is processed, and results are exact
regardless of the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from daybook.session import get_shuffle_parallelism

# Keys with fewer rows are never split, as the overhead would outweigh the benefit.
MIN_SLICE_ROWS_SETTING = "spark.daybook.minSliceRows"
MIN_SLICE_ROWS = 25_000

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class HotKeys:
    """A table with one row per hot key and its sorted slice start boundaries in ``cuts``.

    There are at most about ``SLICES_PER_TASK`` boundaries per task, regardless of input size. This
    bound makes it safe to broadcast this table and any other with one row per slice.
    """

    table: DataFrame
    slice_rows: int
    most_cuts: int
    repeats_a_cut: bool


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> HotKeys | None:
    """Return the hot keys with slice boundaries along ``order``, or ``None`` if there are none.

    Triggers Spark jobs: a count and a sample of the key columns. The ``order`` columns, which
    tend to be much larger, are read only if a hot key is found.
    """
    spark, row_count = rows.sparkSession, rows.count()
    slice_rows = max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        row_count // (SLICES_PER_TASK * get_shuffle_parallelism(spark)),
    )
    hot_keys = (
        _sample_slice_boundaries(rows, keys, lit(0), slice_rows)
        if row_count > slice_rows
        else None
    )
    return (
        _sample_slice_boundaries(rows, keys, struct(*order), slice_rows)
        if hot_keys and order
        else hot_keys
    )


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], sort_key: Column, slice_rows: int
) -> HotKeys | None:
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    window = Window.partitionBy(*keys).orderBy("position")
    boundaries = (
        rows.sample(stride / slice_rows, seed=0)
        .select(*keys, sort_key.alias("position"))
        .withColumn("number", row_number().over(window))
        .filter(col("number") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("position")).alias("cuts"))
        .withColumn("cut_count", size("cuts"))
        .withColumn("repeats", size(array_distinct("cuts")) < size("cuts"))
    )
    arrow_table = boundaries.toArrow()
    if not arrow_table.num_rows:
        return None
    return HotKeys(
        table=rows.sparkSession.createDataFrame(arrow_table, boundaries.schema).select(
            *keys, "cuts"
        ),
        slice_rows=slice_rows,
        most_cuts=max(arrow_table["cut_count"].to_pylist()),
        repeats_a_cut=any(arrow_table["repeats"].to_pylist()),
    )


def join_slice_lookup(
    rows: DataFrame, slice_lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a broadcast lookup with at most one row per slice, using null-safe equality."""
    key_aliases = {key: f"_hot_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    broadcast_lookup = broadcast(slice_lookup.withColumnsRenamed(key_aliases))
    return rows.join(broadcast_lookup, join_conditions, "left").drop(
        *key_aliases.values()
    )
