"""Skew-tolerant row numbers, lags and as-of lookups.

Each hot key is range-partitioned into slices. The window runs within each slice, and a small
per-slice summary carries the row count and last values forward to later slices. Without hot keys
the plan is a plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    last,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from daybook.functions.measures import zero_if_null
from daybook.operators.hot_keys import HotKeys, join_slice_lookup, find_hot_keys
from daybook.session import get_shuffle_parallelism

# Maximum rows per chunk when expanding collapsed duplicates.
COPIES_PER_CHUNK = 50_000


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_from: DataFrame | None = None,
    **lag_exprs: Column,
) -> DataFrame:
    """Number the rows of each key in order and add values from preceding rows.

    Returns the columns ``keys`` and ``order`` (ascending, nulls first) and ``seq``, the 1-based row
    number within the key. Each keyword adds a column with the last non-null value of its expression
    over the key's preceding rows. This is ``lag`` for an expression that is never null, and an
    as-of lookup for one that is null on the rows to skip.

    If ``df`` is expensive to compute, pass a cheaper superset as ``sample_from``.
    """
    columns = [*keys, *order]
    df = df.select(*columns)
    sample_source = df if sample_from is None else sample_from.select(*columns)
    hot_keys = find_hot_keys(sample_source, keys, order)
    if hot_keys is None:
        result = _apply_running_window(df, keys, order, lit(1), lag_exprs)
    elif hot_keys.repeats_a_cut:
        # Duplicates of one row exceed a slice, and no boundary can separate them. Collapse them
        # to a count and expand them again after the window.
        collapsed = df.groupBy(*columns).agg(count("*").alias("copies"))
        result = _apply_sliced_running_window(
            collapsed, keys, order, col("copies"), lag_exprs, hot_keys
        )
        result = _expand_copies(
            result, lag_exprs, min(hot_keys.slice_rows, COPIES_PER_CHUNK)
        )
    else:
        result = _apply_sliced_running_window(
            df, keys, order, lit(1), lag_exprs, hot_keys
        )
    return result.select(*columns, (col("rows_before") + 1).alias("seq"), *lag_exprs)


def _apply_running_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    lag_exprs: Mapping[str, Column],
) -> DataFrame:
    """Apply the window without skew handling. Each row counts as ``weight`` in ``rows_before``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_values = {
        name: last(expr, ignorenulls=True).over(window)
        for name, expr in lag_exprs.items()
    }
    # Repartition first to keep derived columns out of the shuffle.
    return df.repartition(*keys).withColumns(
        {"rows_before": zero_if_null(F.sum(weight).over(window)), **last_values}
    )


def _with_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``slice``, the number of boundaries at or before the row, found by binary search."""
    df = join_slice_lookup(df, hot_keys.table, keys).withColumn("slice", lit(0))
    for bit in reversed(range(hot_keys.most_cuts.bit_length())):
        candidate = col("slice") + (1 << bit)
        reaches_boundary = get("cuts", candidate - 1) <= struct(*order)
        df = df.withColumn(
            "slice", when(reaches_boundary, candidate).otherwise(col("slice"))
        )
    return df


def _apply_sliced_running_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    lag_exprs: Mapping[str, Column],
    hot_keys: HotKeys,
) -> DataFrame:
    """Apply the window per slice, then merge in counts and last values from earlier slices."""

    def last_in_slice(expr: Column) -> Column:
        return max_by(expr, when(expr.isNotNull(), struct(*order)))

    sliced = _with_slice(df, keys, order, hot_keys)
    slice_key = [*keys, "slice"]
    summaries = (
        sliced.filter(col("cuts").isNotNull())
        .groupBy(*slice_key)
        .agg(
            F.sum(weight).alias("rows"),
            *[
                last_in_slice(expr).alias(f"last_{name}")
                for name, expr in lag_exprs.items()
            ],
        )
    )
    last_values = {name: col(f"last_{name}") for name in lag_exprs}
    carried_state = _apply_running_window(
        summaries, keys, ["slice"], col("rows"), last_values
    ).select(
        *slice_key,
        *[col(name).alias(f"carried_{name}") for name in ["rows_before", *lag_exprs]],
    )
    slice_results = _apply_running_window(
        sliced.drop("cuts"), slice_key, order, weight, lag_exprs
    )
    return join_slice_lookup(slice_results, carried_state, slice_key).withColumns(
        {
            "rows_before": col("rows_before") + zero_if_null("carried_rows_before"),
            **{name: coalesce(name, f"carried_{name}") for name in lag_exprs},
        }
    )


def _expand_copies(
    df: DataFrame, lag_exprs: Mapping[str, Column], chunk_size: int
) -> DataFrame:
    """Expand each collapsed row into ``copies`` rows, in chunks distributed across tasks."""
    last_copy_index = col("copies") - 1
    chunk_end = least(col("run_start") + chunk_size - 1, last_copy_index)
    adjusted_lags = {
        name: coalesce(when(col("copy") > 0, expr), name)
        for name, expr in lag_exprs.items()
    }
    return (
        df.withColumn(
            "run_start", explode(sequence(lit(0), last_copy_index, lit(chunk_size)))
        )
        .repartition(get_shuffle_parallelism(df.sparkSession))
        .withColumn("copy", explode(sequence("run_start", chunk_end)))
        .withColumns({"rows_before": col("rows_before") + col("copy"), **adjusted_lags})
    )
