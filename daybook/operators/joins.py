"""Skew-tolerant joins for keys that dominate the input rows or the join output."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from daybook.functions.measures import zero_if_null
from daybook.operators.hot_keys import HotKeys, join_slice_lookup, find_hot_keys
from daybook.session import cached, fits_broadcast, get_shuffle_parallelism
from daybook.sources.workspace import materialize


def prefilter_by_keys(
    rows: DataFrame, key_source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``keys`` are not in ``key_source`` to reduce a downstream shuffle.

    The filter is best-effort and applies only if the key hashes are small enough to broadcast.
    Unmatched rows may remain either way, so callers must not rely on it for correctness.
    """
    key_hashes = materialize(
        key_source.select(F.hash(*keys).alias("wanted_hash")).distinct(), "hashes"
    )
    if not fits_broadcast(key_hashes):
        return rows
    return rows.join(key_hashes, F.hash(*keys) == col("wanted_hash"), "left_semi")


def _row_salt(rows: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in ``[0, num_buckets)`` for each row.

    Hashing the partition id spreads even identical rows and is stable across task retries. Columns
    containing a map or a variant must be cast to string to be hashed.
    """
    hashable_cols = [
        col(name).cast("string") if "map<" in dtype or "variant" in dtype else name
        for name, dtype in rows.dtypes
    ]
    return pmod(xxhash64(*hashable_cols, spark_partition_id()), num_buckets)


def _salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add a ``salt`` column that distributes each hot key's rows across its slices."""
    salt = _row_salt(rows, zero_if_null(array_size("cuts")) + 1).cast("int")
    return (
        join_slice_lookup(rows, hot_keys.table, keys)
        .withColumn("salt", salt)
        .drop("cuts")
    )


def _replicate_hot_keys(
    lookup: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Replicate each hot key's lookup row once per salt value."""
    salts = sequence(lit(0), zero_if_null(array_size("cuts")))
    return (
        join_slice_lookup(lookup, hot_keys.table, keys)
        .withColumn("salt", explode(salts))
        .drop("cuts")
    )


def _join_with_salt(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str,
) -> DataFrame:
    if hot_keys is None:
        return rows.join(lookup, list(keys), how)
    joined = _salt_hot_keys(rows, keys, hot_keys).join(
        _replicate_hot_keys(lookup, keys, hot_keys), [*keys, "salt"], how
    )
    return joined.drop("salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting hot keys.

    Salting is skipped if Spark can broadcast the lookup. Otherwise each hot key's lookup row is
    replicated once per salt value. A right join can then return that row unmatched more than once,
    so follow it with an aggregation by ``keys``.
    """
    can_broadcast = how != "right" and fits_broadcast(lookup)
    hot_keys = None if can_broadcast else find_hot_keys(rows, keys)
    return _join_with_salt(rows, lookup, keys, hot_keys, how)


def make_salted_join(source: DataFrame) -> Callable:
    """Build an inner :func:`salted_join` for ``source`` and rows filtered or aggregated from it.

    No key has more derived rows than it has in ``source``, so hot keys are detected on ``source``,
    once per set of join keys. This avoids evaluating the derived rows for a count and a sample.
    """
    get_hot_keys = cache(partial(find_hot_keys, source))

    def join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        return _join_with_salt(rows, lookup, keys, get_hot_keys(tuple(keys)), "inner")

    return join


@contextmanager
def repeated_join(rows: DataFrame, keys: Sequence[str]) -> Iterator[Callable]:
    """Yield a function that joins ``rows`` to successive lookups, as :func:`salted_join` does.

    The rows are salted, shuffled and sorted once and cached for the ``with`` block, so each join
    shuffles only its lookup.
    """
    hot_keys = find_hot_keys(rows, keys)
    join_keys = [*keys, "salt"] if hot_keys else list(keys)
    prepared = _salt_hot_keys(rows, keys, hot_keys) if hot_keys else rows
    prepared = prepared.repartition(
        get_shuffle_parallelism(rows.sparkSession), *join_keys
    ).sortWithinPartitions(*join_keys)

    def join(lookup: DataFrame) -> DataFrame:
        return prepared.join(
            _replicate_hot_keys(lookup, keys, hot_keys) if hot_keys else lookup,
            join_keys,
        ).drop("salt")

    with cached(prepared, keep_partitioning=True):
        yield join


def grid(height: Column, width: Column) -> Column:
    """Build a key's ``grid`` struct for :func:`tiled_join`: the bucket count for each side."""
    return struct(
        height.cast("long").alias("height"), width.cast("long").alias("width")
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many join that distributes each key's matches over a grid of tasks.

    Both sides must have the key's :func:`grid` in a column of that name. Left rows are hashed to a
    grid row and right rows to a grid column, so each match is produced in exactly one tile.
    """

    def assign_tiles(rows: DataFrame, hash_dim: str, replicate_dim: str) -> DataFrame:
        return (
            rows.withColumn(f"tile_{hash_dim}", _row_salt(rows, col("grid")[hash_dim]))
            .withColumn(
                f"tile_{replicate_dim}",
                explode(sequence(lit(0), col("grid")[replicate_dim] - 1)),
            )
            .drop("grid")
        )

    tile_cols = ["tile_height", "tile_width"]
    # Force a sort-merge join: a broadcast would keep a key's matches in the tasks with its left rows.
    tiled_right = assign_tiles(right, "width", "height").hint("merge")
    return (
        assign_tiles(left, "height", "width")
        .join(tiled_right, [*keys, *tile_cols])
        .drop(*tile_cols)
    )
