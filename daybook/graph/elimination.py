"""Eliminate low-degree nodes from a flow problem without changing the other nodes' values.

Each node is replaced by direct edges from its predecessors to its successors. Non-adjacent nodes
are eliminated together, so a chain of any length takes a logarithmic number of iterations, and a
cycle reduces to a single factor.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    nvl2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from daybook.sources.workspace import materialize, drop_materialized

# A node counts as low-degree if eliminating it raises the edge count by at most this much.
MAX_FILL_IN_EDGES = 4

_ENDPOINT_COLUMNS = ("source", "target")


def _find_low_degree_nodes(edges: DataFrame) -> DataFrame:
    endpoints = expr(
        "stack(2, target, 1L, 0L, source, 0L, 1L) AS (node, inward, outward)"
    )
    in_degree = F.sum("inward")
    out_degree = F.sum("outward")
    fill_in = in_degree.cast("double") * out_degree - in_degree - out_degree
    degrees = edges.filter(~col("source").eqNullSafe(col("target"))).select(endpoints)
    flagged_nodes = degrees.groupBy("node").agg(
        (fill_in <= MAX_FILL_IN_EDGES).alias("is_thin")
    )
    return flagged_nodes.filter("is_thin AND node IS NOT NULL").select("node")


def _select_independent_set(
    nodes: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Select the nodes with a lower hashed priority than all their neighbours in ``nodes``."""
    priorities = (
        struct(xxhash64(lit(iteration), endpoint), col(endpoint).alias("node"))
        for endpoint in _ENDPOINT_COLUMNS
    )
    excluded = (
        edges.filter(col("source") != col("target"))
        .join(nodes.toDF("source"), "source", "left_semi")
        .join(nodes.toDF("target"), "target", "left_semi")
        .select(greatest(*priorities)["node"].alias("node"))
    )
    return nodes.join(excluded.distinct(), "node", "left_anti")


def _build_equations(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges into ``nodes``, with each self-loop factored in as a geometric series.

    A self-loop becomes a zero-weight seed so that nodes with no other incoming edge are retained.
    """
    is_self_loop = col("source") == col("target")
    self_loops = edges.filter(is_self_loop).select(
        "target", col("weight").alias("kept")
    )
    factors = nodes.toDF("target").join(self_loops, "target", "left").fillna(0.0)
    weight = zeroifnull("weight") / (1 - col("kept"))
    return factors.join(edges, "target", "left").select(
        when(~is_self_loop, col("source")).alias("source"),
        "target",
        when(is_self_loop, 0.0).otherwise(weight).alias("weight"),
    )


def eliminate_low_degree_nodes(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the edges left after elimination, and each iteration's edges into eliminated nodes.

    ``edges`` has ``source``, ``target`` and ``weight``, with a null source for seeds. If it is a
    materialized intermediate table, it is dropped once it is replaced.
    """
    eliminated = []
    for iteration in count():
        low_degree_nodes = materialize(_find_low_degree_nodes(edges), "thin_nodes")
        if low_degree_nodes.isEmpty():
            return edges, eliminated
        in_edges = materialize(
            _build_equations(
                edges, _select_independent_set(low_degree_nodes, edges, iteration)
            ),
            "eliminated",
        )
        eliminated.append(in_edges)

        substitutions = in_edges.toDF("origin", "source", "share")
        reduced_edges = (
            edges.join(in_edges.select("target").distinct(), "target", "left_anti")
            .join(substitutions, "source", "left")
            .groupBy(nvl2("share", "origin", "source").alias("source"), "target")
            .agg(F.sum(col("weight") * coalesce("share", lit(1.0))).alias("weight"))
        )
        previous_edges = edges
        edges = materialize(reduced_edges.filter("weight > 0"), "links")
        drop_materialized(low_degree_nodes, previous_edges)


def back_substitute(values: DataFrame, eliminated: Sequence[DataFrame]) -> DataFrame:
    """Solve for each eliminated ``node`` and append its ``value`` to ``values``."""
    for in_edges in reversed(eliminated):
        inflow = col("weight") * nvl2("source", "value", lit(1.0))
        restored = (
            in_edges.join(values.toDF("source", "value"), "source", "left")
            .groupBy(col("target").alias("node"))
            .agg(F.sum(inflow).alias("value"))
        )
        previous_values = values
        values = materialize(values.union(restored.filter("value > 0")), "flow")
        drop_materialized(in_edges, previous_values)
    return values
