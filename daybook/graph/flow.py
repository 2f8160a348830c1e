"""Solve x = b + Ax by propagating values along weighted edges until convergence.

Each pass runs a few steps that join the values with the edges, which stay partitioned. The next
pass starts from the combination of recent passes that minimises the residual (Anderson
acceleration, a form of GMRES), so the driver only receives a small matrix of inner products. Long
chains, which this cannot accelerate, are removed from the graph by :mod:`elimination`.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from daybook.graph.elimination import eliminate_low_degree_nodes, back_substitute
from daybook.operators.joins import repeated_join
from daybook.sources.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

TOLERANCE = 1e-9

# Propagation steps between state writes, and the number of passes used for Anderson mixing.
STEPS_PER_PASS = 3
ANDERSON_HISTORY_SIZE = 10

# Passes allowed without a tenfold error reduction: first before eliminating low-degree nodes, and
# then before the solver fails.
PATIENCE = 7
FINAL_PATIENCE = 2000

# Delay mixing until every relative change is below this threshold, so the flow propagates first.
SPREADING = 0.5

_EPSILON_SQL = "1e-290D"


def compute_total_flow(
    seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the total ``value`` flowing through each ``node``, omitting unreachable nodes.

    ``seeds`` gives nodes an initial ``value``. Each edge in ``links`` propagates the fraction
    ``weight`` of the value at its ``source`` to its ``target``. Values and weights must be
    positive, and every cycle must lose some flow, or the iteration would not converge.

    Iteration stops when each node's relative residual is within ``tolerance``. A value's relative
    error is then at most ``tolerance`` times the mean length of the paths contributing to it.
    """
    seed_edges = seeds.select(col("node").alias("target"), col("value").alias("weight"))
    system = materialize(
        links.unionByName(seed_edges, allowMissingColumns=True), "links"
    )
    values = _solve_iteratively(system, tolerance, PATIENCE)
    if values is None:
        system, eliminated = eliminate_low_degree_nodes(system)
        values = _solve_iteratively(system, tolerance, FINAL_PATIENCE)
        if values is None:
            raise RuntimeError(
                f"the flow has come no closer in {FINAL_PATIENCE} passes"
            )
        values = back_substitute(values, eliminated)
    drop_materialized(system)
    return values


def _propagate_flow(
    join_edges: Callable, values: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Propagate ``values`` one step along the edges and add the seeds."""
    contributions = join_edges(values.toDF("source", "value")).selectExpr(
        "target", "value * weight"
    )
    return seeds.union(contributions).groupBy("node").agg(F.sum("value").alias("value"))


def _solve_iteratively(
    system: DataFrame, tolerance: float, max_stalled_passes: int
) -> DataFrame | None:
    """Solve the system, or return None if convergence stalls. Edges with a null source are seeds.

    For each pass ``n`` in the history, the state holds a node's ``value_n`` and ``residual_n``, the
    difference between that value and the pass's initial estimate.
    """
    seed = F.sum(when(isnull("source"), col("weight")).otherwise(0.0))
    state = system.groupBy(col("target").alias("node")).agg(seed.alias("seed"))
    estimate_sql, history, last_improvement, target_error = "seed", [], 0, 0.1
    with repeated_join(system.filter(isnotnull("source")), ["source"]) as join_edges:
        for iteration in count():
            if iteration >= last_improvement + max_stalled_passes:
                return None
            seeds = state.selectExpr("node", "seed AS value").filter("value > 0")
            values = state.selectExpr("node", f"{estimate_sql} AS value")
            for _ in range(STEPS_PER_PASS):
                values = _propagate_flow(join_edges, values, seeds)
            next_state = state.join(values, "node", "left").selectExpr(
                "node",
                "seed",
                *(f"{name}_{n}" for n in history for name in ("value", "residual")),
                f"coalesce(value, 0) AS value_{iteration}",
                f"coalesce(value, 0) - ({estimate_sql}) AS residual_{iteration}",
            )
            history.append(iteration)
            previous_state = state
            state, metrics = materialize_with_metrics(
                next_state, "flow", **_build_residual_metrics(history)
            )
            drop_materialized(previous_state)

            if (metrics["error"] or 0) <= tolerance:
                return state.selectExpr("node", f"value_{iteration} AS value").filter(
                    "value > 0"
                )
            if metrics["error"] <= target_error:
                last_improvement, target_error = iteration, metrics["error"] / 10
            if metrics["change"] >= SPREADING:
                history = [iteration]
            estimate_sql = _build_anderson_mixing_sql(history, metrics)
            history = history[1 - ANDERSON_HISTORY_SIZE :]


def _build_residual_metrics(history: Sequence[int]) -> dict:
    """Build the latest residual's norms and inner products for :func:`_build_anderson_mixing_sql`.

    Residuals are scaled by their node's value so that small and large values have equal weight.
    """
    *earlier, latest = history
    scale = f"greatest({_EPSILON_SQL}, {', '.join(f'abs(value_{n})' for n in history)})"
    vectors = {n: f"(residual_{n} - residual_{latest}) / {scale}" for n in earlier}
    vectors[latest] = f"residual_{latest} / {scale}"
    inner_products = {
        f"product_{a}_{b}": expr(f"sum(({vectors[a]}) * ({vectors[b]}))")
        for a, b in combinations_with_replacement(history, 2)
    }
    return {
        "error": expr(
            f"max(abs(residual_{latest}) / greatest({_EPSILON_SQL}, abs(value_{latest})))"
        ),
        "change": expr(f"max(abs({vectors[latest]}))"),
        **inner_products,
    }


def _build_anderson_mixing_sql(history: Sequence[int], metrics: dict) -> str:
    """Build SQL for the combination of recent values that minimises the combined residual."""
    *earlier, latest = history
    gram_matrix = np.array(
        [
            [metrics[f"product_{min(a, b)}_{max(a, b)}"] for a in history]
            for b in history
        ]
    )
    norms = np.sqrt(gram_matrix.diagonal()[:-1]).clip(min=1e-150)
    normal_matrix = gram_matrix[:-1, :-1] / np.outer(norms, norms)
    coefficients = (
        np.linalg.lstsq(normal_matrix, -gram_matrix[:-1, -1] / norms, rcond=1e-13)[0]
        / norms
    )
    terms = (
        f"{coefficient:.17e}D * (value_{n} - value_{latest})"
        for n, coefficient in zip(earlier, coefficients)
    )
    return " + ".join([f"value_{latest}", *terms])
