"""Group nodes by iterative graph contraction. Each iteration works on a smaller graph."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from daybook.graph.tasks import propose_labels
from daybook.operators.joins import salted_join
from daybook.sources.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)


def apply_label_merges(
    df: DataFrame, columns: Sequence[str], merges: Sequence[DataFrame]
) -> DataFrame:
    """Remap ``columns`` through each ``node``-to-``label`` mapping in ``merges``, in order."""
    for merge in merges:
        for column in columns:
            lookup = merge.select(col("node").alias(column), "label")
            joined = salted_join(df, lookup, [column], "left")
            df = joined.withColumn(column, coalesce("label", column)).select(
                *df.columns
            )
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` of the undirected edges (``a``, ``b``).

    Each task finds local components in its partition of the edges. Every node takes the proposed
    label with the lowest priority value, and edges within a label are dropped. Priorities are
    rehashed each iteration, which shrinks even a long chain by a constant factor. High-degree nodes
    need no dedicated task.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    merges, stale_tables = [], []
    for iteration in count():
        canonical_edges = edges.filter(col("a") != col("b")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct(), "edges")
        drop_materialized(*stale_tables)
        stale_tables = [edges]
        priorities = {
            f"{endpoint}_priority": xxhash64(lit(iteration), endpoint)
            for endpoint in ("a", "b")
        }
        best_labels = (
            edges.withColumns(priorities)
            .mapInArrow(
                propose_labels, f"node {node_type}, label {node_type}, priority bigint"
            )
            .groupBy("node")
            .agg(
                F.min(struct("priority", "label"))["label"].alias("label"),
                (F.min("label") != F.max("label")).alias("is_disputed"),
            )
        )
        merge, metrics = materialize_with_metrics(
            best_labels, "merges", disputes=count_if("is_disputed")
        )
        merges.append(merge.select("node", "label"))
        if not metrics["disputes"]:
            drop_materialized(edges)
            return apply_label_merges(
                merges[0].toDF("node", "component"), ["component"], merges[1:]
            )
        edges = apply_label_merges(edges, ["a", "b"], [merge])
