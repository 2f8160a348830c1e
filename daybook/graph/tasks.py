"""The vectorised steps that a task applies to its own share of a graph."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# These functions travel with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges are joined up this many Arrow batches, of 10,000 rows by default, at a time.
BATCHES_PER_RUN = 200


def find_component_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes numbered from 0, the lowest node that the edges connect each one to."""
    root = np.arange(size)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, shortcut := root[root]):
            root = shortcut
    return root


def propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Offer each node the node of lowest priority that a bounded run of edges connects it to."""
    while run := list(islice(batches, BATCHES_PER_RUN)):
        yield from _propose_component_labels(pa.Table.from_batches(run)).to_batches()


def _propose_component_labels(edges: pa.Table) -> pa.Table:
    ends = [edges.select([end, f"{end}_priority"]) for end in ("a", "b")]
    nodes = (
        pa.concat_tables(end.rename_columns(["node", "priority"]) for end in ends)
        .group_by(["node", "priority"], use_threads=False)
        .aggregate([])
        .sort_by([("priority", "ascending"), ("node", "ascending")])
    )
    left, right = (
        pc.index_in(edges[end], nodes["node"]).to_numpy() for end in ("a", "b")
    )
    labels = nodes.take(find_component_roots(left, right, nodes.num_rows))
    return labels.rename_columns(["label", "priority"]).add_column(
        0, "node", nodes["node"]
    )
