"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Fingerprints adjacent in Gray order share most of their leading bits. Each parent node stores the
bits common to all its children, so a search compares those bits once per subtree, accumulates the
distance as it descends, and prunes a subtree once the distance exceeds the threshold (based on Tang
et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries", 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from daybook.graph.tasks import find_component_roots
from daybook.llm import arrays

FANOUT = 4

# Maximum number of (fingerprint, node) visits processed in one batch.
VISITS_PER_STEP = 16_384


class Level(NamedTuple):
    """The nodes at one tree depth. ``mask`` marks the bits fixed by a node but not its ancestors."""

    pattern: np.ndarray
    mask: np.ndarray
    child_offsets: np.ndarray
    leaf_offsets: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the index of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def build_levels(fingerprints: np.ndarray, cells: np.ndarray) -> list[Level]:
    """Build one tree per cell, bottom-up, from fingerprints sorted by cell and Gray rank."""
    leaf_offsets = np.arange(len(cells) + 1)
    levels = [
        Level(fingerprints, ~np.zeros_like(fingerprints), leaf_offsets, leaf_offsets)
    ]
    while len(offsets := arrays.run_offsets(cells)) <= len(cells):
        child_level = levels[-1]
        index_in_cell = (
            np.arange(len(cells)) - offsets[arrays.offsets_to_row_indices(offsets)]
        )
        child_starts = np.flatnonzero(index_in_cell % FANOUT == 0)
        child_offsets = np.append(child_starts, len(cells))
        pattern = np.bitwise_and.reduceat(child_level.pattern, child_starts)
        varying_mask = (
            np.bitwise_or.reduceat(child_level.pattern, child_starts) ^ pattern
        )
        shared_mask = (
            np.bitwise_and.reduceat(child_level.mask, child_starts) & ~varying_mask
        )
        levels[-1] = child_level._replace(
            mask=child_level.mask
            & ~shared_mask[arrays.offsets_to_row_indices(child_offsets)]
        )
        levels.append(
            Level(
                pattern,
                shared_mask,
                child_offsets,
                child_level.leaf_offsets[child_offsets],
            )
        )
        cells = cells[child_starts]
    return levels


class _ConnectedLeaves:
    """Tracks connected components of leaves to avoid searching dense clusters exhaustively."""

    def __init__(self, levels: list[Level]):
        self._levels = levels
        self._links: list[np.ndarray] = []
        self._waiting = 0
        self.of_leaf = np.arange(len(levels[0].pattern))
        self.merge()

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Buffer edges between leaves, merging once the buffered edges outnumber the leaves."""
        if len(left):
            self._links.append(self.of_leaf[[left, right]])
            self._waiting += len(left)
        if self._waiting > len(self.of_leaf):
            self.merge()

    def merge(self) -> None:
        """Apply buffered edges and label each node with its leaves' component, or -1 if mixed."""
        if self._links:
            left, right = np.concatenate(self._links, axis=1)
            self.of_leaf = find_component_roots(left, right, len(self.of_leaf))[
                self.of_leaf
            ]
        self._links, self._waiting, self.of_node = [], 0, []
        for level in self._levels:
            min_label = np.minimum.reduceat(self.of_leaf, level.leaf_offsets[:-1])
            max_label = np.maximum.reduceat(self.of_leaf, level.leaf_offsets[:-1])
            self.of_node.append(np.where(min_label == max_label, min_label, -1))


def _batch_visits(depth: int, *visits: np.ndarray) -> Iterator[tuple]:
    """Yield one level's visits in bounded batches, reversed so they pop off a stack in order."""
    for start in reversed(range(0, len(visits[0]), VISITS_PER_STEP)):
        yield depth, *(column[start : start + VISITS_PER_STEP] for column in visits)


def find_spanning_edges(
    fingerprints: np.ndarray, cells: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges spanning each cell's near-duplicate components, at most one per fingerprint."""
    order = np.lexsort([gray_rank(fingerprints), cells])
    fingerprints = fingerprints[order]
    cells = cells[order]
    levels = build_levels(fingerprints, cells)
    components = _ConnectedLeaves(levels)

    leaves = np.arange(len(cells))
    roots = arrays.offsets_to_row_indices(arrays.run_offsets(cells))
    stack = list(
        _batch_visits(len(levels) - 1, leaves, roots, np.zeros(len(cells), np.uint8))
    )
    while stack:
        depth, query, node, distance = stack.pop()
        level = levels[depth]
        differing_bits = (fingerprints[query] ^ level.pattern[node]) & level.mask[node]
        distance = distance + np.bitwise_count(differing_bits)
        is_candidate = (
            (distance <= max_distance)
            & (level.leaf_offsets[node + 1] > query + 1)
            & (components.of_node[depth][node] != components.of_leaf[query])
        )
        query = query[is_candidate]
        node = node[is_candidate]
        distance = distance[is_candidate]
        if depth:
            counts = level.child_offsets[node + 1] - level.child_offsets[node]
            children = arrays.ranges(level.child_offsets[node], counts)
            stack += _batch_visits(
                depth - 1, query.repeat(counts), children, distance.repeat(counts)
            )
        else:
            components.link(query, node)

    components.merge()
    is_non_root = components.of_leaf != leaves
    return fingerprints[is_non_root], fingerprints[components.of_leaf[is_non_root]]
