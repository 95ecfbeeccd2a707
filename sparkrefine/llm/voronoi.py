"""Pivot-based Voronoi partitioning for the Jaccard similarity join, on sets that fit in a single task.

Jaccard distance is a metric. Let ``radius`` be the maximum distance between two matching sets. Each set is assigned to
the cell of its nearest pivot, or to the outer cell if all pivots are more than ``2 * radius`` away. By the triangle
inequality, a set can match a member of another cell only if it lies in that cell's window:

- for a pivot's cell, that pivot is at most ``2 * radius`` farther than the set's own, and at most ``3 * radius`` away;
- for the outer cell, the set's own pivot is more than ``radius`` away.

Replicating each set to the lower-numbered cells whose windows contain it therefore co-locates every matching pair in
at least one cell. See Jacox and Samet, "Metric space similarity joins" (TODS 2008).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sparkrefine.llm.words import flatten_list_array, lengths_to_offsets, concat_ranges

N_PIVOTS = 16

# Recurse into the cells only if they hold at most this fraction of the region's remaining candidate pairs.
SPLIT_COST_THRESHOLD = 0.8

# Widen windows by this tolerance so floating-point rounding cannot drop a pair. The match test uses integer arithmetic.
_EPSILON = 1e-9


class CellAssignment(NamedTuple):
    """Per-set boolean masks of the matching pivots and the assigned cells. Cell 0 is the outer cell."""

    linked: np.ndarray
    cells: np.ndarray


class Region:
    """Shingle sets and their known connected components, built from rows of ``node, label, size, shingles``.

    ``shingles`` may omit shingles that occur in no other set. Sets with the same ``label`` are known to be connected.
    """

    def __init__(self, table: pa.Table, percent: int):
        shingles, self._lengths = flatten_list_array(table["shingles"])
        unique_shingles, self._codes = np.unique(shingles, return_inverse=True)
        self._starts = lengths_to_offsets(self._lengths)
        self._marked = np.zeros(len(unique_shingles), bool)
        self._sizes = table["size"].to_numpy()
        self._percent = percent
        self.nodes = table["node"].to_numpy()
        self.labels = table["label"].to_numpy().copy()

    def _overlaps(self, pivot: int, candidates: np.ndarray) -> np.ndarray:
        pivot_codes = self._codes[self._starts[pivot] : self._starts[pivot + 1]]
        lengths = self._lengths[candidates]
        self._marked[pivot_codes] = True
        is_shared = self._marked[
            self._codes[concat_ranges(self._starts[candidates], lengths)]
        ]
        self._marked[pivot_codes] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def _is_enough(
        self, pivot: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[pivot] + self._sizes[candidates] - overlaps
        return 100 * overlaps.astype(np.int64) >= self._percent * union_sizes

    def _connect(self, pivot: int, neighbors: np.ndarray) -> None:
        """Merge the neighbors' components into the pivot's component."""
        if len(neighbors):
            self.labels[np.isin(self.labels, self.labels[neighbors])] = self.labels[
                pivot
            ]

    def _loose(self, members: np.ndarray) -> np.ndarray:
        """Return a mask of members outside the largest known component. Every missing edge has an endpoint there."""
        labels, counts = np.unique(self.labels[members], return_counts=True)
        return self.labels[members] != labels[counts.argmax()]

    def sweep(self, members: np.ndarray) -> None:
        """Run a nested-loop join, skipping pairs that are already connected or fail the size filter."""
        remaining = members
        for pivot in members[self._loose(members)]:
            remaining = remaining[remaining != pivot]
            others = remaining[self.labels[remaining] != self.labels[pivot]]
            others = others[
                self._is_enough(
                    pivot,
                    others,
                    np.minimum(self._lengths[others], self._lengths[pivot]),
                )
            ]
            if len(others):
                self._connect(
                    pivot,
                    others[
                        self._is_enough(pivot, others, self._overlaps(pivot, others))
                    ],
                )

    def split(self, pivots: np.ndarray, members: np.ndarray) -> CellAssignment:
        """Compare each member with the pivots and return its matching pivots and assigned cells."""
        overlaps = np.column_stack([self._overlaps(pivot, members) for pivot in pivots])
        is_match = np.column_stack(
            [
                self._is_enough(pivot, members, col)
                for pivot, col in zip(pivots, overlaps.T)
            ]
        )
        distances = 1 - overlaps / (
            self._sizes[members, None] + self._sizes[pivots] - overlaps
        )

        radius = 1 - self._percent / 100
        min_distance = distances.min(axis=1, keepdims=True)
        nearest_pivot = distances.argmin(axis=1, keepdims=True)
        in_window = (
            distances <= np.minimum(min_distance, radius) + 2 * radius + _EPSILON
        )
        inner_cells = (
            in_window
            & (np.arange(len(pivots)) <= nearest_pivot)
            & (min_distance <= 2 * radius)
        )
        return CellAssignment(
            is_match, np.hstack([min_distance > radius - _EPSILON, inner_cells])
        )

    def join(self) -> None:
        """Label the connected components of the similarity graph by recursively partitioning the sets into cells."""
        stack = [np.random.default_rng(0).permutation(np.argsort(self.nodes))]
        while stack:
            members = stack.pop()
            if len(members) < 2 or not self._loose(members).any():
                continue
            pivots, non_pivots = np.split(
                members, [min(N_PIVOTS, int(len(members) ** 0.5))]
            )
            self.sweep(pivots)
            is_match, cells = self.split(pivots, non_pivots)
            for pivot, neighbor_mask in zip(pivots, is_match.T):
                self._connect(pivot, non_pivots[neighbor_mask])

            children = [non_pivots[cell] for cell in cells.T if cell.any()]
            if sum(
                map(self._pairs_left, children)
            ) <= SPLIT_COST_THRESHOLD * self._pairs_left(non_pivots):
                stack += children
            else:
                self.sweep(non_pivots)

    def _pairs_left(self, members: np.ndarray) -> int:
        return int(self._loose(members).sum()) * len(members)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each node to the first node of its component."""
        _, first_indices, inverse = np.unique(
            self.labels, return_index=True, return_inverse=True
        )
        return self.nodes, self.nodes[first_indices][inverse]

    def labels_after(self, is_match: np.ndarray) -> np.ndarray:
        """Return the labels after each set takes that of its first matching pivot. Pivots must be the first rows."""
        return np.where(
            is_match.any(axis=1), self.labels[is_match.argmax(axis=1)], self.labels
        )


class AllPairsRegion(Region):
    """A region that records every matching pair instead of merging labels, so connected pairs are not skipped."""

    def __init__(self, table: pa.Table, percent: int):
        super().__init__(table, percent)
        self._links = [np.empty((2, 0), np.int64)]

    def _connect(self, pivot: int, neighbors: np.ndarray) -> None:
        self._links.append(np.stack([np.full(len(neighbors), pivot), neighbors]))

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoints of every edge. An edge found in several cells is duplicated."""
        return tuple(self.nodes[np.hstack(self._links)])

    def labels_after(self, is_match: np.ndarray) -> np.ndarray:
        """Return the labels unchanged."""
        return self.labels
