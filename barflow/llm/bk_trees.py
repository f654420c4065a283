"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node has at most one child per Hamming distance, and every node in that child's subtree is exactly
that distance from it. A tree is stored as two arrays: its distinct fingerprints, root first, and
each node's incoming *edge*, encoded as ``parent * 65 + distance``. Multiple trees are concatenated.
"""

import numpy as np

from barflow.llm.arrays import lengths_to_offsets, spans

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build trees of the given sizes and return their edges. Edge 0 is reserved for roots."""
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(np.arange(len(roots)) != roots)
    while pending.size:
        nodes = parents[pending]
        edges = nodes * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[nodes]
        )
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        # The first pending node on each unused edge becomes the child; the rest descend below it.
        children = pending[first_indices][edge_indices]
        still_pending = children != pending
        pending = pending[still_pending]
        parents[pending] = children[still_pending]
    return (parents - roots) * _NUM_DISTANCES + hamming_distance(
        fingerprints, fingerprints[parents]
    )


class BKForest:
    """A searchable collection of prebuilt BK-trees."""

    def __init__(self, fingerprints: np.ndarray, edges: np.ndarray, sizes: np.ndarray):
        self._fingerprints = fingerprints
        self._roots = lengths_to_offsets(sizes)[:-1]
        edges = edges + np.repeat(self._roots, sizes) * _NUM_DISTANCES
        self._children = np.argsort(edges)
        self._edges = edges[self._children]

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with every fingerprint in its tree within Hamming distance ``radius``.

        For a query at distance d from a node, only edges d - radius to d + radius can lead to a match.
        """
        matched_queries, matches = [], []
        nodes = self._roots[tree_indices]
        while True:
            distances = hamming_distance(queries, self._fingerprints[nodes])
            matched_queries.append(queries[distances <= radius])
            matches.append(self._fingerprints[nodes[distances <= radius]])
            min_edges = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 1)
            max_edges = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self._edges, min_edges)
            child_counts = (
                np.searchsorted(self._edges, max_edges, side="right") - starts
            )
            if not child_counts.any():
                return np.concatenate(matched_queries), np.concatenate(matches)
            queries = np.repeat(queries, child_counts)
            nodes = self._children[spans(starts, child_counts)]
