"""Cover trees over L2-normalized vectors, with dual-tree traversal for similarity search.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013). Uses the chord (Euclidean) distance between unit vectors, which is a
metric and decreases as cosine similarity increases.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from quotemill.llm.batches import concat_ranges

# Margin added to distance bounds, well above any floating-point rounding error.
DISTANCE_TOLERANCE = 1e-6

# Maximum number of nodes from each tree in one matrix multiplication.
NODE_BATCH_SIZE = 512


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines and avoiding overflow or underflow in squares."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CoverTree(NamedTuple):
    """Array-backed tree of points with ids and weights. Each node covers ``size`` contiguous points from ``start``.

    A node's centre is its first point, so it is also the centre of its first child. All points in a node lie within
    ``radius`` of the centre. Node 0 is the root. A node's ``n_children`` children are stored contiguously from
    ``first_child``, and a leaf is its own only child.
    """

    ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    radius: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()


def deserialize_tree(serialized: bytes) -> CoverTree:
    return CoverTree(**np.load(io.BytesIO(serialized)))


def _build_greedy_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Greedily select centres more than ``scale`` apart and assign each point to the first one within ``scale``."""
    assignments = np.full(len(points), -1)
    min_cosine = 1 - scale**2 / 2
    for i in range(len(points)):
        if assignments[i] < 0:
            remaining = assignments[i:]
            remaining[(remaining < 0) & (points[i:] @ points[i] >= min_cosine)] = i
    return assignments


def build_tree(ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Build a cover tree, splitting each node with a greedy net at the next power of two below its radius.

    Levels that would not split a node are skipped.
    """
    unit_vectors = l2_normalize(vectors)
    order = np.arange(len(vectors))
    point_ranges = [(0, len(vectors))]
    child_ranges = []
    radii = []
    for node, (start, size) in enumerate(point_ranges):
        if size == 1:
            child_ranges.append((node, 1))
            radii.append(0.0)
            continue
        members = order[start : start + size]
        points = unit_vectors[members]
        radii.append(float(chord_distance((points @ points[0]).min())))
        if radii[-1] > 2 * DISTANCE_TOLERANCE:
            assignments = _build_greedy_net(
                points,
                2.0 ** (math.ceil(math.log2(radii[-1] - DISTANCE_TOLERANCE)) - 1),
            )
        else:
            assignments = np.arange(size)
        members[:] = members[np.argsort(assignments, kind="stable")]
        child_sizes = np.unique(assignments, return_counts=True)[1]
        child_ranges.append((len(point_ranges), len(child_sizes)))
        point_ranges += zip(
            (start + np.cumsum(child_sizes) - child_sizes).tolist(),
            child_sizes.tolist(),
        )
    node_arrays = np.hstack([point_ranges, child_ranges]).astype(np.int32).T
    return CoverTree(
        ids[order], weights[order], vectors[order], *node_arrays, np.array(radii)
    )


def _batch_children(
    tree: CoverTree, parents: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return batches of (child nodes, indices into ``parents``), sorted by radius. Leaves are batched separately."""
    children = concat_ranges(tree.first_child[parents], tree.n_children[parents])
    parent_indices = np.repeat(np.arange(len(parents)), tree.n_children[parents])
    by_radius = np.argsort(tree.radius[children], kind="stable")
    groups = np.split(by_radius, [np.count_nonzero(tree.radius[children] == 0)])
    batches = (
        group[i : i + NODE_BATCH_SIZE]
        for group in groups
        for i in range(0, len(group), NODE_BATCH_SIZE)
    )
    return [(children[batch], parent_indices[batch]) for batch in batches]


def _exact_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all have a cosine similarity of at least ``threshold``.

    Each matching point pair is covered by exactly one node pair. Both trees are traversed together. A node pair is
    pruned if its centre distance exceeds the maximum match distance plus both radii, and accepted in full if its centre
    distance plus both radii is within that maximum. Otherwise the nodes' children are compared.
    """
    max_distance = chord_distance(threshold)
    left_unit = l2_normalize(left.vectors)
    right_unit = l2_normalize(right.vectors)
    root = [(np.zeros(1, int), np.zeros(1, int))]
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_batches, right_batches, parent_mask = stack.pop()
        for (left_nodes, left_parents), (right_nodes, right_parents) in product(
            left_batches, right_batches
        ):
            cosines = (
                left_unit[left.start[left_nodes]]
                @ right_unit[right.start[right_nodes]].T
            )
            prune_bound = (
                max_distance
                + left.radius[left_nodes[-1]]
                + right.radius[right_nodes[-1]]
                + DISTANCE_TOLERANCE
            )
            if chord_distance(cosines.max()) > prune_bound:
                continue
            distances = chord_distance(cosines)
            margins = (
                left.radius[left_nodes, None]
                + right.radius[right_nodes]
                + DISTANCE_TOLERANCE
            )
            is_candidate = (distances - margins <= max_distance) & parent_mask[
                left_parents
            ][:, right_parents]
            is_match = is_candidate & (distances + margins <= max_distance)
            is_candidate &= ~is_match
            rows, cols = np.nonzero(
                is_candidate
                & (left.size[left_nodes, None] == 1)
                & (right.size[right_nodes] == 1)
            )
            left_vectors = left.vectors[left.start[left_nodes[rows]]]
            right_vectors = right.vectors[right.start[right_nodes[cols]]]
            is_match[rows, cols], is_candidate[rows, cols] = (
                _exact_cosines(left_vectors, right_vectors) >= threshold,
                False,
            )
            if is_match.any():
                rows, cols = np.nonzero(is_match)
                yield left_nodes[rows], right_nodes[cols]
            if is_candidate.any():
                rows = is_candidate.any(axis=1)
                cols = is_candidate.any(axis=0)
                stack.append(
                    (
                        _batch_children(left, left_nodes[rows]),
                        _batch_children(right, right_nodes[cols]),
                        is_candidate[rows][:, cols],
                    )
                )
