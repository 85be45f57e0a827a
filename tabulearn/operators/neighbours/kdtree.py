"""A balanced k-d tree backed by NumPy arrays, with vectorised batch queries.

Points are passed as an array of shape (axes, rows). The children of node i are 2i and 2i + 1 on the
next level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_LEAF_POINTS = 16
# A query's initial distance bound comes from the leaves under its ancestor this many levels up.
HOME_BLOCK_LEVELS = 2
# Approximate number of points sampled to choose a node's split axis.
AXIS_SAMPLE = 64
# Approximate number of (query, node) pairs processed per batch.
PAIRS_PER_STEP = 16_384


class Splits(NamedTuple):
    """Split axes and thresholds per tree level. Points at or above a threshold go right."""

    axes: list[np.ndarray]
    cuts: list[np.ndarray]

    def locate(self, points: np.ndarray) -> np.ndarray:
        point_idx = np.arange(points.shape[1])
        nodes = np.zeros_like(point_idx)
        for axes, thresholds in zip(self.axes, self.cuts, strict=True):
            nodes = 2 * nodes + (points[axes[nodes], point_idx] >= thresholds[nodes])
        return nodes


class Matches(NamedTuple):
    """(query, candidate) index pairs with squared distances, nearest first within each query."""

    queries: np.ndarray
    candidates: np.ndarray
    squared_distances: np.ndarray

    @classmethod
    def joined(cls, batches: list["Matches"]) -> "Matches":
        return cls(*map(np.concatenate, zip(*batches, strict=True)))


NO_MATCHES = Matches(np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def build_balanced_splits(points: np.ndarray, depth: int) -> tuple[Splits, np.ndarray]:
    """Build ``depth`` levels of median splits, each along the node's widest axis.

    Also returns the row indices in each leaf. Leaves are padded to equal length with out-of-range
    indices, starting at the row count.
    """
    num_points = points.shape[1]
    num_leaves = 1 << depth
    point_idx = np.arange(-(-num_points // num_leaves) * num_leaves)
    padded = points.take(point_idx, axis=1, mode="wrap")
    splits = Splits([], [])
    for level in range(depth):
        point_idx = point_idx.reshape(1 << level, -1)
        mid = point_idx.shape[1] // 2
        sample_idx = point_idx[:, :: max(1, point_idx.shape[1] // AXIS_SAMPLE)]
        axes = np.ptp(padded.take(sample_idx, axis=1), axis=2).argmax(axis=0)
        order = np.argpartition(padded[axes[:, None], point_idx], mid, axis=1)
        point_idx = np.take_along_axis(point_idx, order, axis=1)
        splits.axes.append(axes)
        splits.cuts.append(padded[axes, point_idx[:, mid]])
    return splits, point_idx.reshape(num_leaves, -1)


def find_leaves_within_radius(
    lower: np.ndarray, upper: np.ndarray, points: np.ndarray, sq_radius: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (point, leaf) pairs whose squared distance is at most the point's ``sq_radius``.

    ``lower`` and ``upper`` are the corners of each leaf's bounding box; NaN marks a leaf to skip.
    Point indices are yielded in ascending order, with all pairs for a point in the same batch.
    """
    lower, upper, points = map(np.ascontiguousarray, (lower, upper, points))
    level_bounds = [(lower, upper)]
    while lower.shape[1] > 1:
        lower = np.fmin(lower[:, ::2], lower[:, 1::2])
        upper = np.fmax(upper[:, ::2], upper[:, 1::2])
        level_bounds.append((lower, upper))

    all_point_idx = np.arange(points.shape[1])
    stack = [(len(level_bounds) - 1, all_point_idx, np.zeros_like(all_point_idx))]
    while stack:
        height, point_idx, nodes = stack.pop()
        mid = (
            np.searchsorted(point_idx, point_idx[len(point_idx) // 2])
            if len(point_idx) > PAIRS_PER_STEP
            else 0
        )
        if mid:
            stack.append((height, point_idx[mid:], nodes[mid:]))
            stack.append((height, point_idx[:mid], nodes[:mid]))
            continue
        coords = points.take(point_idx, axis=1)
        lower, upper = (corners.take(nodes, axis=1) for corners in level_bounds[height])
        within_radius = (
            _squared_distances(coords.clip(lower, upper), coords)
            <= sq_radius[point_idx]
        )
        point_idx, nodes = point_idx[within_radius], nodes[within_radius]
        if height:
            stack.append(
                (height - 1, point_idx.repeat(2), (2 * nodes[:, None] + [0, 1]).ravel())
            )
        else:
            yield point_idx, nodes


def nearest(
    candidates: np.ndarray,
    queries: np.ndarray,
    k: int,
    sq_radius: np.ndarray | float = np.inf,
) -> Matches:
    """Find each query's k nearest candidates within squared distance ``sq_radius``.

    Ties are broken by lowest candidate index. Duplicate queries are searched only once.
    """
    if not candidates.size or not queries.size:
        return NO_MATCHES
    queries_with_radius = np.vstack(
        [queries, np.broadcast_to(sq_radius, queries.shape[1])]
    )
    unique_queries, inverse_idx = deduplicate_points(queries_with_radius)
    matches = _search_tree(candidates, unique_queries[:-1], k, unique_queries[-1])

    # Expand the matches for the deduplicated queries back to the original queries.
    offsets = np.searchsorted(matches.queries, np.arange(unique_queries.shape[1] + 1))
    match_counts = np.diff(offsets)[inverse_idx]
    query_idx = np.repeat(np.arange(len(inverse_idx)), match_counts)
    match_idx = (
        np.arange(len(query_idx))
        + (offsets[inverse_idx + 1] - np.cumsum(match_counts))[query_idx]
    )
    return Matches(
        query_idx, matches.candidates[match_idx], matches.squared_distances[match_idx]
    )


def deduplicate_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique points and the inverse indices that reconstruct the input."""
    order = np.lexsort(points)
    sorted_points = points.take(order, axis=1)
    is_first_occurrence = np.ones(len(order), bool)
    is_first_occurrence[1:] = (sorted_points[:, 1:] != sorted_points[:, :-1]).any(
        axis=0
    )
    inverse_idx = np.empty_like(order)
    inverse_idx[order] = np.cumsum(is_first_occurrence) - 1
    return sorted_points.compress(is_first_occurrence, axis=1), inverse_idx


def _search_tree(
    candidates: np.ndarray, queries: np.ndarray, k: int, sq_radius: np.ndarray
) -> Matches:
    """Build and search a k-d tree. Nearby leaves give an upper bound on each query's k-th neighbour
    distance, and leaves whose bounding box lies beyond that bound are pruned."""
    num_candidates = candidates.shape[1]
    depth = max(0, (num_candidates // max(MIN_LEAF_POINTS, k)).bit_length() - 1)
    splits, leaf_point_idx = build_balanced_splits(candidates, depth)
    leaf_points = np.where(
        leaf_point_idx < num_candidates,
        candidates.take(leaf_point_idx, axis=1, mode="wrap"),
        np.nan,
    )

    merged_levels = min(depth, HOME_BLOCK_LEVELS)
    blocks = leaf_points.reshape(
        len(leaf_points), len(leaf_point_idx) >> merged_levels, -1
    )
    block_idx = splits.locate(queries) >> merged_levels
    sq_radius = np.fmin(sq_radius, _kth_distances(blocks, block_idx, queries, k))

    batches = []
    lower = np.fmin.reduce(leaf_points, axis=2)
    upper = np.fmax.reduce(leaf_points, axis=2)
    for query_idx, leaf_idx in find_leaves_within_radius(
        lower, upper, queries, sq_radius
    ):
        sq_dists = _distances_in_blocks(leaf_points, leaf_idx, queries, query_idx)
        pair_idx, offsets = np.nonzero(sq_dists <= sq_radius[query_idx, None])
        query_idx = query_idx[pair_idx]
        candidate_idx = leaf_point_idx[leaf_idx[pair_idx], offsets]
        sq_dists = sq_dists[pair_idx, offsets]
        order = np.lexsort((candidate_idx, sq_dists, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        batches.append(Matches(query_idx[top_k], candidate_idx[top_k], sq_dists[top_k]))
    return Matches.joined(batches)


def _kth_distances(
    blocks: np.ndarray, block_idx: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return the k-th smallest squared distance in each query's block, or NaN if under k points."""
    distances = np.full(len(block_idx), np.nan)
    if blocks.shape[2] >= k:
        num_batches = 1 + (len(block_idx) << HOME_BLOCK_LEVELS) // PAIRS_PER_STEP
        for query_idx in np.array_split(np.arange(len(block_idx)), num_batches):
            sq_dists = _distances_in_blocks(
                blocks, block_idx[query_idx], queries, query_idx
            )
            distances[query_idx] = np.partition(sq_dists, k - 1, axis=1)[:, k - 1]
    return distances


def _distances_in_blocks(
    blocks: np.ndarray,
    block_idx: np.ndarray,
    queries: np.ndarray,
    query_idx: np.ndarray,
) -> np.ndarray:
    """For each (block, query) pair, compute squared distances to every point in the block."""
    return _squared_distances(
        blocks.take(block_idx, axis=1), queries.take(query_idx[:, None], axis=1)
    )


def _squared_distances(scratch: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute squared distances in place, overwriting ``scratch``. Axes are summed in a fixed order
    so that rounding never makes a bounding box appear further away than a point inside it.
    """
    with np.errstate(over="ignore"):
        scratch -= points
        scratch *= scratch
        total = scratch[0]
        for sq_diffs in scratch[1:]:
            total += sq_diffs
    return total
