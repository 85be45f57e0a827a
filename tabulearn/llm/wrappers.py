"""Wrapper induction: infer the template tree of a site's pages by simple tree matching.

Each page is aligned with the wrapper top-down, preserving sibling order and maximising the number
of matched nodes. Unmatched nodes become new, optional slots. Each slot tracks the frequencies of
its texts, which are used to distinguish template from content.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from math import isqrt

import numpy as np

from tabulearn.llm.dom import Node

# Larger DP tables are not stored in full. Their rows are recomputed, with the same result.
_TABLE_CELLS = 1 << 20


class Slot:
    """A wrapper node, with counts of the page texts aligned to it."""

    __slots__ = ("children", "names", "shape", "tag", "texts")

    def __init__(self, node: Node):
        self.tag = node.tag
        self.names = node.names
        self.shape = node.shape
        self.children = [Slot(child) for child in node.children]
        self.texts = Counter() if node.text else None

    def leaves(self) -> list["Slot"]:
        if self.texts is not None:
            return [self]
        return [leaf for child in self.children for leaf in child.leaves()]


def induce_wrapper(pages: list[Node], count_mask: list[bool]) -> Slot:
    """Build the wrapper and set each leaf's ``slot``, counting texts where the mask is true."""
    wrapper, score_cache = None, {}
    for page, count_texts in zip(pages, count_mask, strict=True):
        assign_shape_hashes(page)
        wrapper = wrapper or Slot(page)
        _merge_into_slot(wrapper, page, count_texts, score_cache)
    return wrapper


def assign_shape_hashes(node: Node) -> None:
    """Set each subtree's ``shape`` to a structural hash that ignores text."""
    for child in node.children:
        assign_shape_hashes(child)
    node.shape = _hash_shape(node)


def tree_match_score(left: Slot | Node, right: Node, score_cache: dict) -> int:
    """Score the best matching: 1 per pair of equal tags, or 2 if the names are also equal.

    Elements with disjoint, non-empty names never match, so a host's layouts are not merged.
    """
    if left.tag != right.tag or (
        left.names and right.names and left.names.isdisjoint(right.names)
    ):
        return 0
    cache_key = left.shape, right.shape
    if cache_key not in score_cache:
        pairs = _align_siblings(left.children, right.children, score_cache)
        children_score = sum(
            tree_match_score(a, b, score_cache) for a, b in pairs if a and b
        )
        score_cache[cache_key] = 1 + (left.names == right.names) + children_score
    return score_cache[cache_key]


def _hash_shape(node: Slot | Node) -> int:
    return hash((node.tag, node.names, *[child.shape for child in node.children]))


def _merge_into_slot(
    slot: Slot, node: Node, count_texts: bool, score_cache: dict
) -> None:
    if node.text:
        node.slot = slot
        slot.texts[node.text] += count_texts
    elif slot.shape == node.shape:
        for child_slot, child in zip(slot.children, node.children, strict=True):
            _merge_into_slot(child_slot, child, count_texts, score_cache)
    else:
        merged = []
        for child_slot, child in _align_siblings(
            slot.children, node.children, score_cache
        ):
            merged.append(child_slot or Slot(child))
            if child:
                _merge_into_slot(merged[-1], child, count_texts, score_cache)
        slot.children = merged
        slot.shape = _hash_shape(slot)


def _align_siblings(left: list, right: list, score_cache: dict) -> list[tuple]:
    """Align two sibling lists into pairs, in order. An unmatched node is paired with None."""
    n_common = _common_prefix_length(left, right)
    pairs = list(islice(zip(left, right), n_common))
    left, right = left[n_common:], right[n_common:]
    n_common = _common_prefix_length(left[::-1], right[::-1])
    left_end = len(left) - n_common
    right_end = len(right) - n_common
    pairs += _find_best_matching(left[:left_end], right[:right_end], score_cache)
    return pairs + list(zip(left[left_end:], right[right_end:], strict=True))


def _common_prefix_length(left: list, right: list) -> int:
    """Count the leading siblings with equal shapes, which are already optimal matches."""
    for index, (left_node, right_node) in enumerate(zip(left, right)):
        if left_node.shape != right_node.shape:
            return index
    return min(len(left), len(right))


def _find_best_matching(left: list, right: list, score_cache: dict) -> list[tuple]:
    """Find the best sibling matching by dynamic programming. Ties go to the earliest matching."""
    if not left or not right:
        return [(node, None) for node in left] + [(None, node) for node in right]
    block_size = max(isqrt(len(left)), _TABLE_CELLS // len(right))
    left_by_shape, right_by_shape = (
        {node.shape: node for node in nodes} for nodes in (left, right)
    )

    # Siblings with the same shape score identically, so score each pair of shapes only once.
    @lru_cache(block_size)
    def get_scores(shape: int) -> np.ndarray:
        scores = {
            key: tree_match_score(left_by_shape[shape], node, score_cache)
            for key, node in right_by_shape.items()
        }
        return np.array([scores[node.shape] for node in right])

    pairs, column = [], 0
    for left_node, (row, next_row) in zip(
        left, _iter_dp_rows(left, get_scores, block_size), strict=True
    ):
        scores, matched_node = get_scores(left_node.shape), None
        while matched_node is None and column < len(right):
            if scores[column] and row[column] == next_row[column + 1] + scores[column]:
                matched_node = right[column]
            elif row[column] == next_row[column]:
                break
            else:
                pairs.append((None, right[column]))
            column += 1
        pairs.append((left_node, matched_node))
    return pairs + [(None, node) for node in right[column:]]


def _iter_dp_rows(left: list, get_scores: Callable, block_size: int) -> Iterator[tuple]:
    """Yield two DP rows per left node: the best suffix scores with and without that node."""

    def compute_block(last_row: np.ndarray, start: int) -> list[np.ndarray]:
        rows = [last_row]
        for node in reversed(left[start : start + block_size]):
            row = rows[-1].copy()
            np.maximum(row[:-1], row[1:] + get_scores(node.shape), out=row[:-1])
            rows.append(np.maximum.accumulate(row[::-1])[::-1])
        return rows[::-1]

    block_starts = range(0, len(left), block_size)
    checkpoints = [np.zeros(len(get_scores(left[-1].shape)) + 1, np.int64)]
    for start in reversed(block_starts[1:]):
        checkpoints.append(compute_block(checkpoints[-1], start)[0])
    for start in block_starts:
        rows = compute_block(checkpoints.pop(), start)
        yield from zip(rows, rows[1:])
