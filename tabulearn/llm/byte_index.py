"""Link near-duplicate 64-bit fingerprints using an inverted index on (position, byte) entries.

Fingerprints within Hamming distance d share at least 8 - d of their 8 (position, byte) entries.
Candidate pairs come from the posting lists of those entries, and the Hamming distance is computed
only for pairs with at least that many matching entries.

A single index over the whole corpus would have only 2,048 posting lists, so it is sharded by the
bytes at a few positions. Multiple shard layouts ensure that every pair with enough matching
entries shares at least one shard.

Near-duplicates of the same text produce long posting lists. A few pairs are enough to connect
them, after which the remaining pairs within that component are skipped.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.llm.components import UnionFind
from tabulearn.operators.joins import broadcast_if_small
from tabulearn.runtime import persist_as_parquet

POSITIONS = 8
SLICE_ROWS = 16_384
# Add a byte to the shard key when the average shard would exceed this fraction of a slice.
_MEAN_FILL = 1 / 16
# Number of postings a task buffers before indexing them together.
_WORKING_ROWS = 1 << 18
# Initial number of successors each posting is compared with, and its growth for unfinished lists.
_FIRST_REACH, _REACH_GROWTH = 32, 8
_LINK_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct, near-duplicate ``fingerprint`` values.

    The edges form the same connected components as all pairs within Hamming distance
    ``max_distance``, but each task emits at most one edge per fingerprint. To handle skew, shards
    larger than ``slice_rows`` are split into slices, and each pair of slices is searched as a
    separate tile. This spreads large near-duplicate clusters across tasks without changing the
    components.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"max_distance must be 0 to {POSITIONS - 1}, so that a byte is shared."
        )
    min_matches = POSITIONS - max_distance
    row_count = fingerprints.count()
    key_bytes = min(2, min_matches - 1)
    while (
        key_bytes < min_matches - 1
        and row_count > 256**key_bytes * slice_rows * _MEAN_FILL
    ):
        key_bytes += 1
    layouts = shard_layouts(min_matches, key_bytes)

    shard_keys = [
        F.struct(
            F.lit(layout_id).alias("layout"),
            F.col("fingerprint")
            .bitwiseAND(F.lit(_layout_mask(layout)).cast("long"))
            .alias("key"),
        )
        for layout_id, layout in enumerate(layouts)
    ]
    postings = fingerprints.select(F.inline(F.array(*shard_keys)), "fingerprint")
    skewed_shards = persist_as_parquet(
        postings.groupBy("layout", "key")
        .agg(F.ceil(F.count("*") / slice_rows).alias("slices"))
        .filter(F.col("slices") > 1),
        "crowded-shards",
    )
    num_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    # Hash collisions are harmless: tiles with the same id are searched together.
    tile_id = F.xxhash64(
        "layout", "key", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
    )

    def search_partition(batches):
        for tile_ids, layout_ids, values in _iter_complete_tiles(batches):
            index = PostingSearch(values, max_distance)
            index.search(tile_ids, layout_ids, layouts)
            yield pa.record_batch(list(index.links()), _LINK_SCHEMA)

    return (
        postings.join(broadcast_if_small(skewed_shards), ["layout", "key"], "left")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select(tile_id.alias("tile"), "layout", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_partition, "left bigint, right bigint")
    )


def shard_layouts(min_matches: int, key_bytes: int) -> list[tuple[int, ...]]:
    """Choose layouts of ``key_bytes`` positions by greedy set cover.

    Every set of ``min_matches`` positions contains at least one of the layouts.
    """
    uncovered = [
        set(matches) for matches in combinations(range(POSITIONS), min_matches)
    ]
    layouts = []
    while uncovered:
        layout = max(
            combinations(range(POSITIONS), key_bytes),
            key=lambda positions: sum(
                matches.issuperset(positions) for matches in uncovered
            ),
        )
        layouts.append(layout)
        uncovered = [matches for matches in uncovered if not matches.issuperset(layout)]
    return layouts


def _layout_mask(layout: tuple[int, ...]) -> int:
    mask_bytes = bytes(
        0xFF if position in layout else 0 for position in range(POSITIONS)
    )
    return int.from_bytes(mask_bytes, "little", signed=True)


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch a partition's sorted postings so that no tile is split across batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _WORKING_ROWS:
            last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    yield buffer


class PostingSearch:
    """Links similar fingerprints in a batch of tiles. ``tallied`` counts the pairs compared."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self._fingerprints, self._nodes = np.unique(fingerprints, return_inverse=True)
        self._forest = UnionFind(len(self._fingerprints))
        self._max_distance = max_distance
        self.tallied = 0

    def search(
        self,
        tile_ids: np.ndarray,
        layout_ids: np.ndarray,
        layouts: list[tuple[int, ...]],
    ) -> None:
        """Scan the posting lists and link matches, given each fingerprint's tile and layout id."""
        tile_indices = np.unique(tile_ids, return_inverse=True)[1]
        for position in range(POSITIONS):
            # Skip shard key positions, where a single posting list would pair the entire shard.
            rows = np.flatnonzero(
                np.array([position not in layout for layout in layouts])[layout_ids]
            )
            nodes = self._nodes[rows]
            window_size = _FIRST_REACH
            list_ids = tile_indices[rows] * 256 + (
                self._fingerprints[nodes] >> 8 * position & 0xFF
            )
            while len(nodes):
                is_unfinished = np.isin(
                    list_ids, self._walk(list_ids, nodes, window_size)
                )
                list_ids = list_ids[is_unfinished]
                nodes = nodes[is_unfinished]
                window_size *= _REACH_GROWTH

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each non-root fingerprint to the smallest one in its component."""
        roots = self._forest.roots()
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return self._fingerprints[non_roots], self._fingerprints[roots[non_roots]]

    def _walk(
        self, list_ids: np.ndarray, nodes: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Compare postings with up to ``window_size`` successors and link the matches.

        Return the ids of lists that may still have unchecked pairs. Each list is sorted with its
        largest component last. Postings in that component need no comparison with each other,
        and all other postings are compared with them while scanning forward.
        """
        roots = self._forest.roots()
        size_rank = np.argsort(np.argsort(np.bincount(roots), kind="stable"))[
            roots[nodes]
        ]
        order = np.argsort(list_ids * len(roots) + size_rank)
        list_ids, nodes = list_ids[order], nodes[order]
        last_indices = np.searchsorted(list_ids, list_ids, "right") - 1
        indices = np.flatnonzero(roots[nodes] != roots[nodes[last_indices]])
        fingerprints = self._fingerprints[nodes]
        for offset in range(1, window_size + 1):
            indices = indices[indices + offset <= last_indices[indices]]
            if not len(indices):
                break
            matches = indices[
                self._close(fingerprints[indices] ^ fingerprints[indices + offset])
            ]
            self._forest.link(nodes[matches], nodes[matches + offset])
        return list_ids[indices]

    def _close(self, xor_values: np.ndarray) -> np.ndarray:
        """Return indices of pairs within the Hamming threshold, prefiltering by shared bytes."""
        self.tallied += len(xor_values)
        shared_bytes = np.bitwise_count(
            (xor_values.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= POSITIONS - self._max_distance)
        distances = np.bitwise_count(xor_values[candidates].view(np.uint64))
        return candidates[distances <= self._max_distance]
