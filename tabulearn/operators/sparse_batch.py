"""The k-means assignment and update steps for one Arrow batch of sparse vectors.

Centres are an array of shape (clusters, dimensions). They may have fewer dimensions than the
vectors if ``TAIL_COLUMN`` holds each vector's squared distances over the remaining dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)

TAIL_COLUMN = "_rest"
# Sentinel indices for a cluster's size and cost, so one aggregation sums them with the vectors.
SIZE, COST = -2, -1
_POSITIONS_PER_RANGE = 2**14


@dataclass(frozen=True)
class SparseBatch:
    """``count`` vectors in COO format: ``owners`` are row indices, ``positions`` column indices."""

    count: int
    owners: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    rest: np.ndarray | None = None

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "SparseBatch":
        lengths = pc.list_value_length(batch["indices"]).to_numpy()
        indices, values = (
            pc.list_flatten(batch[name]).to_numpy() for name in ("indices", "vals")
        )
        tail_distances = (
            pc.list_flatten(batch[TAIL_COLUMN]).to_numpy()
            if TAIL_COLUMN in batch.column_names
            else None
        )
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        return cls(len(lengths), row_indices, indices, values, tail_distances)

    def only(self, mask: np.ndarray) -> "SparseBatch":
        """Return the same vectors with only the entries selected by ``mask``."""
        if mask.all():
            return self
        fields = ("owners", "positions", "values")
        return replace(self, **{name: getattr(self, name)[mask] for name in fields})

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centre and squared distance. Ties go to the lower index.

        The distance is the centre's squared norm plus a correction for each stored entry.
        """
        head = self.only(self.positions < centres.shape[1])
        distances = np.empty((len(centres), self.count))
        for cluster_id, centre in enumerate(centres):
            corrections = head.values * (head.values - 2 * centre[head.positions])
            distances[cluster_id] = np.square(centre).sum()
            distances[cluster_id] += np.bincount(head.owners, corrections, self.count)
        if self.rest is not None:
            distances += self.rest.reshape(-1, len(centres)).T
        return distances.argmin(axis=0), distances.min(axis=0)

    def add_to(self, sums: np.ndarray, clusters: np.ndarray) -> None:
        """Add each vector to the row of ``sums`` for its cluster."""
        flat_indices = clusters[self.owners] * sums.shape[1] + self.positions
        np.add.at(sums.reshape(-1), flat_indices, self.values)


def compute_partial_sums(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum a task's vectors by their nearest centre, packing the results by index range."""
    k, size = centres.shape
    totals = np.zeros((k, size - SIZE))
    for batch in map(SparseBatch.of, batches):
        head = batch.only(batch.positions < size)
        tail = batch.only(batch.positions >= size)
        clusters, distances = head.nearest(centres)
        head.add_to(totals, clusters)
        totals[:, SIZE] += np.bincount(clusters, minlength=k)
        totals[:, COST] += np.bincount(clusters, distances, k)
        order = np.argsort(tail.positions)
        yield from _pack_by_range(
            tail.positions[order], clusters[tail.owners[order]], tail.values[order]
        )
    for cluster_id, sums in enumerate(totals):
        indices = np.append([SIZE, COST], np.flatnonzero(sums[:size]))
        yield from _pack_by_range(indices, cluster_id, sums[indices])


def merge_partial_sums(
    range_start: int, batches: Iterator[pa.RecordBatch], k: int
) -> pa.RecordBatch:
    """Merge one index range's partial sums into ``k`` ``weights`` for each ``idx`` in use."""
    totals = np.zeros((k, _POSITIONS_PER_RANGE))
    for batch in batches:
        for packed_indices, packed_values in zip(
            batch["slots"], batch["totals"], strict=True
        ):
            flat_indices = np.frombuffer(packed_indices.as_py(), np.int64)
            np.add.at(
                totals.reshape(-1), flat_indices, np.frombuffer(packed_values.as_py())
            )
    nonzero = np.flatnonzero(totals.any(axis=0))
    weights = pa.ListArray.from_arrays(
        np.arange(len(nonzero) + 1) * k, totals.T[nonzero].ravel()
    )
    return pa.record_batch(
        {"idx": (range_start + nonzero).astype(np.int32), "weights": weights}
    )


def _pack_by_range(
    indices: np.ndarray, clusters: np.ndarray | int, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack entries sorted by index into one row per range, keyed by its start index ``first``."""
    if not len(indices):
        return
    offsets = indices.astype(np.int64) % _POSITIONS_PER_RANGE
    range_starts, split_points = np.unique(indices - offsets, return_index=True)
    packed_indices, packed_values = (
        [chunk.tobytes() for chunk in np.split(column, split_points[1:])]
        for column in (clusters * _POSITIONS_PER_RANGE + offsets, values.astype(float))
    )
    yield pa.record_batch(
        {"first": range_starts, "slots": packed_indices, "totals": packed_values}
    )
