"""A spatial partitioner, fitted on a sample, that balances candidates across partitions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabulearn.operators.neighbours.kdtree import (
    Splits,
    deduplicate_points,
    build_balanced_splits,
)
from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)

TIE_BREAK_EPSILON = 1e-9
NODES_SCHEMA = "node bigint, axis bigint, cut double"


@dataclass(frozen=True)
class CellMap:
    splits: Splits

    @classmethod
    def fit(
        cls, sample: np.ndarray, target_partitions: int, min_points: int
    ) -> "CellMap":
        """Fit at least ``target_partitions``, provided each gets ``min_points`` distinct points."""
        unique_points, _ = deduplicate_points(sample)
        max_partitions = max(1, unique_points.shape[1] // min_points)
        depth = min(
            (target_partitions - 1).bit_length(), max_partitions.bit_length() - 1
        )
        return cls(build_balanced_splits(_perturb_points(unique_points), depth)[0])

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "CellMap":
        nodes = nodes.sort_by("node")
        levels = [
            slice(2**n - 1, 2 ** (n + 1) - 1) for n in range(len(nodes).bit_length())
        ]
        axes = nodes["axis"].to_numpy()
        thresholds = nodes["cut"].to_numpy()
        return cls(
            Splits(
                [axes[level] for level in levels],
                [thresholds[level] for level in levels],
            )
        )

    def nodes(self) -> pa.Table:
        """Serialise to one row per split, so that multiple maps can be stored in one table."""
        axes = np.concatenate([np.zeros(0, np.int64), *self.splits.axes])
        thresholds = np.concatenate([np.zeros(0), *self.splits.cuts])
        return pa.table({"node": np.arange(len(axes)), "axis": axes, "cut": thresholds})

    def __len__(self) -> int:
        return 1 << len(self.splits.axes)

    def locate(self, points: np.ndarray) -> np.ndarray:
        return self.splits.locate(_perturb_points(points)).astype(np.int32)


def _perturb_points(points: np.ndarray) -> np.ndarray:
    """Add a tiny weighted sum of all coordinates to each one to break ties on the split axis."""
    weights = TIE_BREAK_EPSILON * np.exp(np.linspace(0, 1, len(points)))
    return points + (weights[:, None] * points).sum(axis=0)
