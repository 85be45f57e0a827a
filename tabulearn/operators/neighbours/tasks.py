"""Per-task neighbour search and query routing on Arrow tables with one column per axis.

The ``reach`` column holds a query's search radius: an upper bound on the squared distance to its
k nearest candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabulearn.operators.neighbours.kdtree import (
    NO_MATCHES,
    Matches,
    find_leaves_within_radius,
    nearest,
)
from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)


def columns_to_points(columns: list[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.stack([column.to_numpy() for column in columns])


def group_into_lists(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values, already sorted by row index, into one list for each of ``num_rows`` rows."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


@dataclass(frozen=True)
class Points:
    """Coordinates of shape (axes, rows), and each row's fold or shard."""

    coordinates: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, axes: list[str]) -> "Points":
        return cls(
            columns_to_points(table.select(axes).columns), table["group"].to_numpy()
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "Points":
        return Points(self.coordinates[:, rows], self.groups[rows])


@dataclass(frozen=True)
class Search:
    """A k-nearest-neighbour search in the query's own ``group`` or, if ``across``, in all others.

    A query that already has k neighbours is routed only to cells within ``radius_share`` times its
    squared search radius. The search is exact when ``radius_share`` is 1.
    """

    axes: list[str]
    k: int
    across: bool
    radius_share: float = 1.0

    def run(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Add ``neighbours`` to the queries and tighten their search radius (``reach``)."""
        candidates = candidates.sort_by("id")
        radius = queries["reach"].to_numpy()
        matches = self.match(
            Points.of(queries, self.axes), Points.of(candidates, self.axes), radius
        )
        ids, labels = (
            candidates[name].take(matches.candidates).combine_chunks()
            for name in ("id", "label")
        )
        neighbours = pa.StructArray.from_arrays(
            [matches.squared_distances, ids, labels],
            ["squared_distance", "id", "label"],
        )
        return _with_search_radius(queries, self.narrow(radius, matches)).append_column(
            "neighbours",
            group_into_lists(matches.queries, neighbours, queries.num_rows),
        )

    def match(self, queries: Points, candidates: Points, radius: np.ndarray) -> Matches:
        """Find the nearest eligible candidates for each group of queries."""
        group_matches = [NO_MATCHES]
        for group in np.unique(queries.groups):
            query_rows = np.flatnonzero(queries.groups == group)
            eligible = np.flatnonzero((candidates.groups == group) != self.across)
            rows, neighbours, squared_distances = nearest(
                candidates[eligible].coordinates,
                queries[query_rows].coordinates,
                self.k,
                radius[query_rows],
            )
            group_matches.append(
                Matches(query_rows[rows], eligible[neighbours], squared_distances)
            )
        matches = Matches.joined(group_matches)
        order = np.argsort(matches.queries, kind="stable")
        return Matches(*(column[order] for column in matches))

    def narrow(self, radius: np.ndarray, matches: Matches) -> np.ndarray:
        """Return each query's k-th squared distance, or ``radius`` if it has fewer matches."""
        ranks = np.arange(len(matches.queries)) - np.searchsorted(
            matches.queries, matches.queries
        )
        is_kth = ranks == self.k - 1
        new_radius = radius.copy()
        new_radius[matches.queries[is_kth]] = matches.squared_distances[is_kth]
        return new_radius


@dataclass(frozen=True)
class Boxes:
    """The bounding box and group range of the candidates in each spatial partition."""

    lower: np.ndarray
    upper: np.ndarray
    least_group: np.ndarray
    greatest_group: np.ndarray

    @classmethod
    def of(
        cls, stats: pa.Table, id_col: str, num_partitions: int, axes: list[str]
    ) -> "Boxes":
        def to_dense_array(name: str, default: float) -> np.ndarray:
            values = np.full(num_partitions, default)
            values[stats[id_col].to_numpy()] = stats[name].fill_null(default).to_numpy()
            return values

        return cls(
            np.stack([to_dense_array(f"least_{axis}", np.nan) for axis in axes]),
            np.stack([to_dense_array(f"greatest_{axis}", np.nan) for axis in axes]),
            to_dense_array("least_group", 0),
            to_dense_array("greatest_group", 0),
        )

    def near(
        self, points: Points, radius: np.ndarray, across: bool
    ) -> tuple[np.ndarray, ...]:
        """Pair points with partitions within a squared radius that may hold eligible candidates."""
        pairs = [np.zeros((2, 0), int)]
        for group in np.unique(points.groups):
            if across:
                eligible = (self.least_group != group) | (self.greatest_group != group)
            else:
                eligible = (self.least_group <= group) & (group <= self.greatest_group)
            boxes = np.where(eligible, self.lower, np.nan), np.where(
                eligible, self.upper, np.nan
            )
            query_rows = np.flatnonzero(points.groups == group)
            for rows, partitions in find_leaves_within_radius(
                *boxes, points[query_rows].coordinates, radius[query_rows]
            ):
                pairs.append((query_rows[rows], partitions))
        rows, partitions = np.hstack(pairs)
        order = np.argsort(rows, kind="stable")
        return rows[order], partitions[order].astype(np.int32)


@dataclass(frozen=True)
class QueryRouter:
    """Routes queries to regions by bounding box. ``is_divided`` flags regions with several cells.

    ``landmarks`` is a sample of candidates from the whole table. It bounds the search radius of a
    query with fewer than k neighbours in its own cell, which would otherwise be sent to every cell.
    """

    search: Search
    regions: Boxes
    is_divided: np.ndarray
    landmarks: Points

    def run(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Search each query's own cell, then add its routing ``radius`` and target ``regions``."""
        results = self.search.run(queries, candidates)
        points = Points.of(results, self.search.axes)
        own_region = results["region"].to_numpy()
        radius = results["reach"].to_numpy().copy()

        unbounded = np.isinf(radius)
        landmark_matches = self.search.match(
            points[unbounded], self.landmarks, radius[unbounded]
        )
        radius[unbounded] = self.search.narrow(radius[unbounded], landmark_matches)
        routing_radius = np.where(unbounded, radius, radius * self.search.radius_share)

        rows, regions = self.regions.near(points, routing_radius, self.search.across)
        needs_search = (regions != own_region[rows]) | self.is_divided[regions]
        target_regions = group_into_lists(
            rows[needs_search], pa.array(regions[needs_search]), results.num_rows
        )
        routed = _with_search_radius(results, radius).append_column(
            "radius", pa.array(routing_radius)
        )
        return routed.append_column("regions", target_regions)


def _with_search_radius(queries: pa.Table, radius: np.ndarray) -> pa.Table:
    return queries.set_column(
        queries.column_names.index("reach"), "reach", pa.array(radius)
    )
