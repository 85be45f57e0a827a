"""K-means on sparse vectors whose dimension may grow with the data, such as word counts.

Spark ML's k-means is a poor fit for these. Its centres must fit on one machine, and it initializes
them from single rows, which for text often yields a single-document cluster or fails to converge in
20 iterations. Here the initial centres are fitted on a small sample, so a few full passes suffice.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulearn.functions.draws import random_fraction
from tabulearn.operators.sparse_batch import (
    COST,
    TAIL_COLUMN,
    SIZE,
    SparseBatch,
    merge_partial_sums,
    compute_partial_sums,
)
from tabulearn.runtime import materialize, persist_as_parquet

MAX_BROADCAST_WEIGHTS = 2**22
# A fit has converged once an iteration reduces the cost by no more than this fraction.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class InitSampleLimits:
    """Limits on the sample used to fit the initial centres on the driver.

    The sample has about ``per_cluster`` distinct vectors per cluster. If that would exceed
    ``max_entries`` entries, it is reduced, but not below ``min_per_cluster``. The best of
    ``restarts`` fits is used.
    """

    per_cluster: int = 500
    min_per_cluster: int = 20
    max_entries: int = 2_000_000
    restarts: int = 8


class Clustering(NamedTuple):
    """K-means result. ``members`` is the input with the vector replaced by ``cluster``. ``centres``
    has one row per feature index ``idx`` in use, with one value per cluster in ``weights``.
    """

    members: DataFrame
    centres: DataFrame


class _Centres(NamedTuple):
    """In-memory centres. ``weights`` has shape ``(k, len(positions))``."""

    positions: np.ndarray
    weights: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        offsets = np.arange(len(self.positions) + 1) * len(self.weights)
        weight_lists = pa.ListArray.from_arrays(offsets, self.weights.T.ravel())
        return spark.createDataFrame(
            pa.table({"idx": self.positions, "weights": weight_lists})
        )


class _Iteration(NamedTuple):
    """Cluster sizes, cost and lazily built clustering for one set of centres."""

    sizes: list[int]
    cost: float
    clustering: Callable[[], Clustering]


def cluster(
    vectors: DataFrame,
    key: str,
    size: int,
    k: int,
    seed: int,
    max_iterations: int,
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
    starting_sample: InitSampleLimits = InitSampleLimits(),
) -> Clustering:
    """Cluster rows of (key, indices, vals) using all ``size`` dimensions.

    Small centres are broadcast to the tasks. Larger ones stay in a DataFrame, whose low indices are
    broadcast and the rest joined. This is fastest when the low indices are the most frequent, as
    in a frequency-ordered vocabulary. ``max_iterations`` applies to each fit on the sample and to
    the iterations over the full table. The centre of an empty cluster is reinitialized to the
    vector furthest from its assigned centre.
    """
    vectors = materialize(vectors)
    sample = _sample_distinct_vectors(vectors, k, seed, starting_sample)
    if not sample.count:
        return _assign_by_broadcast(vectors, np.zeros((k, 0)))
    initial_centres = _initialize_centres(
        sample, k, seed, starting_sample.restarts, max(max_iterations, 1)
    )
    if size * k <= max_broadcast_weights:
        iterations = _iterate_by_broadcast(vectors, size, initial_centres)
    else:
        iterations = _iterate_by_join(
            vectors, key, initial_centres, head_size=max_broadcast_weights // k
        )

    last = next(iterations)
    for current in islice(iterations, max_iterations):
        if current.sizes.count(0) > last.sizes.count(0):
            continue
        improvement = last.cost - current.cost
        last = current
        if all(current.sizes) and improvement <= TOLERANCE * abs(current.cost):
            break
    return last.clustering()


def assign(
    vectors: DataFrame,
    key: str,
    size: int,
    centres: DataFrame,
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
) -> DataFrame:
    """Replace each vector with its nearest ``cluster``.

    ``centres`` has the schema of ``Clustering.centres``. If it is empty, ``cluster`` is null.
    """
    first_row = centres.first()
    if first_row is None:
        return vectors.drop("indices", "vals").withColumn(
            "cluster", F.lit(None).cast("int")
        )
    k = len(first_row.weights)
    if size * k <= max_broadcast_weights:
        return _assign_by_broadcast(
            vectors, _collect_dense_centres(centres, k, size)
        ).members
    return _assign_clusters(
        *_prepare_tail_join(materialize(vectors), key, k, max_broadcast_weights // k)(
            centres
        )
    )


def _sample_distinct_vectors(
    vectors: DataFrame, k: int, seed: int, limits: InitSampleLimits
) -> SparseBatch:
    """Sample vectors by content hash, so duplicates appear in the sample at most once."""
    hashed_df = vectors.select(
        "indices", "vals", F.xxhash64("indices", "vals").alias("content")
    )
    distinct_count, entry_count = hashed_df.agg(
        F.approx_count_distinct("content"), F.sum(F.size("vals"))
    ).first()
    distinct_count = distinct_count or 1
    entry_count = entry_count or 1
    fraction = min(
        limits.per_cluster * k / distinct_count, limits.max_entries / entry_count
    )
    fraction = max(fraction, limits.min_per_cluster * k / distinct_count)
    sample_df = hashed_df.filter(
        random_fraction("content", seed, "start") < fraction
    ).distinct()
    return SparseBatch.of(sample_df.toArrow().sort_by("content"))


def _initialize_centres(
    sample: SparseBatch, k: int, seed: int, restarts: int, max_iterations: int
) -> _Centres:
    """Fit the sample from several random cluster assignments and return the lowest-cost centres."""
    positions, column_indices = np.unique(sample.positions, return_inverse=True)
    sample, k = replace(sample, positions=column_indices), min(k, sample.count)
    rng = np.random.default_rng(seed)

    def fit(assignments: np.ndarray) -> tuple[float, np.ndarray]:
        for _ in range(max_iterations):
            weights = np.zeros((k, len(positions)))
            previous_assignments = assignments
            sample.add_to(weights, assignments)
            weights /= np.bincount(assignments, minlength=k).clip(min=1)[:, None]
            assignments, distances = sample.nearest(weights)
            empty_clusters = np.setdiff1d(np.arange(k), assignments)
            assignments[np.argsort(-distances)[: len(empty_clusters)]] = empty_clusters
            if (assignments == previous_assignments).all():
                break
        return distances.sum(), weights

    fits = [fit(rng.permutation(sample.count) % k) for _ in range(restarts)]
    return _Centres(
        positions, min(fits, key=lambda cost_and_weights: cost_and_weights[0])[1]
    )


def _iterate_by_broadcast(
    vectors: DataFrame, size: int, initial_centres: _Centres
) -> Iterator[_Iteration]:
    centres = np.zeros((len(initial_centres.weights), size))
    centres[:, initial_centres.positions] = initial_centres.weights
    while True:
        totals = _collect_dense_centres(
            _sum_by_cluster(vectors, centres), len(centres), size - SIZE
        )
        sums = totals[:, :size]
        sizes = totals[:, SIZE].astype(int)
        cost = totals[:, COST].sum()
        yield _Iteration(
            sizes.tolist(), cost, partial(_assign_by_broadcast, vectors, centres)
        )
        if not sizes.all():
            furthest = _find_furthest_vector(vectors, centres)
            sums[sizes.argmin(), furthest.indices] = furthest.vals
        centres = sums / sizes.clip(min=1)[:, None]


def _find_furthest_vector(vectors: DataFrame, centres: np.ndarray) -> Row:
    def add_distances(batches):
        for batch in batches:
            _, distances = SparseBatch.of(batch).nearest(centres)
            yield batch.append_column("distance", pa.array(distances))

    features_df = _select_vector_columns(vectors)
    distances_df = features_df.mapInArrow(
        add_distances, StructType([*features_df.schema]).add("distance", "double")
    )
    return distances_df.orderBy(F.desc("distance"), "indices", "vals").first()


def _select_vector_columns(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        [name for name in ("indices", "vals", TAIL_COLUMN) if name in vectors.columns]
    )


def _sum_by_cluster(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Aggregate each cluster's vector sum, size and cost, using the schema of the centres table.

    Only partial sums are shuffled, as packed arrays.
    """
    k = len(centres)

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield merge_partial_sums(key[0].as_py(), batches, k)

    partial_sums_df = _select_vector_columns(vectors).mapInArrow(
        lambda batches: compute_partial_sums(batches, centres),
        "first bigint, slots binary, totals binary",
    )
    return partial_sums_df.groupBy("first").applyInArrow(
        merge_group, "idx int, weights array<double>"
    )


def _collect_dense_centres(centres: DataFrame, k: int, size: int) -> np.ndarray:
    """Collect centres with at most ``size`` indices into a dense array with one row per cluster."""
    table = centres.toArrow()
    dense = np.zeros((k, size))
    weights = table["weights"].combine_chunks().flatten().to_numpy()
    dense[:, table["idx"].to_numpy()] = weights.reshape(-1, k).T
    return dense


def _assign_clusters(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    vector_cols = _select_vector_columns(vectors).columns

    def assign_batches(batches):
        for batch in batches:
            assignments, _ = SparseBatch.of(batch).nearest(centres)
            passthrough = batch.drop_columns(vector_cols)
            yield passthrough.append_column(
                "cluster", pa.array(assignments, pa.int32())
            )

    return vectors.mapInArrow(
        assign_batches, vectors.drop(*vector_cols).schema.add("cluster", "integer")
    )


def _assign_by_broadcast(vectors: DataFrame, centres: np.ndarray) -> Clustering:
    fitted_centres = _Centres(np.arange(centres.shape[1], dtype=np.int32), centres)
    return Clustering(
        _assign_clusters(vectors, centres), fitted_centres.table(vectors.sparkSession)
    )


def _iterate_by_join(
    vectors: DataFrame, key: str, initial_centres: _Centres, head_size: int
) -> Iterator[_Iteration]:
    """Yield k-means iterations, collecting only the first ``head_size`` indices of the centres."""
    k, centres = len(initial_centres.weights), initial_centres.table(
        vectors.sparkSession
    )
    join_tail = _prepare_tail_join(vectors, key, k, head_size)

    def build_clustering(
        joined_df: DataFrame, head_centres: np.ndarray, centres: DataFrame
    ) -> Clustering:
        return Clustering(_assign_clusters(joined_df, head_centres), centres)

    while True:
        joined_df, head_centres = join_tail(centres)
        totals_df = persist_as_parquet(
            _sum_by_cluster(joined_df, head_centres), "cluster-sums"
        )
        cluster_stats = dict(totals_df.filter(F.col("idx") < 0).collect())
        sizes, cost = list(map(int, cluster_stats[SIZE])), sum(
            cluster_stats.get(COST, [])
        )
        yield _Iteration(
            sizes, cost, partial(build_clustering, joined_df, head_centres, centres)
        )
        sums, weights = totals_df.filter(F.col("idx") >= 0), [
            F.col("weights")[i] for i in range(k)
        ]
        if not all(sizes):
            furthest = _find_furthest_vector(joined_df, head_centres)
            new_weights = np.outer(np.arange(k) == sizes.index(0), furthest.vals)
            new_centre_df = _Centres(
                np.array(furthest.indices, np.int32), new_weights
            ).table(sums.sparkSession)
            sums = sums.unionByName(new_centre_df).groupBy("idx")
            sums = sums.agg(F.array(*map(F.sum, weights)).alias("weights"))
        means = [
            weight / max(size, 1) for weight, size in zip(weights, sizes, strict=True)
        ]
        centres = sums.withColumn("weights", F.array(*means))


def _prepare_tail_join(
    vectors: DataFrame, key: str, k: int, head_size: int
) -> Callable[[DataFrame], tuple[DataFrame, np.ndarray]]:
    """Build a function that joins centres to only the tail entries (``idx >= head_size``).

    The function returns the vectors with their squared tail distances in ``TAIL_COLUMN``, and the
    head of the centres as a dense array.
    """
    has_tail = (F.array_max("indices") >= head_size).eqNullSafe(True)
    is_tail = F.col("idx") >= head_size
    with_tail_df = materialize(vectors.filter(has_tail))
    pairs = F.inline(F.arrays_zip("indices", "vals")).alias("idx", "val")
    tail_entries_df = materialize(with_tail_df.select(key, pairs).filter(is_tail))
    value = F.col("val")
    weights = [F.zeroifnull(F.col("weights")[i]) for i in range(k)]

    def join_tail(centres: DataFrame) -> tuple[DataFrame, np.ndarray]:
        tail_centres_df = centres.filter(is_tail)
        squared_norms = tail_centres_df.agg(
            *[F.zeroifnull(F.sum(weight * weight)) for weight in weights]
        ).first()
        distances = [
            squared_norm + F.sum(value * (value - 2 * weight))
            for squared_norm, weight in zip(squared_norms, weights, strict=True)
        ]
        tail_distances = tail_entries_df.join(
            tail_centres_df.hint("merge"), "idx", "left"
        ).groupBy(key)
        tail_distances = tail_distances.agg(F.array(*distances).alias(TAIL_COLUMN))
        head_only_df = vectors.filter(~has_tail).withColumn(
            TAIL_COLUMN, F.lit(list(squared_norms))
        )
        joined_df = head_only_df.unionByName(with_tail_df.join(tail_distances, key))
        return joined_df, _collect_dense_centres(centres.filter(~is_tail), k, head_size)

    return join_tail
