"""Maximum inner product search (MIPS) using random rotation and binary quantization.

A vector's residual from the centroid is randomly rotated, and only its sign bits are stored,
packed into bytes. Three scalars turn those bits into an unbiased estimate of the inner product
with any query, and into an error bound. The original vector is used for reranking only when the
estimate plus that bound reaches the query's k-th best exact score. The estimator and bound are from
Gao and Long, "RaBitQ", SIGMOD 2024.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulearn.llm.batches import binary_array, get_binary_buffers
from tabulearn.runtime import repartition_by_group_index, persist_as_parquet

MIN_BITS = 256
# Error bound in standard deviations. A borderline neighbour is missed 0.6% of the time.
CONFIDENCE = 2.5
# Vector components per query or index block, e.g. 16,384 vectors of 64 dimensions.
BLOCK_VALUES = 1 << 20
_WORKING_VALUES = 1 << 21

_SCALAR_COLUMNS = ("centre_product", "stretch", "deviation")


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer defined by a centroid and a seeded rotation into ``bits`` dimensions."""

    centre: np.ndarray
    bits: int
    seed: int

    def rotation(self) -> np.ndarray:
        """Return the rows of a random orthogonal matrix needed to rotate a zero-padded vector."""
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.bits, len(self.centre))
        )
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T

    def directions(
        self, vectors: np.ndarray, rotation: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the normalized, rotated residuals from the centroid, and their original norms."""
        residuals = vectors - self.centre
        norms = np.hypot.reduce(residuals, axis=1, initial=0.0)
        return residuals / np.where(norms > 0, norms, 1.0)[:, None] @ rotation, norms

    def encode(self, vectors: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
        """Return the packed sign bits and three scalars for each vector.

        The scalars are the residual's dot product with the centroid, the factor that scales a
        signed sum of query components to an estimate, and the estimate's maximum standard deviation.
        """
        directions, norms = self.directions(vectors, rotation)
        # Cosine similarity between a direction and its sign vector; about 0.8.
        cosine = np.where(
            norms > 0, np.abs(directions).sum(axis=1) / self.bits**0.5, 1.0
        )
        error_scale = np.sqrt(np.maximum(1 - cosine**2, 0) / (self.bits - 1))
        return [
            np.packbits(directions > 0, axis=1),
            (vectors - self.centre) @ self.centre,
            norms / (cosine * self.bits**0.5),
            norms * error_scale / cosine,
        ]


@dataclass(frozen=True)
class BitCodeIndex:
    """A persisted table of binary vector codes and the quantizer that produced them."""

    table: DataFrame
    size: int
    quantizer: Quantizer

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        confidence: float = CONFIDENCE,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``id`` and exact ``score`` for each query's top k matches.

        Vectors with the query's own id are excluded, and ties go to the smaller id. If there are
        fewer than k candidates, all are returned. Queries are filtered as in ``build_index``.

        Both sides are hashed into blocks by id, so duplicate vectors cause no skew. Each pair of
        query and index blocks forms a tile of bounded size, which emits only its top k per query.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        quantizer = self.quantizer
        queries_df = persist_as_parquet(
            _select_valid_vectors(queries_df, id_col, vector_col), "queries"
        )
        rows_per_block = max(1, block_values // len(quantizer.centre))
        num_query_blocks, num_index_blocks = (
            max(1, math.ceil(num_rows / rows_per_block))
            for num_rows in (queries_df.count(), self.size)
        )

        def group_by_tile(
            df: DataFrame,
            num_blocks: int,
            stride: int,
            num_other_blocks: int,
            other_stride: int,
        ):
            first_tile = F.pmod(F.xxhash64("id"), num_blocks) * stride
            last_tile = first_tile + (num_other_blocks - 1) * other_stride
            tile_ids = F.sequence(first_tile, last_tile, F.lit(other_stride))
            tiled_df = df.withColumn("tile", F.explode(tile_ids))
            tiled_df = tiled_df.withColumn("task", F.pmod("tile", 1 << 30).cast("int"))
            return repartition_by_group_index(
                tiled_df, "task", num_blocks * num_other_blocks
            ).groupBy("task", "tile")

        def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return top_k_in_tile(query_block, index_block, quantizer, k, confidence)[0]

        candidates_df = (
            group_by_tile(
                queries_df, num_query_blocks, num_index_blocks, num_index_blocks, 1
            )
            .cogroup(
                group_by_tile(
                    self.table, num_index_blocks, 1, num_query_blocks, num_index_blocks
                )
            )
            .applyInArrow(search_tile, "query_id bigint, id bigint, score double")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "id", "score"
        ).filter(F.col("rank") <= k)


def build_index(
    vectors_df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = MIN_BITS,
    seed: int = 0,
) -> BitCodeIndex:
    """Build an index by quantizing each vector relative to the global centroid.

    A code has one bit per dimension, and at least ``min_bits``; more bits tighten the bounds.
    Rows with a null id are dropped, as are vectors that are null, empty or all zero or that contain
    a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors are zero-padded, and other columns are ignored. With no valid
    rows, the index is empty and searches return no results.
    """
    valid_df = persist_as_parquet(
        _select_valid_vectors(vectors_df, id_col, vector_col), "vectors"
    )
    num_vectors = valid_df.count()
    components_df = valid_df.select(F.posexplode("vector").alias("position", "value"))
    means_df = components_df.groupBy("position").agg(
        F.sum(F.col("value") / max(num_vectors, 1))
    )
    centroid = np.array([mean for _, mean in sorted(means_df.collect())] or [0.0])
    quantizer = Quantizer(
        centroid, 8 * math.ceil(max(min_bits, len(centroid)) / 8), seed
    )
    schema = StructType([*valid_df.schema]).add("code", "binary")
    for name in _SCALAR_COLUMNS:
        schema.add(name, "double")

    def add_codes(batches):
        rotation = quantizer.rotation()
        for batch in batches:
            with np.errstate(over="ignore", invalid="ignore"):
                codes, *scalars = quantizer.encode(
                    _to_matrix(batch["vector"], len(centroid)), rotation
                )
            packed_codes = binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            columns = [*batch.columns, packed_codes.cast(pa.binary()), *scalars]
            yield pa.record_batch(columns, schema.names)

    codes_df = persist_as_parquet(valid_df.mapInArrow(add_codes, schema), "codes")
    return BitCodeIndex(codes_df, num_vectors, quantizer)


def top_k_in_tile(
    queries: pa.Table, index: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> tuple[pa.Table, int]:
    """Return each query's top k matches in ``index``, and the number of exact scores computed."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    num_reranked = 0
    if queries.num_rows and index.num_rows:
        block = _CodeBlock(index, quantizer)
        batch_size = max(1, _WORKING_VALUES // index.num_rows)
        for batch in queries.combine_chunks().to_batches(batch_size):
            query_ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch["vector"], len(quantizer.centre))
            with np.errstate(over="ignore", invalid="ignore"):
                *top_k, num_scored = block.best(query_ids, vectors, k, confidence)
            results.append(top_k)
            num_reranked += num_scored
    columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "id", "score"]), num_reranked


class _CodeBlock:
    """One index block, with its codes unpacked to +1/-1 for matrix multiplication."""

    def __init__(self, index: pa.Table, quantizer: Quantizer):
        (batch,) = index.sort_by("id").combine_chunks().to_batches()
        self.quantizer = quantizer
        self.rotation = quantizer.rotation()
        self.ids = batch["id"].to_numpy()
        self.vectors = _to_matrix(batch["vector"], len(quantizer.centre))
        bits = np.unpackbits(get_binary_buffers(batch["code"])[0]).reshape(
            len(batch), -1
        )
        self.signs = np.where(bits, np.float32(1), np.float32(-1)).T
        scalars = (batch[name].to_numpy() for name in _SCALAR_COLUMNS)
        self.centre_product, self.stretch, self.deviation = scalars

    def upper_bounds(self, queries: np.ndarray, confidence: float) -> np.ndarray:
        directions, norms = self.quantizer.directions(queries, self.rotation)
        bounds = (directions.astype(np.float32) @ self.signs) * self.stretch
        bounds += confidence * self.deviation
        bounds *= norms[:, None]
        # The tolerances cover floating-point rounding when the estimate itself has no error.
        query_dot_centroid = queries @ self.quantizer.centre
        bounds += self.centre_product + 1e-9 * np.abs(self.centre_product)
        bounds += (query_dot_centroid + 1e-9 * np.abs(query_dot_centroid))[:, None]
        return bounds

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> tuple:
        bounds = self.upper_bounds(queries, confidence)
        # Score the rows with the highest upper bounds first to set the pruning threshold.
        shortlist_size = min(4 * k, len(self.ids))
        shortlist = np.argpartition(bounds, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        query_rows = np.repeat(np.arange(len(queries)), shortlist_size)
        scores = self._exact(queries, query_rows, shortlist.ravel()).reshape(
            shortlist.shape
        )
        scores[self.ids[shortlist] == query_ids[:, None]] = -np.inf
        thresholds = (
            np.sort(scores, axis=1)[:, -k]
            if shortlist_size > k
            else np.full(len(query_ids), -np.inf)
        )

        # A bound that overflowed never compares below the threshold, so that row is scored too.
        query_rows, index_rows = np.nonzero(
            ~(bounds < thresholds[:, None]) & (self.ids != query_ids[:, None])
        )
        scores = self._exact(queries, query_rows, index_rows)
        candidates = np.flatnonzero(scores >= thresholds[query_rows])
        order = candidates[np.lexsort((-scores[candidates], query_rows[candidates]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        top_k = order[ranks < k]
        return (
            query_ids[query_rows[top_k]],
            self.ids[index_rows[top_k]],
            scores[top_k],
            shortlist.size + len(index_rows),
        )

    def _exact(
        self, queries: np.ndarray, query_rows: np.ndarray, index_rows: np.ndarray
    ) -> np.ndarray:
        """Compute dot products row-wise so equal vectors tie exactly. Overflow to NaN ranks last."""
        scores = np.empty(len(index_rows))
        chunk_size = max(1, _WORKING_VALUES // 16 // queries.shape[1])
        for start in range(0, len(index_rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores[chunk] = (
                queries[query_rows[chunk]] * self.vectors[index_rows[chunk]]
            ).sum(axis=1)
        return np.where(np.isnan(scores), -np.inf, scores)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        vectors_df.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack lists, zero-padded or truncated to ``width``. Extra components would multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
