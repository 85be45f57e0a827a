"""Pack documents into training sequences using best-fit-decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared
chunk lengths). Chunks are packed longest first. Among the sequences it fits in, each chunk is
assigned to the one that minimizes the weighted norm of the remaining capacity.
"""

import heapq
import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.llm.batches import temp_column_name
from tabulearn.llm.json_tokenizer import tokenize
from tabulearn.llm.pre_tokens import TOKEN_ID_DTYPE
from tabulearn.runtime import repartition_by_group_index, persist_as_parquet

# Wasted capacity grows with the square root of the group size; here it is a few tenths of a percent.
CHUNKS_PER_GROUP = 32_768


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a single training sequence.

    ``attention`` defaults to the cost of one full-length chunk. ``weights`` sets the relative
    importance of unused token, document and attention capacity in the best-fit score.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("Every capacity must be at least 1.")

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def build_packing_plan(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk's sequence and offset.

    Token ids are never shuffled; a data loader can verify its own ids against ``ids_crc32``. Null
    or empty text yields a single one-token chunk. All rows are packed, including duplicates and
    rows with null keys. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    tokenized_df = tokenize(
        documents.select(F.col(key).alias("id"), text), tokenizer_path, text
    )
    chunks_df = split_into_chunks(
        tokenized_df.select("id", "token_ids"), capacity.longest_piece, end_id
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_chunks(checksummed_df, capacity).withColumnRenamed("id", key)


def split_into_chunks(
    documents: DataFrame, chunk_size: int, end_id: int, token_ids: str = "token_ids"
) -> DataFrame:
    """Append ``end_id`` to each document and split it into chunks of at most ``chunk_size`` tokens.

    The first chunk holds the remainder, and all later chunks are full. Returns one row per chunk,
    with ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and the chunk's packed ids in ``token_ids``. Null or empty ids yield one chunk containing only
    ``end_id``. Other columns are copied to each chunk, unless an output column overwrites them.
    """
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    end_token = F.lit(np.array([end_id], TOKEN_ID_DTYPE).tobytes())
    last_index = (F.octet_length(token_ids) / bytes_per_token).cast("int") - 1
    chunk_end = last_index % chunk_size + 1 + F.col("piece") * chunk_size
    chunk_start = F.greatest(chunk_end - chunk_size, F.lit(0))
    chunk_indices = F.sequence(F.lit(0), (last_index / chunk_size).cast("int"))
    return (
        documents.withColumn(
            token_ids, F.concat(F.coalesce(token_ids, F.lit(b"")), end_token)
        )
        .withColumn("piece", F.explode(chunk_indices))
        .withColumns(
            {
                "start": chunk_start.cast("long"),
                "length": (chunk_end - chunk_start).cast("long"),
                token_ids: F.substring(
                    token_ids,
                    chunk_start * bytes_per_token + 1,
                    (chunk_end - chunk_start) * bytes_per_token,
                ),
            }
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Pack chunks by ``length``, adding a ``sequence_id`` and the ``offset`` within that sequence.

    Full-length chunks skip the shuffle. The rest are hash-partitioned into groups of about
    ``pieces_per_group``, so each group gets a representative mix of lengths and no single source
    or duplicated row causes skew. Other columns are shuffled too, so drop the token ids first if
    only the plan is needed.

    Duplicate rows are packed as separate chunks. Ties go to the earliest-opened sequence. A length
    that is null, below 1 or over capacity raises an error. Empty input returns an empty DataFrame.
    Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # Input column names may be duplicated or contain dots, so use temporary names internally.
    temp_names = [
        "length" if name.lower() == "length" else temp_column_name()
        for name in chunks.columns
    ]
    with_ids_df = chunks.toDF(*temp_names).withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )
    # Persist so the ids are stable across task retries. Each sequence uses its first chunk's id.
    persisted_df = persist_as_parquet(with_ids_df, "pieces").withColumn(
        "offset", F.lit(0).cast("long")
    )
    is_full = F.col("length").eqNullSafe(capacity.tokens) & F.lit(
        capacity.longest_piece == capacity.tokens
    )
    partial_df = persisted_df.filter(~is_full)
    num_groups = max(1, math.ceil(partial_df.count() / pieces_per_group))

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        first_chunk_indices, offsets = best_fit_decreasing(
            table["length"].fill_null(0).to_pylist(), capacity
        )
        return (
            table.drop_columns(["group", "sequence_id", "offset"])
            .append_column(
                "sequence_id", table["sequence_id"].take(first_chunk_indices)
            )
            .append_column("offset", pa.array(offsets, pa.int64()))
        )

    with_group_df = partial_df.withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), num_groups).cast("int")
    )
    grouped = repartition_by_group_index(with_group_df, "group", num_groups).groupBy(
        "group"
    )
    packed_df = persisted_df.filter(is_full).unionByName(
        grouped.applyInArrow(pack_group, persisted_df.schema)
    )
    return packed_df.toDF(*chunks.columns, "sequence_id", "offset")


def assemble_sequences(
    packed_chunks: DataFrame, token_ids: str = "token_ids"
) -> DataFrame:
    """Return one row per sequence with its concatenated token ids and chunk ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", F.col(token_ids).alias("ids")))
    )
    return packed_chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias(token_ids),
        sorted_chunks["length"].alias("lengths"),
    )


def best_fit_decreasing(
    lengths: list[int], capacity: SequenceCapacity
) -> tuple[list[int], list[int]]:
    """Return each chunk's sequence id and offset, given ``lengths`` in descending order.

    A sequence's id is the index of its first chunk.
    """
    if lengths and not 1 <= lengths[-1] <= lengths[0] <= capacity.longest_piece:
        raise ValueError(f"A piece must have 1 to {capacity.longest_piece} tokens.")
    limits = capacity.limits
    scales = [
        weight / limit**2
        for weight, limit in zip(capacity.weights, limits, strict=True)
    ]
    remaining_capacity: dict[int, tuple[int, int, int]] = {}
    # Sequences too full for the current length, keyed by the longest chunk they can still hold.
    deferred: dict[int, list[int]] = defaultdict(list)
    best_fit_heap: list[tuple[float, int]] = []
    sequence_ids, offsets = [], []

    def enqueue_sequence(sequence_id: int, length: int) -> None:
        tokens, documents, attention = remaining_capacity[sequence_id]
        max_length = min(tokens, math.isqrt(attention)) if documents else 0
        if max_length < length:
            deferred[max_length].append(sequence_id)
            return
        norm = (
            scales[0] * (tokens - length) ** 2
            + scales[1] * (documents - 1) ** 2
            + scales[2] * (attention - length**2) ** 2
        )
        heapq.heappush(best_fit_heap, (norm, sequence_id))

    for length, run in groupby(lengths):
        candidates = [sequence_id for _, sequence_id in best_fit_heap]
        for max_length in [
            max_length for max_length in deferred if max_length >= length
        ]:
            candidates += deferred.pop(max_length)
        best_fit_heap.clear()
        for sequence_id in candidates:
            enqueue_sequence(sequence_id, length)
        for _ in run:
            sequence_id = (
                heapq.heappop(best_fit_heap)[1] if best_fit_heap else len(sequence_ids)
            )
            tokens, documents, attention = remaining_capacity.get(sequence_id, limits)
            remaining_capacity[sequence_id] = (
                tokens - length,
                documents - 1,
                attention - length**2,
            )
            sequence_ids.append(sequence_id)
            offsets.append(capacity.tokens - tokens)
            enqueue_sequence(sequence_id, length)
    return sequence_ids, offsets
