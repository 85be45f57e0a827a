"""Sum each text's word and n-gram weights, looked up in a weight table of any size.

The head of the table (its most frequent keys) is broadcast. The texts' remaining keys are shuffled
as packed arrays and looked up in the rest of the table (the tail). Tail lookups run in passes, each
with its own Bloom filter, so only a fraction of the keys is on disk at a time.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.llm.batches import (
    apply_arrow_udf,
    binary_array,
    offsets_to_row_indices,
    struct_array,
)
from tabulearn.llm.grams import (
    START,
    is_in_pass,
    pack_symbols,
    required_pass_count,
    iter_ngram_keys,
    iter_symbol_chunks,
    texts_to_symbols,
    unpack,
)
from tabulearn.llm.key_filter import (
    required_filter_count,
    build_bloom_filter,
    might_contain,
)
from tabulearn.runtime import (
    LARGE_ROW_PARQUET_OPTIONS,
    repartition_by_group_index,
    scratch_tables,
    persist_as_parquet,
)

_SUM_COLUMNS = ["known", "root_score", "gain"]
_HEAD_SUMS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        **dict.fromkeys(_SUM_COLUMNS, pa.float64()),
        "symbols": pa.binary(),
    }
)
_BUCKET_WEIGHTS = 500_000
_BUCKET_TOKENS = 6_000_000


def sum_weights(
    texts: DataFrame,
    weights: DataFrame,
    max_length: int,
    n_corpus_tokens: int,
    head_rows: int,
) -> DataFrame:
    """Return ``n_tokens`` and the weight sums of the binary ``text`` for each ``id``.

    ``weights`` has the columns ``key``, ``count`` (occurrences in ``n_corpus_tokens`` tokens),
    ``known``, ``root_score`` and ``gain``. The counts affect partitioning only, never the result.
    """
    with scratch_tables(texts.sparkSession) as write_scratch:
        is_head = F.col("count") > _largest_tail_count(weights, head_rows)
        head = weights.where(is_head)
        tail = weights.where(~is_head)
        head_sums = write_scratch(
            texts.select(
                "id", _sum_head_weights(head, max_length).alias("sums")
            ).select("id", F.monotonically_increasing_id().alias("row"), "sums.*"),
            "head-sums",
            **LARGE_ROW_PARQUET_OPTIONS,
        )
        n_tokens = head_sums.agg(F.sum("n_tokens")).first()[0] or 0
        tail_rows, tail_occurrences = tail.agg(F.count("*"), F.sum("count")).first()
        sums = head_sums
        if tail_rows and n_tokens:
            expected_passes = required_pass_count(
                n_tokens * tail_occurrences / n_corpus_tokens, n_tokens
            )
            max_passes = required_pass_count(n_tokens * max_length, n_tokens)
            n_passes = min(
                max(expected_passes, required_filter_count(tail_rows)), max_passes
            )
            n_buckets = (
                max(tail_rows // _BUCKET_WEIGHTS, n_tokens // _BUCKET_TOKENS)
                // n_passes
                + 1
            )
            partial_sums = [
                write_scratch(
                    _sum_tail_weights(
                        head_sums, head, tail, max_length, n_buckets, pass_spec
                    ),
                    "tail-sums",
                )
                for pass_spec in (
                    (pass_index, n_passes) for pass_index in range(n_passes)
                )
            ]
            tail_sums = reduce(DataFrame.unionByName, partial_sums).groupBy("row")
            tail_sums = tail_sums.agg(
                *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
            )
            sums = head_sums.join(tail_sums.hint("merge"), "row", "left").withColumns(
                {
                    name: F.col(name) + F.zeroifnull(f"rare_{name}")
                    for name in _SUM_COLUMNS
                }
            )
        return persist_as_parquet(
            sums.select("id", "n_tokens", *_SUM_COLUMNS), "weight-sums"
        )


def _largest_tail_count(weights: DataFrame, head_rows: int) -> int:
    """Return the smallest count threshold exceeded by at most ``head_rows`` rows of ``weights``."""
    cumulative_rows = 0
    for count, n_rows in sorted(weights.groupBy("count").agg(F.count("*")).collect())[
        ::-1
    ]:
        cumulative_rows += n_rows
        if cumulative_rows > head_rows:
            return count
    return 0


def _sum_head_weights(head: DataFrame, max_length: int) -> Column:
    """Sum each text's head weights, storing each slice's packed ``symbols`` on its first row."""
    columns = [
        column.to_numpy()
        for column in head.select("key", *_SUM_COLUMNS).toArrow().columns
    ]
    broadcast_head = head.sparkSession.sparkContext.broadcast(
        (build_bloom_filter(head), *columns)
    )

    def init_lookup():
        bloom_filter, head_keys, *weights = broadcast_head.value
        head_index = pd.Index(head_keys)

        def compute_sums(texts: pa.Array) -> pa.Array:
            symbols, offsets = texts_to_symbols(texts)
            owners, keys = _filter_ngram_keys(symbols, max_length, bloom_filter, (0, 1))
            sums = _sum_weights_by_text(
                owners, head_index.get_indexer(keys), weights, len(texts)
            )
            packed = [pack_symbols(symbols), *[None] * (len(texts) - 1)]
            return struct_array([np.diff(offsets) - 1, *sums, packed], _HEAD_SUMS_TYPE)

        return compute_sums

    return apply_arrow_udf(init_lookup, _HEAD_SUMS_TYPE, F.col("text"))


def _sum_tail_weights(
    head_sums: DataFrame,
    head: DataFrame,
    tail: DataFrame,
    max_length: int,
    n_buckets: int,
    pass_spec: tuple[int, int],
) -> DataFrame:
    """Sum each row's tail weights for one pass, given as ``(pass_index, n_passes)``.

    Each task holds one bucket's weights in memory and streams any number of lookup requests.
    """
    tail = tail.where(is_in_pass(F.col("key"), *pass_spec))
    pass_head_keys = (
        head.where(is_in_pass(F.col("key"), *pass_spec))
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )
    broadcast_filters = head_sums.sparkSession.sparkContext.broadcast(
        (build_bloom_filter(tail), pass_head_keys)
    )

    def generate_requests(batches):
        bloom_filter, head_keys = broadcast_filters.value
        head_index = pd.Index(head_keys)
        for batch in batches:
            for row, packed in zip(batch["row"], batch["symbols"], strict=True):
                owners, keys = _filter_ngram_keys(
                    unpack(packed), max_length, bloom_filter, pass_spec
                )
                not_in_head = head_index.get_indexer(keys) < 0
                yield _build_lookup_requests(
                    row, owners[not_in_head], keys[not_in_head], n_buckets
                )

    slices = head_sums.select("row", "symbols").dropna()
    requests = slices.mapInArrow(
        generate_requests, "bucket int, row bigint, owners binary, keys binary"
    )
    bucket = (
        F.pmod(F.shiftright("key", 40), F.lit(n_buckets)).cast("int").alias("bucket")
    )
    weights_and_requests = tail.select(bucket, "key", *_SUM_COLUMNS).unionByName(
        requests, allowMissingColumns=True
    )
    return (
        repartition_by_group_index(weights_and_requests, "bucket", n_buckets)
        .sortWithinPartitions(F.asc_nulls_first("row"))
        .mapInArrow(_process_lookup_requests, "row bigint, owners binary, sums binary")
        .groupBy("row")
        .applyInArrow(
            _merge_partial_sums,
            ", ".join(["row bigint", *(f"{name} double" for name in _SUM_COLUMNS)]),
        )
    )


def _filter_ngram_keys(
    symbols: np.ndarray,
    max_length: int,
    bloom_filter: np.ndarray,
    pass_spec: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and key of each n-gram in this pass that matches the Bloom filter."""
    row_indices = offsets_to_row_indices(
        np.append(np.flatnonzero(symbols == START), len(symbols))
    )
    owners, candidate_keys = [], []
    for start, size, chunk in iter_symbol_chunks(symbols, max_length):
        for keys, is_complete in islice(iter_ngram_keys(chunk), max_length):
            if pass_spec[1] > 1:
                positions = np.flatnonzero(
                    is_complete[:size] & is_in_pass(keys[:size], *pass_spec)
                )
                positions = positions.compress(
                    might_contain(bloom_filter, keys[positions])
                )
            else:
                positions = np.flatnonzero(
                    is_complete[:size] & might_contain(bloom_filter, keys[:size])
                )
            owners.append(row_indices[start:][positions])
            candidate_keys.append(keys[positions])
    return np.concatenate(owners), np.concatenate(candidate_keys)


def _build_lookup_requests(
    row: pa.Scalar, owners: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack a slice's keys by bucket. ``owners`` are text offsets from the slice's first ``row``."""
    bucket_ids = ((keys >> 40) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)
    offsets = np.append(0, np.cumsum(bucket_sizes[nonempty_buckets]))
    packed = {
        name: binary_array(
            values[order].view(np.uint8), offsets * values.itemsize
        ).cast("binary")
        for name, values in (("owners", owners.astype(np.int32)), ("keys", keys))
    }
    return pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "row": pa.repeat(row, len(nonempty_buckets)),
            **packed,
        }
    )


def _process_lookup_requests(batches) -> Iterator[pa.RecordBatch]:
    """Index the leading weight rows, then yield packed per-text sums for each lookup request."""
    weight_batches, key_index = [], None
    for batch in batches:
        n_weight_rows = batch["row"].null_count
        if key_index is None:
            weight_batches.append(batch.select(["key", *_SUM_COLUMNS])[:n_weight_rows])
            if n_weight_rows == len(batch):
                continue
            weight_keys, *weights = (
                c.to_numpy() for c in pa.Table.from_batches(weight_batches).columns
            )
            weight_batches, key_index = [], pd.Index(weight_keys)
        requests = batch.select(["row", "owners", "keys"])[n_weight_rows:]
        packed_owners, packed_sums = [], []
        for owners, keys in zip(requests["owners"], requests["keys"], strict=True):
            owners = np.frombuffer(owners.as_py(), np.int32)
            weight_indices = key_index.get_indexer(
                np.frombuffer(keys.as_py(), np.int64)
            )
            sums = _sum_weights_by_text(
                owners, weight_indices, weights, owners.max() + 1
            )
            nonzero_indices = np.flatnonzero(sums.any(axis=0)).astype(np.int32)
            packed_owners.append(nonzero_indices.tobytes())
            packed_sums.append(sums.T[nonzero_indices].tobytes())
        yield pa.record_batch(
            {"row": requests["row"], "owners": packed_owners, "sums": packed_sums}
        )


def _merge_partial_sums(answers: pa.Table) -> pa.Table:
    """Merge one slice's partial sums from all buckets into one row per text."""
    owners = np.frombuffer(b"".join(answers["owners"].to_pylist()), np.int32)
    sums = np.frombuffer(b"".join(answers["sums"].to_pylist())).reshape(
        -1, len(_SUM_COLUMNS)
    )
    totals = [np.bincount(owners, values).astype(float) for values in sums.T]
    row_ids = answers["row"][0].as_py() + np.arange(len(totals[0]))
    return pa.table([row_ids, *totals], ["row", *_SUM_COLUMNS])


def _sum_weights_by_text(
    owners: np.ndarray,
    weight_indices: np.ndarray,
    weights: list[np.ndarray],
    texts: int,
) -> np.ndarray:
    """Sum each weight column by text index (``owners``), skipping negative ``weight_indices``."""
    matches = np.flatnonzero(weight_indices >= 0)
    owners, weight_indices = owners[matches], weight_indices[matches]
    return np.array(
        [np.bincount(owners, values[weight_indices], texts) for values in weights],
        float,
    )
