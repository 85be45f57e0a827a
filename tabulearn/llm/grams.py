"""Counting the words and the repeated word sequences of a corpus exactly, in tables.

Words and sequences are identified by 64-bit hashes. These take far more room than the text, so they
are shuffled in a few passes, each for its own share of the keys.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.llm.batches import (
    binary_array,
    get_binary_buffers,
    offsets_to_row_indices,
    iter_binary_slices,
)
from tabulearn.llm.key_filter import (
    build_bloom_filter,
    might_contain,
    false_positive_rate,
)

# Boundary markers for each text. END counts as a token; START is only used as context.
START = 0x5851F42D4C957F2D
END = 0x14057B7EF767814F
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SYMBOLS = 1_000_000
_BUCKET_TOKENS = 1_000_000
# Symbols per chunk, chosen so that the working arrays fit in the CPU cache.
_STRETCH_SYMBOLS = 16_000
_NGRAM_COUNT_COLUMNS = ["context", "suffix", "count"]
# Each pass shuffles one key per this many corpus tokens. A small corpus needs only one pass.
_TOKENS_PER_KEY = 2
_MIN_PASS_KEYS = 8_000_000
# The bits that select a key's pass are independent of its bucket and Bloom filter position.
_PASS_MASK = 0xFFFF << 22


def texts_to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as START, lowercased word hashes, END. Return the symbols and offsets."""
    # Arrow's ascii_lower misreads arrays whose offsets do not start at 0, such as a cast slice.
    strings = binary_array(*get_binary_buffers(texts)).view(pa.large_string())
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(strings))
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.view(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64).view(
        np.int64
    )
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    rows = offsets_to_row_indices(word_lists.offsets.to_numpy())[is_word]

    offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(texts)) + 2))
    symbols = np.empty(offsets[-1], np.int64)
    symbols[offsets[:-1]], symbols[offsets[1:] - 1] = START, END
    symbols[np.arange(len(rows)) + 2 * rows + 1] = keys[indices[is_word]]
    return symbols, offsets


def iter_ngram_keys(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield n-gram keys by position and a mask of those within a single text."""
    keys = symbols
    is_valid = np.ones(len(symbols), bool)
    while True:
        yield keys, is_valid
        keys = _combine_keys(keys[:-1], keys[1:])
        is_valid = is_valid[1:] & (symbols[: len(keys)] != END)


def iter_symbol_chunks(
    symbols: np.ndarray, max_length: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (start, size, symbols) per chunk, with overlap to cover n-grams that start in it."""
    size = _STRETCH_SYMBOLS
    for start in range(0, len(symbols), size):
        yield start, size, symbols[start : start + size + max_length - 1]


def pack_symbols(symbols: np.ndarray) -> bytes:
    """Dictionary-encode symbols as bytes: the symbol count, the dictionary, then the indices.

    Indices are split into byte planes (all first bytes, then all second bytes, and so on) to
    improve compression.
    """
    indices, dictionary = pd.factorize(symbols)
    planes = indices.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return (
        np.append(len(symbols), dictionary).tobytes()
        + np.ascontiguousarray(planes).tobytes()
    )


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode symbols serialized by ``pack_symbols``."""
    data = np.frombuffer(packed.as_buffer(), np.uint8)
    dictionary_end = len(data) - 4 * data[:8].view(np.int64)[0]
    indices = (
        np.stack(list(data[dictionary_end:].reshape(4, -1)), axis=1).view("<u4").ravel()
    )
    return data[8:dictionary_end].copy().view(np.int64).take(indices)


def encode_symbol_blocks(texts: DataFrame) -> DataFrame:
    """Encode binary texts as blocks of packed ``symbols``. A text never spans two blocks."""

    def encode_batches(batches):
        for block in _iter_symbol_blocks(batches):
            yield pa.record_batch({"symbols": [pack_symbols(np.concatenate(block))]})

    return texts.mapInArrow(encode_batches, "symbols binary")


def required_pass_count(n_keys: float, tokens: int) -> int:
    """Return the number of passes needed to shuffle ``n_keys`` keys for a corpus of this size."""
    return max(
        1,
        math.ceil(
            min(n_keys * _TOKENS_PER_KEY / max(tokens, 1), n_keys / _MIN_PASS_KEYS)
        ),
    )


def is_in_pass(
    keys: np.ndarray | Column, pass_index: int, n_passes: int
) -> np.ndarray | Column:
    """Return whether each key belongs to the given shuffle pass."""
    bits = (
        keys & _PASS_MASK
        if isinstance(keys, np.ndarray)
        else keys.bitwiseAND(_PASS_MASK)
    )
    width = _PASS_MASK // n_passes + 1
    return (bits >= pass_index * width) & (bits < (pass_index + 1) * width)


def count_words(blocks: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of every symbol in the encoded blocks, including START."""

    def count_block(symbols: np.ndarray) -> list[np.ndarray]:
        keys, counts = np.unique(symbols, return_counts=True)
        # With a context of 0, an n-gram's key equals its suffix key.
        return [keys, np.zeros_like(keys), keys, counts]

    return _aggregate_block_counts(
        blocks, count_block, blocks.count() // 2 + 1, 1
    ).select("key", "count")


def count_ngrams(
    blocks: DataFrame,
    length: int,
    lower_order_counts: DataFrame,
    min_count: float,
    tokens: int,
) -> list[DataFrame]:
    """Count n-grams of the given length that occur at least ``min_count`` times in the blocks.

    Returns one DataFrame per pass, to be evaluated sequentially. Each has the n-gram's ``key`` and
    ``count``, and its keys without the last token (``context``) and without the first (``suffix``).
    Both occur at least as often as the n-gram, so ``lower_order_counts`` is used to prune most rare
    n-grams before the shuffle. Two passes are used if many candidates remain.
    """
    frequent = lower_order_counts.where(F.col("count") >= min_count)
    bloom_filter = build_bloom_filter(frequent)
    true_positives = min(frequent.agg(F.sum("count")).first()[0] or 0, tokens)
    n_passes = required_pass_count(
        true_positives + (tokens - true_positives) * false_positive_rate(bloom_filter),
        tokens,
    )
    broadcast_filter = blocks.sparkSession.sparkContext.broadcast(bloom_filter)
    n_buckets = tokens // (_BUCKET_TOKENS * n_passes) + 1
    count_fns = [
        partial(_count_candidate_ngrams, length, broadcast_filter, (i, n_passes))
        for i in range(n_passes)
    ]
    return [
        _aggregate_block_counts(blocks, fn, n_buckets, min_count) for fn in count_fns
    ]


def _aggregate_block_counts(
    blocks: DataFrame, count_fn: Callable, n_buckets: int, min_count: float
) -> DataFrame:
    """Sum the per-block counts, shuffling them as packed arrays bucketed by key."""

    def emit_partial_counts(batches):
        for keys, *columns in map(count_fn, _iter_unpacked_symbols(batches)):
            bucket_ids, starts = np.unique(
                (keys >> 32) * n_buckets >> 32, return_index=True
            )
            offsets = np.append(starts, len(keys)) * keys.itemsize
            packed = [
                binary_array(column.view(np.uint8), offsets) for column in columns
            ]
            arrays = [bucket_ids, *(column.cast(pa.binary()) for column in packed)]
            yield from pa.table(arrays, ["bucket", *_NGRAM_COUNT_COLUMNS]).to_batches(
                n_buckets // 8 + 1
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        packed = (b"".join(bucket[name].to_pylist()) for name in _NGRAM_COUNT_COLUMNS)
        columns = _sum_counts_by_key(
            *(np.frombuffer(data, np.int64) for data in packed)
        )
        frequent = np.flatnonzero(columns[-1] >= min_count)
        return pa.table(
            [column[frequent] for column in columns], ["key", *_NGRAM_COUNT_COLUMNS]
        )

    return (
        blocks.mapInArrow(
            emit_partial_counts,
            "bucket bigint, context binary, suffix binary, count binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            aggregate_bucket, "key bigint, context bigint, suffix bigint, count bigint"
        )
    )


def _combine_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of their leading and trailing (n-1)-grams."""
    hashes = contexts.view(np.uint64) * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += suffixes.view(np.uint64)
    return hashes.view(np.int64)


def _count_candidate_ngrams(
    length: int, repeated: Broadcast, turn: tuple[int, int], symbols: np.ndarray
) -> list[np.ndarray]:
    """Count one pass's n-grams whose context and suffix both match the Bloom filter ``repeated``.

    ``turn`` is the pair (pass index, number of passes).
    """
    pairs = []
    for _, _, chunk in iter_symbol_chunks(symbols, length):
        (subgram_keys, _), (keys, is_valid) = islice(
            iter_ngram_keys(chunk), length - 2, length
        )
        indices = np.flatnonzero(is_valid & is_in_pass(keys, *turn))
        for shift in (0, 1):
            indices = indices.compress(
                might_contain(repeated.value, subgram_keys[shift:][indices])
            )
        pairs.append((subgram_keys[indices], subgram_keys[1:][indices]))
    contexts, suffixes = map(np.concatenate, zip(*pairs, strict=True))
    return _sum_counts_by_key(contexts, suffixes, np.ones(len(contexts), np.int64))


def _sum_counts_by_key(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted distinct n-gram keys with their contexts, suffixes and summed counts."""
    keys = _combine_keys(contexts, suffixes)
    order = np.argsort(keys)
    keys = keys[order]
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_run_start)
    prefix_sums = np.append(0, np.cumsum(counts[order]))
    source_indices = order[starts]
    totals = np.diff(prefix_sums[starts], append=prefix_sums[-1])
    return [keys[starts], contexts[source_indices], suffixes[source_indices], totals]


def _iter_unpacked_symbols(batches) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from map(unpack, batch["symbols"])


def _iter_symbol_blocks(batches) -> Iterator[list[np.ndarray]]:
    """Group a partition's symbols into blocks, merging a small remainder into the last block."""
    buffer = []
    for texts in iter_binary_slices(batches):
        buffer.append(texts_to_symbols(texts)[0])
        end_offsets = np.cumsum(list(map(len, buffer)))
        if end_offsets[-1] >= 2 * _BLOCK_SYMBOLS:
            split_index = np.searchsorted(end_offsets, _BLOCK_SYMBOLS) + 1
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer:
        yield buffer
