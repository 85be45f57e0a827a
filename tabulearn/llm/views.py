"""Two fixed-size feature views of a document: content and metadata."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulearn.llm.batches import (
    SLICE_BYTES,
    binary_array,
    get_binary_buffers,
    text_bytes,
)
from tabulearn.llm.linear import hashed_ngrams

VIEWS = ("content", "metadata")
PACKED_VIEWS_TYPE = pa.struct({view: pa.binary() for view in VIEWS})

TRIGRAM_BITS = 10
CATEGORY_BUCKETS = 128
# Each metric is encoded as this many features, so a linear model can fit a nonlinear response.
THERMOMETER_LEVELS = 12

_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SENTENCE_PUNCTUATION = b".,;:?"
_OTHER_PUNCTUATION = string.punctuation.encode().translate(None, _SENTENCE_PUNCTUATION)
_NUM_CONTENT_METRICS = 2


def view_inputs(text: str, categories: Sequence[str]) -> tuple[Column, Column]:
    """Return the text bytes and each categorical column's hash bucket. Null is its own category."""
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), F.col(name).cast("string")), CATEGORY_BUCKETS)
        for name in categories
    ]
    return text_bytes(text), F.array(*buckets).cast("array<int>")


def describe(texts: pa.Array, buckets: pa.Array) -> pa.StructArray:
    """Compute both feature views, quantised to one byte per feature.

    The content view holds the square roots of the hashed byte trigram frequencies, plus word
    repetition metrics. The metadata view has no lexical features: it holds the categories, such as
    source and language, and the page's size, line layout and typography.
    """
    measures = np.array([_compute_text_metrics(data) for data in texts.to_pylist()])
    category_features = np.zeros((len(texts), CATEGORY_BUCKETS), np.float32)
    bucket_indices = buckets.flatten().to_numpy().reshape(len(texts), -1)
    np.put_along_axis(category_features, bucket_indices, 0.25, axis=1)
    content = [
        _trigram_profile(texts),
        _thermometer_encode(measures[:, :_NUM_CONTENT_METRICS]),
    ]
    metadata = [
        category_features,
        _thermometer_encode(measures[:, _NUM_CONTENT_METRICS:]),
    ]
    return pa.StructArray.from_arrays(
        [_pack(content), _pack(metadata)], fields=list(PACKED_VIEWS_TYPE)
    )


def unpack(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode one packed view into a matrix of values in [0, 1]. Requires at least one document."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    return get_binary_buffers(packed)[0].reshape(len(packed), -1) * np.float32(1 / 255)


def _pack(feature_blocks: list[np.ndarray]) -> pa.Array:
    quantised = np.hstack(
        [np.rint(block * 255).astype(np.uint8) for block in feature_blocks]
    )
    offsets = np.arange(len(quantised) + 1) * quantised.shape[1]
    return binary_array(quantised.ravel(), offsets).cast(pa.binary())


def _trigram_profile(texts: pa.Array) -> np.ndarray:
    data, offsets = get_binary_buffers(texts)
    counts = np.zeros(len(texts) << TRIGRAM_BITS, np.float32)
    # Overlapping windows keep the working arrays small for a single very long text.
    for start in range(0, len(data), SLICE_BYTES):
        window = binary_array(data, np.clip(offsets, start, start + SLICE_BYTES + 2))
        rows, hashes = hashed_ngrams(window, 3, TRIGRAM_BITS)
        counts += np.bincount(rows << TRIGRAM_BITS | hashes, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _compute_text_metrics(data: bytes) -> tuple[float, ...]:
    """Return two repetition metrics and nine layout metrics, scaled to lie mostly in [0, 1]."""
    words = data.split()
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_bytes = max(len(data), 1)
    n_words = max(len(words), 1)
    n_lines = data.count(b"\n") + 1

    def sqrt_char_fraction(characters: bytes) -> float:
        return ((len(data) - len(data.translate(None, characters))) / n_bytes) ** 0.5

    return (
        len(set(words)) / n_words,
        (sum(map(bytes.__eq__, words, words[1:])) / n_words) ** 0.5,
        np.log2(n_bytes) / 20,
        np.log2(n_lines) / 12,
        np.log2(n_bytes / n_lines) / 14,
        np.log2(n_bytes / n_words) / 5,
        sqrt_char_fraction(_CAPITALS),
        sqrt_char_fraction(_DIGITS),
        2 * sqrt_char_fraction(_SENTENCE_PUNCTUATION),
        1.5 * sqrt_char_fraction(_OTHER_PUNCTUATION),
        np.count_nonzero(word_lengths[1:] == word_lengths[:-1]) / n_words,
    )


def _thermometer_encode(measures: np.ndarray) -> np.ndarray:
    """Thermometer-encode each metric, so weights for lower levels also apply to higher values."""
    encoded = np.clip(
        measures[:, :, None] * THERMOMETER_LEVELS - np.arange(THERMOMETER_LEVELS), 0, 1
    )
    return encoded.reshape(len(measures), -1) / 4
