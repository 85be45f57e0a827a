"""Pre-tokenization and caching, so that each distinct word is tokenized only once.

Tokens never cross certain boundaries, such as the start of a word. Texts are split at these
boundaries with vectorized operations, and only spans missing from the task's cache are tokenized.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tabulearn.llm.batches import binary_array, get_binary_buffers

# Pre-tokenization regex applied by GPT-2-style byte-level BPE tokenizers before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are stored contiguously with this dtype, the format training data loaders expect.
TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 140


def _build_byte_lookup(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_ASCII_SPACE = string.whitespace.encode()
_IS_SPACE = _build_byte_lookup(_ASCII_SPACE)
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_MAY_START_SPACE = _build_byte_lookup(_ASCII_SPACE + b"\xc2\xe1\xe2\xe3")
_IS_ALPHANUMERIC = _build_byte_lookup((string.ascii_letters + string.digits).encode())
_IS_PUNCTUATION = _build_byte_lookup(string.punctuation.encode())


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


def pattern_borders(texts: pa.Array) -> np.ndarray:
    """Return a mask of bytes that start a ``SPLIT_PATTERN`` match regardless of the remaining text.

    The mask marks the last whitespace byte before a word, the word's first byte if that whitespace
    is not a space, and punctuation after a letter or digit. It does not cover every match, so the
    resulting spans must still be split with the pattern.
    """
    data, offsets = get_binary_buffers(texts)
    raw_bytes = data.tobytes()

    def build_mask(lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(raw_bytes.translate(lookup_table), bool)

    is_boundary = np.zeros(len(data), bool)
    precedes_word = build_mask(_IS_SPACE)[:-1] & ~build_mask(_MAY_START_SPACE)[1:]
    is_boundary[:-1] = precedes_word
    # Trailing whitespace in one text must not be treated as preceding the next text's first word.
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[1:] |= precedes_word & (data[:-1] != ord(" "))
    is_boundary[1:] |= (
        build_mask(_IS_ALPHANUMERIC)[:-1] & build_mask(_IS_PUNCTUATION)[1:]
    )
    return is_boundary


class SpanCache:
    """Converts texts span by span, caching the output bytes for each distinct span.

    ``find_boundaries`` marks the first byte of each span, and ``convert`` maps a list of distinct
    spans to their replacements. The cache is cleared when full, which only affects performance.
    """

    def __init__(
        self,
        find_boundaries: Callable[[pa.Array], np.ndarray],
        convert: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._find_borders = find_boundaries
        self._convert = convert
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_binary_buffers(texts)
        is_boundary = np.append(self._find_borders(texts), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = binary_array(data, boundaries).dictionary_encode()
        distinct_spans = spans.dictionary.to_numpy(zero_copy_only=False).tolist()
        converted_spans = pa.array(
            self._look_up(distinct_spans), pa.large_binary()
        ).take(spans.indices)
        output, span_offsets = get_binary_buffers(converted_spans)
        first_span_indices = np.searchsorted(boundaries, text_offsets)
        return binary_array(output, span_offsets[first_span_indices]).cast(pa.binary())

    def _look_up(self, spans: list[bytes]) -> list[bytes]:
        if self._size > self._max_bytes:
            self._known, self._size = {}, 0
        results = list(map(self._known.get, spans))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached = [spans[index] for index in miss_indices]
        converted = self._convert(uncached)
        for index, result in zip(miss_indices, converted, strict=True):
            results[index] = result
        self._known.update(zip(uncached, converted))
        self._size += (
            _BYTES_PER_ENTRY * len(uncached)
            + sum(map(len, uncached))
            + sum(map(len, converted))
        )
        return results
