"""Count tokens under a unigram model using Viterbi segmentation memoized in a trie.

The best segmentation of a prefix does not depend on what follows it, so distinct pre-tokens are
inserted into a trie whose nodes store each prefix's forward score and token count. Each node is
computed once, and a pre-token's count is read from its last node.
"""

import math
import struct
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tabulearn.llm.batches import (
    apply_arrow_udf,
    get_binary_buffers,
    offsets_to_row_indices,
    struct_array,
    text_bytes,
    with_struct_fields,
)
from tabulearn.llm.pre_tokens import SpanCache

# SentencePiece's space marker, and its unknown-piece penalty relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_TOKEN_COUNTS_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "log_probability": pa.float64()}
)


class UnigramModel(NamedTuple):
    """Natural log probabilities of vocabulary pieces, with space markers replaced by spaces.

    An unknown character counts as one token per UTF-8 byte with ``byte_fallback``, and as a single
    token otherwise. ``normalizer`` is a serialized SentencePiece model used to normalize the text
    before segmentation.
    """

    scores: dict[str, float]
    byte_fallback: bool = True
    normalizer: bytes | None = None


def read_sentencepiece(path: str) -> UnigramModel:
    """Load the vocabulary of a SentencePiece model. The file is only needed on the driver.

    Unigram models store log probabilities. BPE models store integer merge ranks instead, so their
    pieces are assigned Zipf probabilities based on their order in the file. Token counts then come
    from the most likely segmentation, which only approximates the true BPE segmentation.
    """
    model_proto = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=model_proto)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(piece_ids) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    pieces = [
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " ") for piece_id in piece_ids
    ]
    has_byte_fallback = any(map(model.is_byte, range(len(model))))
    return UnigramModel(
        dict(zip(pieces, scores, strict=True)), has_byte_fallback, model_proto
    )


def count_tokens(
    documents: DataFrame, model: UnigramModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` (natural log) for each text's best segmentation.

    Texts are split into pre-tokens at boundaries no piece can span, such as the start of a word.
    Each task segments its own distinct pre-tokens, so there is no shuffle. Runtime is linear even
    for very long words.

    Null or empty text yields zeros. Ties between segmentations go to the one with the fewest
    tokens. Duplicate rows and other columns are preserved, but existing ``n_tokens`` and
    ``log_probability`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def make_batch_fn():
        scores, byte_fallback, normalizer = broadcast_model.value
        processor = (
            SentencePieceProcessor(model_proto=normalizer) if normalizer else None
        )
        segmenter = TrieSegmenter(scores, byte_fallback)
        cache = SpanCache(segmenter.borders, segmenter.solve)

        def count_batch(texts: pa.Array) -> pa.Array:
            packed, byte_offsets = get_binary_buffers(
                cache(_normalize_texts(texts, processor))
            )
            span_results = packed.view("<f8").reshape(-1, 2)
            row_indices = offsets_to_row_indices(
                byte_offsets // (2 * span_results.itemsize)
            )
            token_counts, log_probs = (
                np.bincount(row_indices, values, len(texts))
                for values in span_results.T
            )
            return struct_array(
                [token_counts.astype(np.int64), log_probs], _TOKEN_COUNTS_TYPE
            )

        return count_batch

    return with_struct_fields(
        documents, apply_arrow_udf(make_batch_fn, _TOKEN_COUNTS_TYPE, text_bytes(text))
    )


class TrieSegmenter:
    """Computes the token count and score of the best segmentation for batches of pre-tokens."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Trie of reversed pieces, stored as nested [score or None, children] nodes. Traversing it
        # backwards from the end of a prefix finds every piece that ends at that position.
        self._endings: dict[str, list] = {}
        for piece, score in scores.items():
            node = [None, self._endings]
            for character in reversed(piece):
                node = node[1].setdefault(character, [None, {}])
            node[0] = score
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[_byte_pairs(b"\xff".join(map(str.encode, scores)))] = True
        self._joinable.reshape(256, 256)[:, 0x80:0xC0] = True
        self.nodes_computed = 0

    def borders(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of character starts whose (previous, current) byte pair is in no piece."""
        data, _ = get_binary_buffers(texts)
        return np.append(True, ~self._joinable[_byte_pairs(data)])[: len(data)]

    def solve(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Return each pre-token's token count and score, packed as two doubles."""
        root = (0.0, 0, {})
        results = []
        for pre_token in pre_tokens:
            word = pre_token.decode(errors="replace")
            node, path = root, [root]
            for character in word:
                children = node[2]
                node = children.get(character)
                if node is None:
                    node = children[character] = self._extend(word, path)
                path.append(node)
            results.append(struct.pack("<2d", node[1], node[0]))
        return results

    def _extend(self, word: str, path: list[tuple]) -> tuple[float, int, dict]:
        """Compute the next trie node after ``path``, as (forward score, token count, children)."""
        self.nodes_computed += 1
        start = len(path) - 1
        best_score, best_count = -math.inf, 0
        if word[start] not in self._characters:
            fallback_count = len(word[start].encode()) if self._byte_fallback else 1
            best_score = path[start][0] + self._unknown_score
            best_count = path[start][1] + fallback_count
        children = self._endings
        while start >= 0 and (node := children.get(word[start])):
            piece_score, children = node
            if piece_score is not None:
                score, prefix_count, _ = path[start]
                score += piece_score
                if score > best_score or (
                    score == best_score and prefix_count < best_count
                ):
                    best_score, best_count = score, prefix_count + 1
            start -= 1
        return best_score, best_count, {}


def _byte_pairs(data: bytes | np.ndarray) -> np.ndarray:
    values = np.frombuffer(data, np.uint8).astype(np.uint16)
    return values[:-1] << 8 | values[1:]


def _normalize_texts(
    texts: pa.Array, processor: SentencePieceProcessor | None
) -> pa.Array:
    if processor is None:
        return texts
    space_marker = SPACE_MARKER.encode()
    return pa.array(
        [
            text and processor.normalize(text).replace(space_marker, b" ")
            for text in texts.to_pylist()
        ],
        pa.large_binary(),
    )
