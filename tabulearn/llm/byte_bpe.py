"""Linear-time byte-level BPE using greedy longest matching with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
compatible, meaning that the pair's concatenated bytes encode to the same two tokens. The encoder
therefore does not need to replay the merges. It picks the longest token compatible with the
previous one and backtracks at dead ends. An Aho-Corasick automaton finds the longest matches.
Because the automaton operates on strings, bytes are represented as Latin-1 characters.

Token ids are stored in a binary column as packed little-endian unsigned 32-bit integers. Read
them with ``numpy.frombuffer(value, "<u4")``.
"""

import base64
import struct
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.llm.batches import (
    apply_arrow_udf,
    binary_array,
    get_binary_buffers,
    struct_array,
    text_bytes,
    with_struct_fields,
)
from tabulearn.llm.pre_tokens import (
    SPLIT_PATTERN,
    TOKEN_ID_DTYPE,
    SpanCache,
    pattern_borders,
)

MAX_CACHED_PAIRS = 600_000
_NO_MERGE_RANK = 1 << 32
_NO_TOKEN = -1
_ROUND_TRIP_TYPE = pa.struct({"token_ids": pa.binary(), "decoded": pa.binary()})


class Vocabulary(NamedTuple):
    """A BPE vocabulary indexed by token id, which is also the token's merge rank.

    ``spellings`` holds each token's bytes as a Latin-1 string, or None for an unused id.
    ``parts`` maps each merged token to the pair of tokens it was merged from.
    """

    spellings: list[str | None]
    parts: dict[int, tuple[int, int]]


def vocabulary_from_ranks(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Recover each token's merge pair. Tokens must rank after their parts, as in BPE training."""
    token_to_id = {token.decode("latin-1"): rank for token, rank in ranks.items()}
    if any(chr(byte) not in token_to_id for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    id_to_token = [None] * (max(token_to_id.values()) + 1)
    merge_pairs = {}
    for token_text, token in token_to_id.items():
        id_to_token[token] = token_text
        parts = _find_merge_parts(token_text, token_to_id)
        if len(parts) == 2:
            if any(len(part) > 1 and token_to_id[part] > token for part in parts):
                raise ValueError(
                    f"Token {token} ranks before a token that it is made from."
                )
            merge_pairs[token] = token_to_id[parts[0]], token_to_id[parts[1]]
    return Vocabulary(id_to_token, merge_pairs)


def read_ranks(path: str) -> Vocabulary:
    """Read a file with one base64 token and its rank per line. Only the driver needs the file."""
    return _parse_ranks(Path(path).read_bytes())


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Tokenize each full text and add its token ids as the ``output`` column, without a shuffle.

    Each ``SPLIT_PATTERN`` match is encoded independently. There are no special tokens, and ties
    between merges go to the leftmost. Null or empty text produces no ids. Runtime is linear even
    for a single very long word. Duplicate rows and other columns are preserved, but an existing
    ``output`` column is replaced. Empty input returns an empty DataFrame.
    """
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def create_encoder():
        return SpanCache(
            pattern_borders, Encoder(Vocabulary(*vocab_broadcast.value)).encode_spans
        )

    return documents.withColumn(
        output, apply_arrow_udf(create_encoder, pa.binary(), text_bytes(text))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into the ``output`` column, replacing it if it exists.

    The result is binary because a token sequence may end in the middle of a character. Null ids
    decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(vocabulary.spellings)
    decoded = apply_arrow_udf(
        lambda: Decoder(vocab_broadcast.value), pa.binary(), F.coalesce(ids, F.lit(b""))
    )
    return df.withColumn(output, decoded)


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` as ``encode`` and ``decode`` do, in one Python worker."""
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def create_codec():
        vocab = Vocabulary(*vocab_broadcast.value)
        encoder = SpanCache(pattern_borders, Encoder(vocab).encode_spans)
        decoder = Decoder(vocab.spellings)
        return lambda texts: struct_array(
            [ids := encoder(texts), decoder(ids)], _ROUND_TRIP_TYPE
        )

    return with_struct_fields(
        documents, apply_arrow_udf(create_codec, _ROUND_TRIP_TYPE, text_bytes(text))
    )


class Decoder:
    """Decodes a batch of packed token id sequences into bytes."""

    def __init__(self, id_to_token: list[str | None]):
        token_bytes = [
            None if text is None else text.encode("latin-1") for text in id_to_token
        ]
        self._tokens = pa.array(token_bytes, pa.large_binary())

    def __call__(self, rows: pa.Array) -> pa.Array:
        packed_ids, row_offsets = get_binary_buffers(rows)
        tokens = self._tokens.take(packed_ids.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary.")
        data, offsets = get_binary_buffers(tokens)
        return binary_array(data, offsets[row_offsets // TOKEN_ID_DTYPE.itemsize]).cast(
            pa.binary()
        )


class Encoder:
    """A per-task BPE encoder with an Aho-Corasick automaton and a pair compatibility cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings, self._parts = vocabulary
        self._ids = {text: token for token, text in enumerate(self._spellings) if text}
        self._lengths = [len(text or "") for text in self._spellings]
        # A token that is unreachable through merges is used only when it equals an entire match.
        reachable_tokens = {
            text: token
            for text, token in self._ids.items()
            if len(text) == 1 or token in self._parts
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = [_NO_TOKEN] * len(self._spellings)
        for text, token in reachable_tokens.items():
            self._automaton.add_word(text, (token, len(text) - 1))
            prefix = text[:-1]
            while prefix and prefix not in reachable_tokens:
                prefix = prefix[:-1]
            self._next_shorter[token] = reachable_tokens.get(prefix, _NO_TOKEN)
        self._automaton.make_automaton()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._verdicts: dict[int, bool] = {}

    def encode_spans(self, spans: list[bytes]) -> list[bytes]:
        """Pre-tokenize each UTF-8 span with ``SPLIT_PATTERN`` and return its packed token ids."""
        packed_ids = []
        for span in spans:
            tokens = []
            for match in self._split(span.decode(errors="replace")):
                tokens += self.encode_match(match.encode().decode("latin-1"))
            packed_ids.append(struct.pack(f"<{len(tokens)}I", *tokens))
        return packed_ids

    def encode_match(self, text: str) -> list[int]:
        """Encode one pre-token whose bytes are given as a Latin-1 string.

        Only one compatible sequence reaches any position, so a dead end never needs revisiting.
        This bounds the attempts per byte by the length of the longest token.
        """
        if text in self._ids:
            return [self._ids[text]]
        num_bytes = len(text)
        longest_matches = [_NO_TOKEN] * num_bytes
        for end_index, (token, end_offset) in self._automaton.iter(text):
            longest_matches[end_index - end_offset] = token

        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._verdicts
        tokens = []
        position = 0
        token = longest_matches[0]
        while True:
            end = position + lengths[token]
            is_valid = end == num_bytes or longest_matches[end] != _NO_TOKEN
            if is_valid and tokens:
                pair_key = tokens[-1] * len(lengths) + token
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    if len(pair_cache) >= MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_valid = pair_cache[pair_key] = self._compatible(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                if end == num_bytes:
                    return tokens
                position, token = end, longest_matches[end]
            elif (token := next_shorter[token]) == _NO_TOKEN:
                longest_matches[position] = _NO_TOKEN
                token = tokens.pop()
                position -= lengths[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-boundary merge goes first."""
        id_to_token = self._spellings
        merge_pairs = self._parts
        token_to_id = self._ids
        rank_limit = _NO_MERGE_RANK
        while (
            token_to_id.get(id_to_token[left] + id_to_token[right], _NO_MERGE_RANK)
            >= rank_limit
        ):
            if right in merge_pairs and (right >= left or left not in merge_pairs):
                # The cross-boundary merge wins rank ties because it is further left.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif left in merge_pairs:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False


@lru_cache(maxsize=2)
def _parse_ranks(content: bytes) -> Vocabulary:
    lines = (line.split() for line in content.splitlines() if line)
    return vocabulary_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def _find_merge_parts(token_text: str, token_to_id: Mapping[str, int]) -> list[str]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies."""
    parts = list(token_text)
    while len(parts) > 2:
        ranks = [
            token_to_id.get(left + right, _NO_MERGE_RANK)
            for left, right in zip(parts, parts[1:])
        ]
        if min(ranks) == _NO_MERGE_RANK:
            break
        merge_index = ranks.index(min(ranks))
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return parts
