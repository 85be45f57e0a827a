"""Tokenize text using a byte-level BPE JSON file from the ``tokenizers`` library."""

import json
import struct
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tabulearn.llm.batches import apply_arrow_udf, text_bytes
from tabulearn.llm.pre_tokens import SPLIT_PATTERN, SpanCache, pattern_borders


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add ``output_col`` with each full text's token ids, packed as little-endian 32-bit integers.

    The ids match ``tokenizers`` without special tokens, whose strings are treated as ordinary
    text. They are computed once per distinct word by ``tiktoken``, which is many times faster.
    Null or empty text yields no ids. Other columns pass through; an existing ``output_col`` is
    replaced.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(_read_ranks(tokenizer_path))

    def create_encoder():
        # Pre-tokenize here because tiktoken's regex engine overflows on very long whitespace runs.
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        bpe_encode = tiktoken.Encoding(
            "whole matches",
            pat_str="(?s).+",
            mergeable_ranks=ranks.value,
            special_tokens={},
        ).encode_ordinary

        def encode_span(span: bytes) -> bytes:
            ids = []
            for pre_token in pre_tokenize(span.decode(errors="replace")):
                ids += bpe_encode(pre_token)
            return struct.pack(f"<{len(ids)}I", *ids)

        return SpanCache(pattern_borders, lambda spans: list(map(encode_span, spans)))

    return documents.withColumn(
        output_col, apply_arrow_udf(create_encoder, pa.binary(), text_bytes(text_col))
    )


def _read_ranks(path: str) -> dict[bytes, int]:
    """Load the mapping from token bytes to ids, validating that the ids work as merge ranks."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    vocab = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if any(
        vocab[previous] >= vocab[current]
        for previous, current in zip(merged, merged[1:])
    ):
        raise ValueError(f"The ids in {path} do not follow the order of its merges.")
    alphabet = _byte_alphabet()
    return {
        bytes(map(alphabet.get, token)): vocab[token] for token in (*alphabet, *merged)
    }


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE files.

    Visible Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    alphabet = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return alphabet | {chr(0x100 + index): byte for index, byte in enumerate(remapped)}
