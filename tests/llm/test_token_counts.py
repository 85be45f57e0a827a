import math
import random
import struct
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabulearn.llm.pre_tokens import resolve_tokenizer_path
from tabulearn.llm.token_counts import (
    UNKNOWN_PENALTY,
    TrieSegmenter,
    UnigramModel,
    count_tokens,
    read_sentencepiece,
)
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_prose

# Integer-valued scores sum exactly, so rounding cannot affect ties between segmentations.
TOY_SCORES = {
    "a": -2.0,
    "b": -3.0,
    "ab": -5.0,
    "ba": -4.0,
    "aab": -6.0,
    "bé": -7.0,
    " a": -3.0,
}


@pytest.fixture(scope="module")
def model():
    return read_sentencepiece(resolve_tokenizer_path("piece_bpe_32k.model"))


@cache
def _all_segmentations(word):
    if not word:
        return {(0.0, 0)}
    candidates = [
        (size, TOY_SCORES.get(word[:size]), 1) for size in range(1, len(word) + 1)
    ]
    if word[0] not in TOY_SCORES:
        candidates.append(
            (1, min(TOY_SCORES.values()) - UNKNOWN_PENALTY, len(word[0].encode()))
        )
    return {
        (score + suffix_score, neg_suffix_count - count)
        for size, score, count in candidates
        if score
        for suffix_score, neg_suffix_count in _all_segmentations(word[size:])
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab é", min_size=1, max_size=9), max_size=12))
def test_trie_segmenter_finds_optimal_segmentation(words):
    segmenter = TrieSegmenter(TOY_SCORES, byte_fallback=True)
    results = segmenter.solve([word.encode() for word in words])
    for word, packed in zip(words, results, strict=True):
        count, score = struct.unpack("<2d", packed)
        assert (score, -count) == max(_all_segmentations(word))
    prefixes = {word[:size] for word in words for size in range(1, len(word) + 1)}
    assert segmenter.nodes_computed == len(prefixes)


def _reference_viterbi(text, scores):
    """Run the Viterbi forward pass over the full text, without pre-tokenization or a trie."""
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in range(max(0, end - 16), end)
            if text[start:end] in scores
        ]
        if text[end - 1] not in scores:
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(text[end - 1].encode()))
            )
        best.append(max(candidates))
    return best[-1]


def test_token_counts_match_full_text_viterbi(odd_documents, model):
    rows = count_tokens(
        odd_documents.withColumn("n_tokens", F.lit("x")), model
    ).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        text = f" {row.text}" if row.text else ""
        score, count = _reference_viterbi(text, model.scores)
        assert (row.n_tokens, row.log_probability) == (count, pytest.approx(score))


def test_bpe_scores_are_normalized_and_counts_approximate_sentencepiece(spark, model):
    assert sum(map(math.exp, model.scores.values())) == pytest.approx(1)
    text = generate_prose(3, 2000)
    result = count_tokens(
        spark.createDataFrame([(0, text)], DOCUMENTS_SCHEMA).coalesce(1), model
    ).first()
    bpe_token_ids = SentencePieceProcessor(model_proto=model.normalizer).encode(text)
    assert result.n_tokens == pytest.approx(len(bpe_token_ids), rel=0.08)


def test_unigram_log_probabilities_match_sentencepiece(spark, model, tmp_path):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    model_proto.ParseFromString(model.normalizer)
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    # SentencePiece sums scores in single precision, which is exact for these synthetic values.
    rng = random.Random(0)
    for piece in model_proto.pieces:
        piece.score = -rng.randrange(5 * 256, 15 * 256) / 256
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())

    tokenizer = SentencePieceProcessor(model_file=f"{tmp_path}/unigram.model")
    rows = [(seed, generate_prose(seed, 400).replace("\n", "  ")) for seed in range(20)]
    df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)
    for row in count_tokens(
        df, read_sentencepiece(f"{tmp_path}/unigram.model")
    ).collect():
        token_ids = tokenizer.encode(row.text)
        assert row.log_probability == sum(map(tokenizer.get_score, token_ids))
        assert 0.99 * len(token_ids) <= row.n_tokens <= len(token_ids)


def test_handles_empty_input_and_model_without_byte_fallback_or_normalizer(
    spark, no_documents
):
    toy_model = UnigramModel(TOY_SCORES, byte_fallback=False)
    counts_df = count_tokens(
        spark.createDataFrame([(0, "aab a漢")], DOCUMENTS_SCHEMA).coalesce(1), toy_model
    )
    assert counts_df.drop("doc_id", "text").first() == (3, -6.0 - 3.0 - 17.0)
    assert count_tokens(no_documents, toy_model).collect() == []
