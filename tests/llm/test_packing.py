import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulearn.llm.json_tokenizer import tokenize
from tabulearn.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit_decreasing,
    split_into_chunks,
    build_packing_plan,
    pack_chunks,
)
from tabulearn.llm.pre_tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, generate_prose


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _assert_valid_packing(packed, capacity):
    max_tokens, max_documents, max_attention_cost = capacity.limits
    for _, chunks in packed.sort_values("offset").groupby("sequence_id"):
        assert list(chunks.offset) == [0, *chunks.length.cumsum()[:-1]]
        assert chunks.length.sum() <= max_tokens and len(chunks) <= max_documents
        assert (chunks.length**2).sum() <= max_attention_cost


def _pack_brute_force(lengths, capacity):
    limits = np.array(capacity.limits)
    remaining = {}
    assignments = []
    for index, length in enumerate(lengths):
        residuals = {
            seq_id: free - (length, 1, length**2) for seq_id, free in remaining.items()
        }
        norms = {
            seq_id: capacity.weights @ (free / limits) ** 2
            for seq_id, free in residuals.items()
            if free.min() >= 0
        }
        best_seq_id = min(
            norms, key=lambda seq_id: round(norms[seq_id], 12), default=index
        )
        remaining[best_seq_id] = remaining.get(best_seq_id, limits) - (
            length,
            1,
            length**2,
        )
        assignments.append(best_seq_id)
    return assignments


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64),
        SequenceCapacity(64, 3),
        SequenceCapacity(64, 9, 900, (1, 0.5, 2)),
        SequenceCapacity(64, 1, 10**6),
    ],
    ids=["tokens", "documents", "attention", "single"],
)
def test_sequence_assignment_matches_brute_force(capacity):
    rng = random.Random(0)
    lengths = [
        min(1 + int(rng.expovariate(1 / 14)), capacity.longest_piece)
        for _ in range(300)
    ]
    lengths.sort(reverse=True)
    assert best_fit_decreasing(lengths, capacity)[0] == _pack_brute_force(
        lengths, capacity
    )


@pytest.mark.parametrize("lengths", [[65], [3, 0]])
def test_rejects_invalid_chunk_lengths(lengths):
    with pytest.raises(ValueError, match="1 to 64 tokens"):
        best_fit_decreasing(lengths, SequenceCapacity(64))


def test_packing_plan_covers_every_token_exactly_once(odd_documents, path, ids_of):
    conflicting_df = odd_documents.withColumns({"length": F.lit("x"), "id": F.lit(0)})
    plan_df = build_packing_plan(conflicting_df, path, end_id=2)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = np.array([*ids_of(text), 2], TOKEN_ID_DTYPE)
        ends = range(len(token_ids), 0, -1024)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert_same_rows(plan_df.drop("sequence_id", "offset").collect(), expected)
    _assert_valid_packing(plan_df.toPandas(), SequenceCapacity())


def test_tokenizes_very_long_whitespace_run(spark, path, ids_of):
    text = "a" + "\n" * 1_200_000 + "b"
    (row,) = tokenize(
        spark.createDataFrame([(0, text)], DOCUMENTS_SCHEMA).coalesce(1), path
    ).collect()
    assert np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer(no_documents):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(no_documents, resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(256), SequenceCapacity(256, 3, 60_000)], ids=str
)
def test_multi_group_packing_respects_limits_and_is_near_optimal(spark, capacity):
    length = F.when(F.col("id") % 3 == 0, 40).otherwise(
        F.pmod(F.xxhash64("id"), 240) + 1
    )
    chunks_df = spark.range(6000).select(
        length.alias("length"), F.lit("x").alias("offset")
    )
    packed = pack_chunks(chunks_df, capacity, pieces_per_group=1500).toPandas()
    _assert_valid_packing(packed, capacity)
    assert len(packed) == 6000
    min_sequences = max(math.ceil(packed.length.sum() / 256), 6000 / capacity.documents)
    assert (
        packed.sequence_id.nunique()
        <= (1.02 if capacity.documents > 3 else 1.2) * min_sequences
    )


def test_sequence_assembly_round_trip(spark, path, ids_of):
    texts = [generate_prose(seed, 3 * seed) for seed in range(30)]
    tokenized_df = tokenize(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA).coalesce(2), path
    )
    packed_df = pack_chunks(
        split_into_chunks(tokenized_df.drop("text"), 64, end_id=2), SequenceCapacity(64)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = [[] for _ in texts]
    for chunk in packed_df.orderBy("piece").collect():
        token_ids = np.frombuffer(
            sequences[chunk.sequence_id].token_ids, TOKEN_ID_DTYPE
        )
        assert len(token_ids) == sum(sequences[chunk.sequence_id].lengths) <= 64
        reconstructed[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == [[*ids_of(text), 2] for text in texts]


def test_empty_input_returns_no_chunks(no_documents, path):
    assert build_packing_plan(no_documents, path, end_id=2).collect() == []


def test_preserves_passthrough_columns_of_any_name(spark):
    extra_columns = ["id AS twice", "-id AS twice", "7 AS `a``b.c`", "'mine' AS group"]
    chunks_df = spark.range(1, 4, numPartitions=1).selectExpr(
        "id AS Length", *extra_columns
    )
    packed_df = pack_chunks(chunks_df, SequenceCapacity(tokens=3))
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    expected = [(n, n, -n, 7, "mine", offset) for n, offset in [(1, 2), (2, 0), (3, 0)]]
    assert_same_rows(packed_df.drop("sequence_id").collect(), expected)
