"""Sparse word-count vectors over a complete, frequency-ordered vocabulary.

Spark ML's ``CountVectorizer`` keeps its vocabulary on one machine and so has to cap it. Here the
vocabulary is a DataFrame, and every word gets an index. Its head (the most frequent words that fit
within a byte limit) is sent to the tasks and counted map-side. Only the remaining rare words are
joined, so no frequent word ever becomes a shuffle key.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulearn.operators.ordering import add_row_numbers
from tabulearn.operators.sparse import collect_entries
from tabulearn.operators.words import count_words_in_lists
from tabulearn.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

MAX_HEAD_BYTES = 16 * 2**20
_WORD_OVERHEAD_BYTES = 16
_HEAD_STEPS = 1024
# Limit the words per slice, since intermediate arrays are several times the size of the input.
_SLICE_WORDS = 2**18
_COUNTED_SCHEMA = "indices array<int>, counts array<int>, rare array<string>"


class Vocabulary(NamedTuple):
    """A vocabulary ``table`` with columns (idx, word, counts) and its row count, ``size``."""

    table: DataFrame
    size: int


class WordVectors(NamedTuple):
    """Sparse ``vectors`` (key, size, indices, counts) and their ``vocabulary`` (idx, word, counts)."""

    vectors: DataFrame
    vocabulary: DataFrame
    size: int


def build_vocabulary(df: DataFrame) -> Vocabulary:
    """Index the ``words`` from 0 by descending total count, breaking ties alphabetically."""
    numbered_df, size = add_row_numbers(
        count_words_in_lists(df), [F.desc("counts"), "word"], "idx"
    )
    return Vocabulary(
        numbered_df.select(F.col("idx").cast("int"), "word", "counts"), size
    )


def count_words(
    df: DataFrame,
    key: str,
    vocabulary: Vocabulary,
    max_head_bytes: int = MAX_HEAD_BYTES,
) -> DataFrame:
    """Replace the ``words`` of each ``key`` with ``size``, ascending ``indices`` and ``counts``.

    Out-of-vocabulary words are dropped. A document with no remaining words gets an empty vector.
    """
    head_words = _collect_vocabulary_head(vocabulary.table, max_head_bytes)

    def count_head_words(batches):
        return (
            _count_known_words(documents, head_words)
            for batch in batches
            for documents in _slice_documents(batch)
        )

    passthrough_schema = df.drop("words").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_COUNTED_SCHEMA)])
    counts_df = df.mapInArrow(count_head_words, schema)
    if len(head_words) < vocabulary.size:
        tail_df = vocabulary.table.filter(F.col("idx") >= len(head_words))
        counts_df = _append_rare_words(
            materialize(counts_df), tail_df, key, vocabulary.size
        )
    return counts_df.select(
        *passthrough_schema.names,
        F.lit(vocabulary.size).alias("size"),
        "indices",
        "counts",
    )


def vectorize(
    df: DataFrame, key: str, max_head_bytes: int = MAX_HEAD_BYTES
) -> WordVectors:
    """Build a vocabulary from all ``words`` and a count vector per document (one per ``key``)."""
    documents_df = materialize(df.select(key, "words"))
    vocabulary = build_vocabulary(documents_df)
    return WordVectors(
        count_words(documents_df, key, vocabulary, max_head_bytes), *vocabulary
    )


def _collect_vocabulary_head(vocabulary: DataFrame, max_bytes: int) -> pa.Array:
    """Collect the top words in index order, estimating sizes first to stay within ``max_bytes``."""
    max_words = max_bytes // _WORD_OVERHEAD_BYTES
    bucket_size = max(1, max_words // _HEAD_STEPS)
    bucket_bytes_df = (
        vocabulary.filter(F.col("idx") < max_words + bucket_size)
        .groupBy(F.floor(F.col("idx") / bucket_size))
        .agg(F.sum(F.octet_length("word") + _WORD_OVERHEAD_BYTES))
    )
    cumulative_bytes = np.cumsum(
        [num_bytes for _, num_bytes in sorted(bucket_bytes_df.collect())]
    )
    head_df = vocabulary.filter(
        F.col("idx") < bucket_size * int((cumulative_bytes <= max_bytes).sum())
    )
    return (
        head_df.select("idx", "word").toArrow().sort_by("idx")["word"].combine_chunks()
    )


def _slice_documents(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole documents with up to ``_SLICE_WORDS`` words, or one longer document."""
    offsets = np.append(0, np.cumsum(documents["words"].value_lengths().fill_null(0)))
    start = 0
    while start < len(documents):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_WORDS, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield documents[start:end]
        start = end


def _count_known_words(
    documents: pa.RecordBatch, head_words: pa.Array
) -> pa.RecordBatch:
    """Replace ``words`` with sorted indices into ``head_words``, counts, and any unmatched words."""
    word_lists = documents["words"]
    words = word_lists.flatten()
    doc_ids = np.repeat(
        np.arange(len(word_lists)), word_lists.value_lengths().fill_null(0)
    )
    encoded = words.dictionary_encode()
    # Index only this batch's words, so that no task builds a hash table of the whole head.
    dictionary_indices = pc.index_in(head_words, value_set=encoded.dictionary)
    word_ids = np.full(len(encoded.dictionary), -1)
    word_ids[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        dictionary_indices.is_valid()
    ).to_numpy()
    word_ids = word_ids[encoded.indices.to_numpy()]
    is_known = word_ids >= 0
    # Pack each (document, word) pair into one integer, so a single sort orders and counts them.
    packed_keys, counts = np.unique(
        doc_ids[is_known] << 32 | word_ids[is_known], return_counts=True
    )

    def group_by_document(sorted_doc_ids: np.ndarray, values: pa.Array) -> pa.ListArray:
        offsets = np.searchsorted(sorted_doc_ids, np.arange(len(word_lists) + 1))
        return pa.ListArray.from_arrays(offsets, values)

    return (
        documents.drop_columns("words")
        .append_column(
            "indices",
            group_by_document(
                packed_keys >> 32, pa.array(packed_keys % 2**32, pa.int32())
            ),
        )
        .append_column(
            "counts", group_by_document(packed_keys >> 32, pa.array(counts, pa.int32()))
        )
        .append_column(
            "rare", group_by_document(doc_ids[~is_known], words.filter(~is_known))
        )
    )


def _append_rare_words(
    counts_df: DataFrame, tail_df: DataFrame, key: str, size: int
) -> DataFrame:
    """Append rare-word counts. Their indices exceed all head indices, so the result stays sorted."""
    entries_df = (
        counts_df.select(key, F.explode("rare").alias("word"))
        .join(tail_df, "word")
        .repartition(key)
        .groupBy(key, "idx")
        .agg(F.count("*").cast("int").alias("val"))
    )
    rare_counts_df = collect_entries(entries_df, key, size).toDF(
        key, "size", "rare_indices", "rare_counts"
    )
    merged_cols = {
        name: F.coalesce(F.concat(name, f"rare_{name}"), name)
        for name in ("indices", "counts")
    }
    return counts_df.join(rare_counts_df, key, "left").withColumns(merged_cols)
