"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.llm.batches import apply_arrow_udf, text_bytes, temp_column_name
from tabulearn.llm.byte_index import SLICE_ROWS, link_fingerprints
from tabulearn.llm.components import connected_components
from tabulearn.operators.joins import broadcast_if_small, salted_join
from tabulearn.runtime import persist_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Largest batch whose per-bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a signed integer.

    ASCII letters are lowercased, and words are delimited by ASCII whitespace. A bit is set if it is
    set in a strict majority of the shingles' XXH64 hashes, counting duplicates, so ties give 0.
    Text shorter than a shingle is treated as a single shingle. Null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(data, shingle_words) for data in texts.to_pylist()], pa.int64()
        )

    return apply_arrow_udf(lambda: hash_batch, pa.int64(), text_bytes(text))


def cluster_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``key``, ``fingerprint`` and ``component_id``.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest key. Texts are scanned once and never
    shuffled, and fingerprints are deduplicated before the similarity search.

    Null and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows are
    preserved. Rows with null keys still link other rows, but a component's id is null only if all
    its keys are null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints_df = persist_as_parquet(
        documents.select(
            F.col(key).alias("member"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    return _with_cluster_representative(
        fingerprints_df, max_distance, slice_rows
    ).select(
        F.col("member").alias(key), "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, as defined by ``cluster_near_duplicates``.

    The row with the smallest key is kept, with nulls ordered last. Ties are broken by text hash,
    and rows with the same key and text are deduplicated. Null and blank texts share one cluster.
    The schema is unchanged, so column names cannot collide. Empty input returns an empty DataFrame.
    """
    dedup_key = F.struct(
        F.col(key).isNull().alias("is_unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text_bytes(text)).alias("text_hash"),
    )
    fingerprints_df = persist_as_parquet(
        documents.select(
            dedup_key.alias("member"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
        .groupBy("member", "fingerprint")
        .agg(F.count("*").alias("copies")),
        "fingerprints",
    )
    member_col = temp_column_name()
    duplicates_df = persist_as_parquet(
        _with_cluster_representative(fingerprints_df, max_distance, SLICE_ROWS)
        .filter(F.col("member") != F.col("first"))
        .select(F.col("member").alias(member_col)),
        "surplus",
    )
    keyed_df = documents.withColumn(member_col, dedup_key)
    if not fingerprints_df.filter(F.col("copies") > 1).isEmpty():
        keyed_df = keyed_df.dropDuplicates([member_col])
    duplicates_df = broadcast_if_small(duplicates_df)
    return keyed_df.join(
        duplicates_df, keyed_df[member_col] == duplicates_df[member_col], "left_anti"
    ).drop(member_col)


def _with_cluster_representative(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Add ``first``, the smallest ``member`` in each row's connected component."""
    distinct_df = persist_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("first")),
        "distinct-fingerprints",
    )
    edges_df = persist_as_parquet(
        link_fingerprints(distinct_df, max_distance, slice_rows), "links"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    linked_df = persist_as_parquet(
        components_df.join(distinct_df, "fingerprint"), "linked-fingerprints"
    )
    representatives_df = linked_df.groupBy("label").agg(
        F.min("first").alias("first_linked")
    )
    mapping_df = salted_join(linked_df, representatives_df, "label").select(
        "fingerprint", "first_linked"
    )
    clusters_df = distinct_df.join(mapping_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first_linked", "first").alias("first")
    )
    # Joining to a persisted table lets Spark also split skewed keys below the salting threshold.
    return salted_join(
        fingerprints, persist_as_parquet(clusters_df, "classes"), "fingerprint"
    )


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
