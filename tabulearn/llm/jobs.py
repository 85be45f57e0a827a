"""Corpus jobs, each applying one operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.llm import byte_bpe
from tabulearn.llm.bit_codes import build_index
from tabulearn.llm.co_training import CoTrainingSettings, fit_quality_model
from tabulearn.llm.json_tokenizer import tokenize
from tabulearn.llm.main_text import extract_main_text
from tabulearn.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    split_into_chunks,
    build_packing_plan,
    pack_chunks,
)
from tabulearn.llm.pre_tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tabulearn.llm.quality_rules import apply_quality_rules
from tabulearn.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, cluster_near_duplicates
from tabulearn.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tabulearn.llm.token_counts import count_tokens, read_sentencepiece
from tabulearn.llm.urls import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tabulearn.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag short, repetitive or incompressible documents."""
    return apply_quality_rules(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "compression_ratio",
        "repetitive_share",
        "incompressible_share",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text by comparing it with other pages from the same host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top-k embeddings by inner product for each id divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return build_index(embeddings).search(queries, k).withColumnRenamed("id", "vec_id")


def bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    ranks: str = "byte_bpe_multi_50k.tiktoken",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.read_ranks(resolve_tokenizer_path(ranks, tokenizer_dir))
    return byte_bpe.round_trip(
        _read_document_texts(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the lowest id in its transitive near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        _read_document_texts(spark, data_dir),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_likelihoods(
    spark: SparkSession, data_dir: str, max_depth: int = TreeSettings.max_depth
) -> DataFrame:
    """Train a suffix-tree language model on a 90% split, then score all documents."""
    documents = _read_document_texts(spark, data_dir)
    # A null doc_id hashes to null, so the null-safe comparison keeps it in the training set.
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    ).eqNullSafe(0)
    tree = fit_suffix_tree(
        documents.filter(~is_held_out), settings=TreeSettings(max_depth)
    )
    return tree.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    sequence_tokens: int = SequenceCapacity.tokens,
    tokenizer: str = PACKING_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize documents and plan how to pack their chunks into as few sequences as possible."""
    path = resolve_tokenizer_path(tokenizer, tokenizer_dir)
    return build_packing_plan(
        _read_document_texts(spark, data_dir),
        path,
        END_OF_DOCUMENT,
        SequenceCapacity(sequence_tokens),
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    sequence_tokens: int = SequenceCapacity.tokens,
    tokenizer: str = PACKING_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents and return each sequence's token ids and chunk lengths."""
    encoded = tokenize(
        _read_document_texts(spark, data_dir),
        resolve_tokenizer_path(tokenizer, tokenizer_dir),
    )
    chunks = split_into_chunks(
        encoded.select("token_ids"), sequence_tokens, END_OF_DOCUMENT
    )
    return assemble_sequences(pack_chunks(chunks, SequenceCapacity(sequence_tokens)))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    model: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document using the most likely segmentation under a SentencePiece model."""
    pieces = read_sentencepiece(resolve_tokenizer_path(model, tokenizer_dir))
    return count_tokens(_read_document_texts(spark, data_dir), pieces).drop("text")


def page_url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labelled: DataFrame | None = None,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on labelled URLs.

    ``labelled`` has the columns ``url`` and ``blocked``, and defaults to the table ``url_labels``.
    """
    if labelled is None:
        labelled = read_table(spark, data_dir, "url_labels")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, fit_url_model(labelled), [Rule(*rule) for rule in rules]
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_quality_scores(
    spark: SparkSession,
    data_dir: str,
    max_labelled: int = CoTrainingSettings.max_labelled,
) -> DataFrame:
    """Co-train a quality classifier from the labelled documents, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality_model(
        documents, labels, settings=CoTrainingSettings(max_labelled)
    )
    return model.score(documents).select(
        "doc_id", "kept", "quality_score", "content_score", "metadata_score"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
