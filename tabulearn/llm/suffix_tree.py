"""Score texts with a probabilistic suffix tree, a variable-order Markov model over words.

The root is the smoothed unigram distribution. Frequent contexts are candidates, and a candidate is
retained if its next-word distribution diverges enough from that of its suffix (the context one
word shorter). Each word is scored using the longest retained context that immediately precedes it.

Counts and contexts grow with the corpus, so they are kept as DataFrames. Scoring broadcasts the
most frequent entries and looks up the rest with a shuffle join.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulearn.llm.batches import text_bytes
from tabulearn.llm.grams import START, count_ngrams, count_words, encode_symbol_blocks
from tabulearn.llm.weight_sums import sum_weights
from tabulearn.operators.joins import MAX_BROADCAST_ROWS
from tabulearn.runtime import (
    LARGE_ROW_PARQUET_OPTIONS,
    scratch_tables,
    persist_as_parquet,
)


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing parameters for the suffix tree.

    Each context, and each next word in that context, must occur at least ``min_count`` times,
    regardless of corpus size. For a smaller model, set ``min_share`` to also require a minimum
    fraction of all tokens. A context is retained if its count times its Kullback-Leibler divergence
    from its suffix is at least ``min_divergence`` nats per stored next word. Stored word counts are
    reduced by ``discount`` and interpolated with the suffix distribution, which is weighted as
    ``suffix_weight`` observations. The remaining probability mass goes to all other words in
    proportion to the suffix distribution. The root uses additive smoothing, adding
    ``pseudo_count`` to every word and to a single unknown token.
    """

    max_depth: int = 4
    min_share: float = 0.0
    min_count: int = 3
    min_divergence: float = 4.0
    discount: float = 0.75
    suffix_weight: float = 2.0
    pseudo_count: float = 0.1

    def __post_init__(self):
        if not 0 <= self.discount < 1 <= self.min_count or self.max_depth < 0:
            raise ValueError(
                "Expected 0 <= discount < 1 <= min_count, and 0 <= max_depth."
            )
        if min(self.suffix_weight, self.pseudo_count) <= 0 or self.min_share < 0:
            raise ValueError(
                "Expected 0 < suffix_weight, 0 < pseudo_count, and 0 <= min_share."
            )


@dataclass(frozen=True)
class SuffixTree:
    """A probabilistic suffix tree fitted on a corpus of ``tokens`` tokens.

    ``states`` holds the ``key`` and ``length`` of each retained context, plus ``backoff``, the
    log10 backoff weight applied to words not stored for that context.

    ``weights`` holds each n-gram's per-occurrence contribution to a text's totals: ``known`` and
    ``root_score`` for unigrams, and ``gain``, the score adjustment relative to the root, which
    combines the n-gram's contributions as a context and as a stored next word.
    """

    settings: TreeSettings
    tokens: int
    root_total: float
    states: DataFrame
    weights: DataFrame

    def score(
        self,
        documents: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        head_rows: int = MAX_BROADCAST_ROWS,
    ) -> DataFrame:
        """Score each full text as its ASCII-lowercased words followed by an end token.

        Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
        probability under the unigram root) and ``score`` (under the full tree). Up to ``head_rows``
        of the most frequent weights are broadcast, and the rest are shuffle-joined by hash; this
        setting does not affect the scores.

        Null or empty text is scored as just the end token. Rows are scored independently, including
        duplicates and rows with null keys. Other columns are ignored. Empty input returns an empty
        DataFrame.
        """
        texts_df = documents.select(
            F.col(key).alias("id"), text_bytes(text).alias("text")
        )
        sums_df = sum_weights(
            texts_df, self.weights, self.settings.max_depth + 1, self.tokens, head_rows
        )
        num_known, root_score, gain = map(F.col, ["known", "root_score", "gain"])
        unknown_score = math.log10(self.settings.pseudo_count / self.root_total)
        base_score = root_score + (F.col("n_tokens") - num_known) * unknown_score
        return sums_df.select(
            F.col("id").alias(key),
            "n_tokens",
            num_known.cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + gain).alias("score"),
        )


def fit_suffix_tree(
    documents: DataFrame, text: str = "text", settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree using exact n-gram counts over all texts.

    Null text is treated as empty, and duplicate rows are each counted. Count and divergence
    thresholds are inclusive. With empty input, every token is unknown and has probability 1.
    """
    texts_df = documents.select(text_bytes(text).alias("text"))
    with scratch_tables(documents.sparkSession) as persist_temp:
        return _fit(
            persist_temp(
                encode_symbol_blocks(texts_df), "symbols", **LARGE_ROW_PARQUET_OPTIONS
            ),
            settings,
            persist_temp,
        )


def _fit(
    blocks: DataFrame, settings: TreeSettings, persist_temp: Callable
) -> SuffixTree:
    unigrams_df = persist_temp(count_words(blocks), "word-counts")
    is_token = F.col("key") != START
    totals = unigrams_df.filter(is_token).agg(F.sum("count"), F.count("*")).first()
    num_tokens, vocab_size = (value or 0 for value in totals)
    root_total = num_tokens + settings.pseudo_count * (vocab_size + 1)
    min_count = max(settings.min_count, settings.min_share * num_tokens)

    unigram_prob = (F.col("count") + settings.pseudo_count) / root_total
    unigrams_df = unigrams_df.withColumns(
        {"probability": unigram_prob, "gain": F.lit(0.0)}
    )
    level_df = unigrams_df.filter(F.col("count") >= min_count)
    entries_df = unigrams_df.filter(F.col("count") < min_count).withColumns(
        {"length": F.lit(1), "backoff": F.lit(None).cast("double")}
    )
    for length in range(1, settings.max_depth + 1):
        with scratch_tables(blocks.sparkSession) as persist_level_temp:
            ngram_parts = count_ngrams(
                blocks, length + 1, level_df, min_count, num_tokens
            )
            ngrams_df = reduce(
                DataFrame.unionByName,
                [persist_level_temp(part, "sequences") for part in ngram_parts],
            )
            expanded_df = persist_temp(
                _grow_level(ngrams_df, level_df, settings), "tree-level"
            )
        contexts_df = expanded_df.dropna(subset="context").select(
            "context.*", F.lit(length).alias("length")
        )
        entries_df = entries_df.unionByName(contexts_df, allowMissingColumns=True)
        level_df = expanded_df.dropna(subset="key").drop("context")

    highest_order_df = level_df.withColumn("length", F.lit(settings.max_depth + 1))
    is_unigram = is_token & (F.col("length") == 1)
    model_df = persist_as_parquet(
        entries_df.unionByName(highest_order_df, allowMissingColumns=True)
        .dropna("all", subset=["gain", "backoff"])
        .select(
            "key",
            "count",
            is_unigram.cast("byte").alias("known"),
            F.when(is_unigram, F.log10(unigram_prob))
            .otherwise(0.0)
            .alias("root_score"),
            (F.coalesce("gain", F.lit(0.0)) + F.coalesce("backoff", F.lit(0.0))).alias(
                "gain"
            ),
            "length",
            "backoff",
        ),
        "tree",
    )
    states_df = model_df.dropna(subset="backoff").select("key", "length", "backoff")
    return SuffixTree(
        settings, num_tokens, root_total, states_df, model_df.drop("length", "backoff")
    )


def _grow_level(
    ngrams: DataFrame, lower_order: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Build one tree level by testing each context against its suffix's final distribution.

    Returns the n-grams with the final ``probability`` of their last word. A stored word's ``gain``
    excludes the context's backoff weight, which is applied to every next word. Each ``lower_order``
    n-gram with a gain or backoff appears as the ``context`` of exactly one row. That row's ``key``
    is null if no next word meets the minimum count.
    """
    count, context_count, smoothed_prob, suffix_prob = map(
        F.col, ["count", "seen", "own", "inherited"]
    )
    suffix_weight = settings.suffix_weight
    backoff = F.col("backoff")
    # Force sort-merge joins: these tables are far larger in memory than as Parquet, so Spark must
    # not broadcast them.
    ngrams = ngrams.hint("merge")
    lower_order = lower_order.hint("merge")
    ngrams = ngrams.join(
        lower_order.selectExpr("key AS suffix", "probability AS inherited"), "suffix"
    )
    ngrams = (
        lower_order.selectExpr("key AS context", "count AS seen", "gain")
        .join(ngrams, "context", "left")
        .withColumn(
            "own",
            (count - settings.discount + suffix_weight * suffix_prob)
            / (context_count + suffix_weight),
        )
    )
    # Each window partition has one row per distinct next word, regardless of context frequency.
    context_window = Window.partitionBy("context")
    smoothed_mass, suffix_mass, stored_divergence, stored_count = (
        F.sum(term).over(context_window)
        for term in (
            smoothed_prob,
            suffix_prob,
            count * F.log(smoothed_prob / suffix_prob),
            count,
        )
    )
    ngrams = ngrams.withColumns(
        {
            "log_scale": F.log1p(-smoothed_mass) - F.log1p(-suffix_mass),
            "stored_divergence": stored_divergence,
            "others": context_count - stored_count,
            "needed": settings.min_divergence * F.count("key").over(context_window),
            "is_first": F.col("key").eqNullSafe(F.min("key").over(context_window)),
        }
    )
    is_retained = F.expr("stored_divergence + others * log_scale >= needed")
    context_struct = F.struct(
        F.col("context").alias("key"), context_count.alias("count"), "gain", backoff
    )
    has_weight = F.col("gain").isNotNull() | backoff.isNotNull()
    return ngrams.withColumn(
        "backoff", F.when(is_retained, F.col("log_scale") / math.log(10))
    ).select(
        "key",
        "count",
        F.when(F.col("is_first") & has_weight, context_struct).alias("context"),
        F.when(backoff.isNotNull(), smoothed_prob)
        .otherwise(suffix_prob)
        .alias("probability"),
        (F.log10(smoothed_prob / suffix_prob) - backoff).alias("gain"),
    )
