"""Word lists, word counts and corpus statistics for a DataFrame with a ``text`` column.

Counts always use map-side partial aggregation, so each task shuffles at most one row per word and
group, even when the words or groups are heavily skewed.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulearn.functions.dates import month_start, format_month
from tabulearn.functions.text import (
    TOKEN_OUTCOMES,
    extract_candidate_words,
    classify_token,
    tokenize,
)
from tabulearn.operators.stop_words import StopWords
from tabulearn.runtime import create_local_table

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# The error of a frequent-items sketch that tracks m items is at most this factor * total / m.
FREQUENT_ITEMS_ERROR_FACTOR = 3.5
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
SKETCH_MERGE_GROUPS = 512
_DEFAULT_PATTERN = {"counts": None}


def with_words(documents: DataFrame, stop_words: StopWords) -> DataFrame:
    """Replace ``text`` with a ``words`` array of filtered tokens, keeping order and duplicates."""
    candidates = documents.withColumn(
        "words", extract_candidate_words(F.col("text"))
    ).drop("text")
    return stop_words.remove_from_lists(candidates)


def occurrences(
    documents: DataFrame, stop_words: StopWords, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``word`` occurrence after token filtering, with the ``keep`` columns."""
    word = F.explode(extract_candidate_words(F.col("text"))).alias("word")
    return stop_words.remove_rows(documents.select(*keep, word))


def word_counts(documents: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return the ``counts`` of each ``word`` that passes the token filters."""
    return count_words_by_pattern(documents, stop_words, _DEFAULT_PATTERN)


def count_words_by_pattern(
    documents: DataFrame, stop_words: StopWords, separators: Mapping[str, str | None]
) -> DataFrame:
    """Count each retained ``word`` under several tokenization patterns in one scan of the text.

    ``separators`` maps each output count column to the separator pattern passed to ``tokenize``.
    """
    # Spark would push a filter on the outcome alone below the aggregation and run it per occurrence.
    total_if_kept = F.when(
        F.col("outcome") == "kept", reduce(operator.add, map(F.col, separators))
    )
    return (
        _count_tokens(documents, stop_words, separators)
        .filter(total_if_kept > 0)
        .drop("outcome")
    )


def count_words_in_lists(word_lists: DataFrame) -> DataFrame:
    """Return the ``counts`` of each ``word`` in the ``words`` array column."""
    # A plain explode would make Spark evaluate each array twice, once to filter out empty ones.
    counts_df = (
        word_lists.select(F.explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(F.count("word").alias("counts"))
    )
    return counts_df.filter(F.col("counts") > 0)


def top_words(
    documents: DataFrame, stop_words: StopWords, by: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` most frequent words per group, breaking ties alphabetically.

    Spark keeps only the first ``top_n`` rows per group and task before the window shuffle, so a
    single task never receives the full vocabulary of a large group.
    """
    counts_df = occurrences(documents, stop_words, [by]).groupBy(by, "word").count()
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("count"), "word"))
    ranked = counts_df.select(
        by, rank.alias("place"), "word", F.col("count").alias("counts")
    )
    return ranked.filter(F.col("place") <= top_n)


def word_totals(
    documents: DataFrame, stop_words: StopWords, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``documents``, ``total_words`` and ``distinct_words`` in one scan of the text."""
    # Each document has exactly one row whose position is 0 or null.
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    per_word = (
        documents.select(
            *by,
            F.posexplode_outer(extract_candidate_words(F.col("text"))).alias(
                "position", "word"
            )
        )
        .groupBy(*by, "word")
        .agg(
            F.count_if(is_first_row).alias("documents"), F.count("word").alias("counts")
        )
    )
    counts_if_kept = F.when(
        F.col("word").isNotNull() & ~F.col("is_stop_word"), F.col("counts")
    )
    return (
        stop_words.flag(per_word)
        .groupBy(*by)
        .agg(
            F.sum("documents").alias("documents"),
            F.sum(counts_if_kept).alias("total_words"),
            F.count(counts_if_kept).alias("distinct_words"),
        )
        .fillna(0, ["documents", "total_words"])
    )


def removal_report(documents: DataFrame, stop_words: StopWords) -> DataFrame:
    """Report token counts, with one row per removal rule and one for the retained words."""
    outcome_structs = []
    for outcome in TOKEN_OUTCOMES:
        counts = F.when(F.col("outcome") == outcome, F.col("counts"))
        token_total = F.coalesce(F.sum(counts), F.lit(0))
        outcome_structs.append(
            F.struct(
                F.lit(outcome).alias("outcome"),
                token_total.alias("tokens"),
                F.count(counts).alias("distinct_tokens"),
                F.try_divide(token_total, F.sum("counts")).alias("share"),
            )
        )
    counts_df = _count_tokens(documents, stop_words, _DEFAULT_PATTERN)
    return counts_df.agg(F.array(*outcome_structs).alias("lines")).select(
        F.inline("lines")
    )


def estimate_monthly_vocabulary(
    documents: DataFrame, stop_words: StopWords, timestamp: str
) -> DataFrame:
    """Estimate the number of distinct words per month and overall (period ``all``).

    Only fixed-size HyperLogLog sketches are shuffled. The overall estimate merges the monthly
    sketches with the sketch of undated documents, so the text is scanned once.
    """
    with_month = documents.withColumn("month", month_start(F.col(timestamp)))
    monthly_sketches = (
        occurrences(with_month, stop_words, ["month"])
        .groupBy("month")
        .agg(
            F.count("*").alias("words"),
            F.hll_sketch_agg("word", HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    periods = F.array_compact(F.array(format_month(F.col("month")), F.lit("all")))
    default_total = create_local_table(
        documents.sparkSession,
        [("all", 0, None)],
        "period string, words bigint, sketch binary",
    )
    return (
        monthly_sketches.select(F.explode(periods).alias("period"), "words", "sketch")
        .unionByName(default_total)
        .groupBy("period")
        .agg(
            F.sum("words").alias("total_words"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_words"
            ),
        )
    )


def estimate_frequent_words(
    documents: DataFrame, stop_words: StopWords, min_share: float = 0.001
) -> DataFrame:
    """Return all words with relative frequency >= ``min_share``, and none below ``min_share / 2``.

    Uses a fixed-size frequent-items sketch instead of counting the full vocabulary. The error of
    each estimate is at most ``min_share / 4`` times the total word count.
    """
    tolerance = min_share / 4
    max_items_tracked = F.lit(math.ceil(FREQUENT_ITEMS_ERROR_FACTOR / tolerance))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketches = (
        occurrences(documents, stop_words)
        .groupBy((F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.call_function("approx_top_k_accumulate", "word", max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("words"),
        )
    )
    # Combining sketches fails on empty input. Grouping by a constant returns no rows instead.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("words").alias("total_words"),
    )
    estimates = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return merged.select(
        F.inline(estimates).alias("word", "estimated_count"), "total_words"
    ).filter(F.col("estimated_count") >= F.col("total_words") * (min_share - tolerance))


def _count_tokens(
    documents: DataFrame, stop_words: StopWords, separators: Mapping[str, str | None]
) -> DataFrame:
    """Count tokens before classifying them, so the removal rules run once per distinct token."""
    token_arrays = F.array(
        *[tokenize(F.col("text"), pattern) for pattern in separators.values()]
    )
    tokens = documents.select(F.posexplode(token_arrays).alias("way", "tokens")).select(
        "way", F.explode("tokens").alias("word")
    )
    counts = [
        F.count_if(F.col("way") == i).alias(name) for i, name in enumerate(separators)
    ]
    outcome = classify_token(F.col("word"), F.col("is_stop_word"))
    flagged = stop_words.flag(tokens.groupBy("word").agg(*counts))
    return flagged.select("word", *separators, outcome.alias("outcome"))
