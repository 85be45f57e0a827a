"""High-dimensional sparse vectors in coordinate (COO) format: a table of (key, idx, val) entries.

Only stored entries are processed, so the cost does not depend on the size of the vectors.
"""

import math
import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.functions.vectors import is_finite
from tabulearn.operators.joins import salted_join

# Maximum vector size for which a table with one value per index is broadcast.
MAX_BROADCAST_SIZE = 1_000_000
_DIGIT_BITS = 26
# Below this digit position, the place value of the second digit would underflow a double.
_MIN_LEADING_DIGIT_POSITION = -40


def sum_entries(entries: DataFrame, key: str, size: int) -> DataFrame:
    """Sum the valid entries into one row per vector and index.

    The sum is order-independent, and entries that cancel give exactly 0. Each value is split into
    digits of ``_DIGIT_BITS`` bits, at digit positions shared by all values. A double can sum up to
    2**26 such digits without rounding, so tasks can add them in any order. The digit sums for each
    index are then added from most to least significant. An initial scan of the values determines
    which digit positions are in use; typically there are four.
    """
    cleaned_df = _zero_invalid_entries(entries, key, size)
    value = F.col("val")
    magnitude = F.nullif(F.abs(value), F.lit(0.0))
    min_abs, max_abs = cleaned_df.agg(F.min(magnitude), F.max(magnitude)).first()
    digit_positions = range(
        _leading_digit_position(max_abs or 1.0),
        _leading_digit_position(min_abs or 1.0) - 2,
        -1,
    )
    remainders = [
        value,
        *[value % 2.0 ** (_DIGIT_BITS * pos) for pos in digit_positions],
        F.lit(0.0),
    ]
    digit_sums = [F.sum(higher - lower) for higher, lower in pairwise(remainders)]
    return cleaned_df.groupBy(key, "idx").agg(
        reduce(operator.add, digit_sums).alias("val")
    )


def collect_entries(summed_df: DataFrame, key: str, size: int) -> DataFrame:
    """Collect summed entries into (key, size, indices, vals), dropping zeros.

    Indices are unique within a vector, so an array never has more than ``size`` elements.
    """
    entry = F.when(F.col("val") != 0, F.struct("idx", "val"))
    vectors_df = summed_df.groupBy(key).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return vectors_df.select(
        key,
        F.lit(size).alias("size"),
        F.col("entries.idx").alias("indices"),
        F.col("entries.val").alias("vals"),
    )


def dot_products(
    entries: DataFrame,
    key: str,
    size: int,
    max_broadcast_size: int = MAX_BROADCAST_SIZE,
) -> DataFrame:
    """Compute each vector's ``self_dot``, ``norm`` and ``total_dot`` with the sum of all vectors."""
    summed_df = sum_entries(entries, key, size)
    totals_df = (
        _zero_invalid_entries(entries, key, size)
        .groupBy("idx")
        .agg(F.sum("val").alias("total"))
    )
    if size <= max_broadcast_size:
        joined_df = summed_df.join(F.broadcast(totals_df), "idx")
    else:
        joined_df = salted_join(summed_df, totals_df, "idx")
    self_dot = F.sum(F.col("val") * F.col("val"))
    return joined_df.groupBy(key).agg(
        self_dot.alias("self_dot"),
        F.sqrt(self_dot).alias("norm"),
        F.sum(F.col("val") * F.col("total")).alias("total_dot"),
    )


def describe_positions(entries: DataFrame, key: str, size: int) -> DataFrame:
    """Compute statistics across all vectors for each index in use, from unaggregated entries.

    Implicit zeros are never materialized. They are treated as a separate group with mean and
    variance 0, which is pooled with the non-zero values.
    """
    nonzero_stats_df = (
        sum_entries(entries, key, size)
        .filter(F.col("val") != 0)
        .groupBy("idx")
        .agg(
            F.count("*").alias("nonzero_count"),
            F.avg("val").alias("mean"),
            F.var_pop("val").alias("variance"),
            F.min("val").alias("least"),
            F.max("val").alias("greatest"),
        )
        .withColumn("vectors", entries.agg(F.count_distinct(key)).scalar())
    )
    count = F.col("nonzero_count")
    mean = F.col("mean")
    num_vectors = F.col("vectors")
    squared_deviations = count * (
        F.col("variance") + mean * mean * (num_vectors - count) / num_vectors
    )
    implicit_zero = F.when(count < num_vectors, 0.0)
    return nonzero_stats_df.select(
        "idx",
        "nonzero_count",
        (mean * count / num_vectors).alias("mean"),
        F.sqrt(F.try_divide(squared_deviations, num_vectors - 1)).alias("stddev"),
        F.least("least", implicit_zero).alias("min_value"),
        F.greatest("greatest", implicit_zero).alias("max_value"),
    )


def _leading_digit_position(magnitude: float) -> int:
    return max(
        (math.frexp(magnitude)[1] - 1) // _DIGIT_BITS, _MIN_LEADING_DIGIT_POSITION
    )


def _zero_invalid_entries(entries: DataFrame, key: str, size: int) -> DataFrame:
    """Replace entries that have an out-of-range index or a non-finite value with 0 at index 0.

    This does not affect sums, and preserves vectors that have no valid entries.
    """
    is_valid = F.col("idx").between(0, size - 1) & is_finite(F.col("val"))
    cleaned_cols = [
        F.when(is_valid, F.col(name)).otherwise(0).alias(name)
        for name in ("idx", "val")
    ]
    return entries.select(key, *cleaned_cols)
