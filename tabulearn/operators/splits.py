"""Reproducible train/test splits, folds and shards.

Every assignment is a column computed from the row's unique key, so it does not depend on the
input's row order or file layout.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulearn.functions.draws import random_bits, random_fraction, random_bucket
from tabulearn.operators.ordering import add_row_numbers, values_at_ranks

TEST, TRAIN = "test", "train"


class Holdout(NamedTuple):
    test: DataFrame
    train: DataFrame


def separate_train_test(df: DataFrame) -> Holdout:
    """Return separate test and train DataFrames based on the ``split`` column."""
    return Holdout(
        df.filter(F.col("split") == TEST), df.filter(F.col("split") == TRAIN)
    )


def split_by_weights(
    df: DataFrame, key: str, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Assign each row to a named ``split`` with probability proportional to that split's weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"Weights must be non-negative and not all 0: {dict(weights)}")
    *boundaries, _ = accumulate(weight / total for weight in weights.values())
    random_value = random_fraction(key, seed, "split")
    return df.withColumn(
        "split", F.lit(list(weights))[_bucket_index(random_value, boundaries)]
    )


def split_randomly(df: DataFrame, key: str, test_share: float, seed: int) -> DataFrame:
    """Add a ``split`` column: ``test`` with probability ``test_share``, otherwise ``train``."""
    return split_by_weights(df, key, {TEST: test_share, TRAIN: 1 - test_share}, seed)


def split_exactly(
    df: DataFrame,
    key: str,
    test_share: float,
    seed: int,
    rounding: Callable[[Fraction], int] = math.floor,
    by: str | None = None,
) -> DataFrame:
    """Add ``split``, holding out exactly ``rounding(test_share * n)`` rows, overall or per shard.

    Each row gets a random sort key. The sort key of the last test row is the cutoff used to label
    every row, so the table is scanned but never sorted or shuffled.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def get_cutoff_rank(n: int) -> list[int]:
        test_count = rounding(Fraction(str(test_share)) * n)
        return [test_count] if test_count else []

    sort_key = random_bits(key, seed, "shuffle")
    cutoffs_by_group = values_at_ranks(df, sort_key, get_cutoff_rank, by)
    is_test = F.lit(False)
    for group, cutoffs in cutoffs_by_group.items():
        if cutoffs:
            is_test |= (sort_key <= cutoffs[0]) & (
                F.col(by).eqNullSafe(group) if by else F.lit(True)
            )
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def with_consecutive_parts(
    df: DataFrame, key: str, num_parts: int, output_col: str
) -> DataFrame:
    """Assign rows to equal-sized folds or shards, numbered from 0, in order of an integer key.

    The first ``n % num_parts`` parts get one extra row. Only the first key of each part is looked
    up, so the rows are not shuffled.
    """
    _validate_part_count(num_parts)

    def get_boundary_ranks(n: int) -> list[int]:
        part_size, remainder = divmod(n, num_parts)
        return [
            part * part_size + min(part, remainder) + 1
            for part in range(1, min(num_parts, n))
        ]

    boundary_keys = values_at_ranks(df, F.col(key), get_boundary_ranks).get(None, [])
    return df.withColumn(output_col, _bucket_index(F.col(key), boundary_keys))


def with_random_parts(
    df: DataFrame, key: str, num_parts: int, output_col: str, seed: int
) -> DataFrame:
    """Assign each row to one of ``num_parts`` folds or shards, independently and uniformly."""
    return df.withColumn(
        output_col, random_bucket(key, num_parts, seed, purpose=output_col)
    )


def range_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add a range-based ``shard`` and ``place``, the row's 1-based position within the shard.

    The result is sorted by key, so each shard's rows are contiguous.
    """
    _validate_part_count(num_shards)
    numbered_df, row_count = add_row_numbers(df, [key], "_row")
    shard_size, remainder = divmod(row_count, num_shards)
    offsets = [
        shard * shard_size + min(shard, remainder) for shard in range(num_shards)
    ]
    return (
        numbered_df.withColumn("shard", _bucket_index(F.col("_row"), offsets[1:]))
        .withColumn("place", F.col("_row") - F.lit(offsets)[F.col("shard")] + 1)
        .drop("_row")
    )


def repartition_by_shard(df: DataFrame, key: str) -> DataFrame:
    """Range-partition so each ``shard`` spans adjacent partitions in proportion to its size."""
    return df.repartitionByRange("shard", key).sortWithinPartitions("shard", key)


def count_labels_per_shard(df: DataFrame, label_col: str, num_shards: int) -> DataFrame:
    """Count rows per label and shard (``label_rows``, including 0) and per shard (``shard_rows``)."""
    shard_counts = F.array(
        *[F.count_if(F.col("shard") == shard) for shard in range(num_shards)]
    )
    return (
        df.groupBy(label_col)
        .agg(shard_counts.alias("per_shard"))
        .select(label_col, F.posexplode("per_shard").alias("shard", "label_rows"))
        .withColumn("shard_rows", F.sum("label_rows").over(Window.partitionBy("shard")))
    )


def _bucket_index(value: Column, boundaries: list) -> Column:
    """Return the number of ascending ``boundaries`` that are less than or equal to ``value``."""
    if not boundaries:
        return F.lit(0)
    bucket = F.when(value < boundaries[0], 0)
    for index, boundary in enumerate(boundaries[1:], start=1):
        bucket = bucket.when(value < boundary, index)
    return bucket.otherwise(len(boundaries))


def _validate_part_count(num_parts: int) -> None:
    if num_parts < 1:
        raise ValueError(f"At least one fold or shard is needed, not {num_parts}")
