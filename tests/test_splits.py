import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulearn.operators import splits as operators
from tabulearn.plans import splits
from tests.compare import assert_same_rows, assert_share, query


def _get_subsets(pdf, key, label):
    """Return the full table, one subset per label, and one subset per key decile."""
    sorted_pdf = pdf.sort_values(key)
    decile = np.arange(len(sorted_pdf)) * 10 // len(sorted_pdf)
    by_label = sorted_pdf.groupby(label, dropna=False)
    by_decile = sorted_pdf.groupby(decile)
    return [
        sorted_pdf,
        *(subset for _, subset in by_label),
        *(subset for _, subset in by_decile),
    ]


@pytest.mark.parametrize(
    "job",
    [
        splits.weighted_split,
        splits.exact_split,
        splits.random_shards,
        splits.shard_profile,
    ],
    ids=lambda job: job.__name__,
)
def test_random_assignments_are_independent_of_file_layout(
    spark, sample_dir, reordered_dir, job
):
    assert_same_rows(
        job(spark, reordered_dir).collect(), job(spark, sample_dir).collect()
    )


def test_weighted_split_is_unbiased_and_separates_into_train_and_test(
    spark, sample_dir
):
    split_df = splits.weighted_split(spark, sample_dir)
    for subset in _get_subsets(split_df.toPandas(), "flower_id", "label"):
        assert_share(subset.split == "test", 0.25, 2.5)
    test_ids, train_ids = (
        list(df.toPandas().flower_id) for df in operators.separate_train_test(split_df)
    )
    assert sorted(test_ids + train_ids) == sorted(
        query(sample_dir, "FROM flowers").flower_id
    )


def test_split_by_weights_supports_any_number_of_splits(spark):
    weights = {"fit": 6, "none": 0, "validate": 3, "test": 1}
    assignments = (
        operators.split_by_weights(spark.range(20_000), "id", weights, seed=3)
        .toPandas()
        .split
    )
    for name, weight in weights.items():
        assert_share(assignments == name, weight / 10, 2 if weight else 0)


def test_random_assignments_are_independent_across_seeds_and_columns(spark):
    df = operators.split_randomly(spark.range(40_000), "id", 0.5, seed=0)
    df = operators.split_randomly(
        df.withColumnRenamed("split", "first"), "id", 0.5, seed=1
    )
    for column in ("shard", "fold"):
        df = operators.with_random_parts(df, "id", 2, column, seed=0)
    combination_counts = (
        df.groupBy("first", "split", "shard", "fold").count().toPandas()["count"]
    )
    assert combination_counts.tolist() == pytest.approx([2500] * 16, abs=250)


def test_exact_split_has_exact_size_and_is_unbiased(spark, sample_dir):
    result = splits.exact_split(spark, sample_dir).toPandas()
    assert (result.split == "test").sum() == 3 * len(result) // 10
    for subset in _get_subsets(result, "specimen_id", "target"):
        assert_share(subset.split == "test", 0.3, 2.5)


@pytest.mark.parametrize(
    ("rows", "share", "rounding", "held_out"),
    [
        (0, 0.3, math.floor, 0),
        (3, 0.3, math.floor, 0),
        (3, 0.25, math.ceil, 1),
        (100, 0.29, math.floor, 29),
        (100, 0.07, math.ceil, 7),
        (5, 1, math.floor, 5),
    ],
)
def test_exact_split_sizes(spark, rows, share, rounding, held_out):
    split_df = operators.split_exactly(spark.range(rows), "id", share, 0, rounding)
    assert operators.separate_train_test(split_df).test.count() == held_out


def test_exact_split_within_each_shard(spark):
    sharded_df = spark.range(1001).withColumn(
        "shard", F.least(F.col("id") % 10, F.lit(2))
    )
    split_df = operators.split_exactly(sharded_df, "id", 0.25, 0, math.ceil, by="shard")
    test_counts_df = (
        operators.separate_train_test(split_df).test.groupBy("shard").count()
    )
    assert dict(test_counts_df.collect()) == {0: 26, 1: 25, 2: 200}


def test_trailing_folds_and_shards_are_empty_with_too_few_rows(spark):
    df = spark.range(0, 30, 10)
    folds_df = operators.with_consecutive_parts(df, "id", 10, "fold")
    assert folds_df.collect() == [(0, 0), (10, 1), (20, 2)]
    assert operators.range_shards(df, "id", 8).collect() == [
        (0, 0, 1),
        (10, 1, 1),
        (20, 2, 1),
    ]


def test_random_shards_are_uniformly_distributed(spark, sample_dir):
    result = splits.random_shards(spark, sample_dir).toPandas()
    for subset in _get_subsets(result, "specimen_id", "target"):
        for shard in range(5):
            assert_share(subset.shard == shard, 0.2, 2)


@pytest.mark.parametrize("job", [splits.random_shards, splits.range_shards])
def test_output_is_sorted_by_shard(spark, sample_dir, as_if_large, job):
    assert job(spark, sample_dir).toPandas().shard.is_monotonic_increasing


def test_shard_profile_lists_every_shard_and_target(spark, filled_dir):
    targets = query(
        filled_dir, "FROM specimens WHERE target NOTNULL ORDER BY specimen_id"
    ).target
    targets = targets.to_numpy()
    range_shards = np.array_split(targets, 8)
    profile = splits.shard_profile(spark, filled_dir).toPandas()
    assert len(profile) == (8 + 5) * 3
    shard_totals = profile.groupby(["layout", "shard"]).target_rows.transform("sum")
    assert profile.shard_rows.equals(shard_totals)
    for (layout, target), group in profile.sort_values("shard").groupby(
        ["layout", "target"]
    ):
        total = (targets == target).sum()
        assert group.target_rows.sum() == total
        if layout == "range":
            assert list(group.target_rows) == [
                (shard == target).sum() for shard in range_shards
            ]
        else:
            assert list(group.target_rows) == pytest.approx(
                [total / 5] * 5, abs=2 * total**0.5
            )
