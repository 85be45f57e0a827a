"""Jobs that split datasets into training and test sets, folds and shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.artifacts import save_artifacts
from tabulearn.operators import splits
from tabulearn.runtime import materialize
from tabulearn.sources.tables import read_flowers, read_specimens


def weighted_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.25,
    seed: int = 0,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Assign each flower to the test set with probability ``test_share``, reproducibly across runs.

    Artifacts: separate ``test`` and ``train`` tables with all columns.
    """
    flowers = splits.split_randomly(
        read_flowers(spark, data_dir), "flower_id", test_share, seed
    )
    if artifact_dir:
        save_artifacts(artifact_dir, **splits.separate_train_test(flowers)._asdict())
    return flowers.select("flower_id", "label", "split")


def exact_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.3,
    seed: int = 0,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Randomly hold out an exact fraction of the specimens, rounding the test set size down.

    Artifacts: separate ``test`` and ``train`` tables with all columns.
    """
    specimens = read_specimens(spark, data_dir)
    specimens = splits.split_exactly(specimens, "specimen_id", test_share, seed)
    if artifact_dir:
        save_artifacts(artifact_dir, **splits.separate_train_test(specimens)._asdict())
    return specimens.select("specimen_id", "target", "split")


def kfold_assign(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Assign every flower to one of several consecutive, unshuffled folds."""
    flowers = read_flowers(spark, data_dir).select("flower_id")
    return splits.with_consecutive_parts(flowers, "flower_id", folds, "fold")


def range_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Range-partition the specimens by id into equal-sized shards and number the rows in each."""
    specimens = read_specimens(spark, data_dir).select("specimen_id")
    return splits.range_shards(specimens, "specimen_id", shards)


def random_shards(
    spark: SparkSession, data_dir: str, shards: int = 5, seed: int = 0
) -> DataFrame:
    """Assign the specimens to random shards so that each has a representative class distribution."""
    specimens = read_specimens(spark, data_dir).select("specimen_id", "target")
    sharded = splits.with_random_parts(specimens, "specimen_id", shards, "shard", seed)
    return splits.repartition_by_shard(sharded, "specimen_id")


def shard_profile(
    spark: SparkSession,
    data_dir: str,
    consecutive: int = 8,
    random: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compare shard sizes and class distributions between range and random sharding."""
    labelled = read_specimens(spark, data_dir).filter(F.col("target").isNotNull())
    specimens = materialize(labelled.select("specimen_id", "target"))
    range_sharded = splits.with_consecutive_parts(
        specimens, "specimen_id", consecutive, "shard"
    )
    random_sharded = splits.with_random_parts(
        specimens, "specimen_id", random, "shard", seed
    )

    def profile_shards(layout: str, sharded: DataFrame, shards: int) -> DataFrame:
        return splits.count_labels_per_shard(sharded, "target", shards).select(
            F.lit(layout).alias("layout"),
            "shard",
            "target",
            F.col("label_rows").alias("target_rows"),
            "shard_rows",
        )

    return profile_shards("range", range_sharded, consecutive).unionByName(
        profile_shards("random", random_sharded, random)
    )


# DuckDB reference queries, used by the tests to verify job output.

CONSECUTIVE_FOLDS_SQL = """
SELECT flower_id, (ntile(10) OVER (ORDER BY flower_id) - 1)::INT AS fold FROM flowers
"""

RANGE_SHARDS_SQL = """
SELECT specimen_id, shard, row_number() OVER (PARTITION BY shard ORDER BY specimen_id) AS place
FROM (SELECT specimen_id, (ntile(8) OVER (ORDER BY specimen_id) - 1)::INT AS shard FROM specimens)
"""
