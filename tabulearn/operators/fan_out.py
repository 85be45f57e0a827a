"""Distributed cross-validation of a user-supplied single-node estimator on data of any size."""

import math
from collections.abc import Callable, Sequence
from itertools import islice, product
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.operators.splits import with_random_parts
from tabulearn.runtime import repartition_by_group_index

ROWS_PER_SHARD = 50_000


class SklearnEstimator(Protocol):
    """The subset of the scikit-learn estimator interface that this module requires."""

    def fit(self, features: np.ndarray, labels: np.ndarray, /) -> Any: ...

    def predict(self, features: np.ndarray, /) -> np.ndarray: ...


def cross_validate_by_shard(
    df: DataFrame,
    estimator_factory: Callable[[Any], SklearnEstimator],
    param_values: Sequence[Any],
    *,
    key: str,
    features: Sequence[str],
    label: str,
    folds: int = 4,
    min_shards: int = 1,
    rows_per_shard: int = ROWS_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate ``estimator_factory(value)`` for each parameter value within each shard.

    The estimator trains in memory, so rows are randomly sharded by their unique key, targeting
    ``rows_per_shard`` rows per shard. If there are fewer shards than cores, each shard is
    replicated across several tasks, which split its (fold, parameter) combinations. Every row is
    evaluated once per parameter value.

    Returns ``correct`` and ``total`` counts per ``shard``, ``fold`` and ``setting`` (the index into
    ``param_values``). A fold with no training data scores zero correct predictions.
    """
    num_shards = max(min_shards, math.ceil(df.count() / rows_per_shard))
    sharded_df = with_random_parts(
        df.select(key, label, *features), key, num_shards, "shard", seed
    )
    sharded_df = with_random_parts(sharded_df, key, folds, "fold", seed)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_replicas = max(1, min(num_cores // num_shards, folds * len(param_values)))
    first_task = F.col("shard") * num_replicas
    tasks_df = sharded_df.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + num_replicas - 1))
    )

    def evaluate_folds(table: pa.Table) -> pa.Table:
        table = table.sort_by(key)
        shard, replica = divmod(table["task"][0].as_py(), num_replicas)
        feature_matrix = np.column_stack([table[name].to_numpy() for name in features])
        labels = table[label].to_numpy()
        fold_ids = table["fold"].to_numpy()
        all_runs = product(np.unique(fold_ids), enumerate(param_values))
        results = []
        for fold, (param_index, param_value) in islice(
            all_runs, replica, None, num_replicas
        ):
            test_mask, correct = fold_ids == fold, 0
            if not test_mask.all():
                estimator = estimator_factory(param_value)
                estimator.fit(feature_matrix[~test_mask], labels[~test_mask])
                correct = np.sum(
                    estimator.predict(feature_matrix[test_mask]) == labels[test_mask]
                )
            results.append((shard, fold, param_index, correct, test_mask.sum()))
        columns = np.array(results, dtype=np.int32).reshape(-1, 5).T
        return pa.table(
            list(columns), names=["shard", "fold", "setting", "correct", "total"]
        )

    return (
        repartition_by_group_index(tasks_df, "task", num_shards * num_replicas)
        .groupBy("task")
        .applyInArrow(
            evaluate_folds, "shard int, fold int, setting int, correct int, total int"
        )
    )


def aggregate_accuracy(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the per-run ``correct`` and ``total`` counts and compute the pooled ``accuracy``."""
    correct, total = F.sum("correct"), F.sum("total")
    return results_df.groupBy(*by).agg(
        F.count("*").alias("runs"),
        correct.alias("correct"),
        total.alias("total"),
        F.try_divide(correct, total).alias("accuracy"),
    )
