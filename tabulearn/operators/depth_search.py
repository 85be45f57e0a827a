"""Tune the depth of a tree or forest by cross-validation.

``CrossValidator`` fits one model per fold and depth. A shallow tree is a truncated deep tree, so
this module fits each fold once, at the maximum depth, and scores the model truncated to every depth
in one pass over the validation rows. This gives the same accuracies in far fewer passes.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.operators.labels import count_labels
from tabulearn.operators.splits import with_random_parts
from tabulearn.operators.training import NoTrainingRows, repartition_deterministically
from tabulearn.operators.tree_nodes import read_nodes
from tabulearn.operators.trees import TreeClassifier, TreeLearner
from tabulearn.runtime import MAX_CONCURRENT_STEPS, run_concurrently


@dataclass(frozen=True)
class DepthSearch:
    """Cross-validation results per depth, and the refitted best model.

    A fold with no training or validation rows has accuracy None and is excluded from the means.
    """

    fold_accuracies: Mapping[int, Sequence[float | None]]
    mean_accuracies: Mapping[int, float | None]
    best_depth: int
    best: TreeClassifier


def search_depth(
    learner: TreeLearner,
    train: DataFrame,
    key: str,
    depths: Sequence[int],
    folds: int,
    seed: int,
    concurrent_fits: int = MAX_CONCURRENT_STEPS,
) -> DepthSearch:
    """Cross-validate all depths on the same random folds, and refit the best on all of ``train``.

    Label indices, bins and trees are refitted within each fold. Ties go to the smaller depth.
    Spark ML caches the training rows of each running fit, so lowering ``concurrent_fits`` reduces
    memory and disk usage.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    depths = sorted(depths)
    examples = train.select(key, "label", *learner.features)
    examples = with_random_parts(examples, key, folds, "fold", seed)
    fold_label_counts = [Counter() for _ in range(folds)]
    for fold, label, count in count_labels(examples, ["fold"]):
        fold_label_counts[fold][label] = count
    label_counts = sum(fold_label_counts, Counter())
    examples = repartition_deterministically(examples, key, label_counts.total())
    max_depth_learner = learner.with_depth(depths[-1])

    def evaluate_fold(fold: int) -> Sequence[float | None]:
        in_fold = F.col("fold") == fold
        try:
            classifier = max_depth_learner.fit(
                examples.filter(~in_fold), label_counts - fold_label_counts[fold]
            )
        except NoTrainingRows:
            return [None] * len(depths)
        return accuracy_by_depth(classifier, examples.filter(in_fold), depths)

    fold_results = run_concurrently(
        train.sparkSession, evaluate_fold, range(folds), concurrent_fits
    )
    fold_accuracies = dict(zip(depths, zip(*fold_results, strict=True), strict=True))
    mean_accuracies = {
        depth: _mean_ignoring_none(values) for depth, values in fold_accuracies.items()
    }
    best_depth = max(depths, key=lambda depth: mean_accuracies[depth] or 0.0)
    best_classifier = learner.with_depth(best_depth).fit(examples, label_counts)
    return DepthSearch(fold_accuracies, mean_accuracies, best_depth, best_classifier)


def accuracy_by_depth(
    classifier: TreeClassifier, examples: DataFrame, depths: Sequence[int]
) -> Sequence[float | None]:
    """Return the accuracy of a fitted classifier with its trees truncated to each depth."""
    nodes = read_nodes(examples.sparkSession, classifier.model)
    truncated_models = [nodes.cut(depth) for depth in depths]
    labels = np.array(classifier.labels)

    def count_correct(batches):
        for batch in batches:
            features = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)
            truth = batch["label"].to_numpy(zero_copy_only=False)
            correct = [
                int((labels[model.predict(features)] == truth).sum())
                for model in truncated_models
            ]
            yield pa.record_batch({"correct": [correct], "total": [batch.num_rows]})

    counts = (
        classifier.prepare(examples)
        .select("label", vector_to_array(F.col("inputs")).alias("inputs"))
        .mapInArrow(count_correct, "correct array<bigint>, total bigint")
    )
    accuracies = [
        F.sum(F.col("correct")[i]) / F.sum("total") for i in range(len(depths))
    ]
    return list(counts.agg(*accuracies).first())


def _mean_ignoring_none(values: Sequence[float | None]) -> float | None:
    valid_values = [value for value in values if value is not None]
    return fmean(valid_values) if valid_values else None
