"""Array representation of a fitted tree or forest, used for model explanation and pruning.

The node count is bounded by tree depth, regardless of the size of the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabulearn.runtime import new_scratch_path, register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class TreeNodes:
    """Node arrays, concatenated by tree with each tree in pre-order. Values <= ``threshold`` go to
    the ``left`` child; ``class_weights`` holds the training weight of each class at the node.
    """

    roots: np.ndarray
    is_leaf: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    class_weights: np.ndarray

    def splits_by_level(self) -> Iterator[np.ndarray]:
        """Yield the indices of the internal nodes at each depth, starting from the roots."""
        nodes = self.roots
        while len(nodes := nodes[~self.is_leaf[nodes]]):
            yield nodes
            nodes = np.concatenate([self.left[nodes], self.right[nodes]])

    def cut(self, max_depth: int) -> "TreeNodes":
        """Prune the trees to match the result of the same fit with a smaller ``max_depth``.

        Trees grow greedily from the root, so the upper levels do not depend on the limit. As in
        training, sibling leaves that predict the same class are merged.
        """
        levels = list(self.splits_by_level())
        is_leaf = self.is_leaf.copy()
        predicted = self.class_weights.argmax(axis=1)
        for nodes in levels[max_depth:]:
            is_leaf[nodes] = True
        for nodes in reversed(levels[:max_depth]):
            left, right = self.left[nodes], self.right[nodes]
            is_leaf[nodes] = (
                is_leaf[left] & is_leaf[right] & (predicted[left] == predicted[right])
            )
        return replace(self, is_leaf=is_leaf)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the class with the highest summed leaf probability for each row of ``features``."""
        probabilities = self.class_weights / self.class_weights.sum(
            axis=1, keepdims=True
        ).clip(min=1)
        votes = np.zeros((len(features), probabilities.shape[1]))
        for root in self.roots:
            node_by_row = np.full(len(features), root)
            active_rows = np.arange(len(features))
            while len(
                active_rows := active_rows[~self.is_leaf[node_by_row[active_rows]]]
            ):
                nodes = node_by_row[active_rows]
                goes_left = (
                    features[active_rows, self.feature[nodes]] <= self.threshold[nodes]
                )
                node_by_row[active_rows] = np.where(
                    goes_left, self.left[nodes], self.right[nodes]
                )
            votes += probabilities[node_by_row]
        return votes.argmax(axis=1)

    def boxes(self, num_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive lower and inclusive upper feature bounds of each node."""
        lower = np.full((len(self.left), num_features), -np.inf)
        upper = -lower
        for nodes in self.splits_by_level():
            for children in (self.left[nodes], self.right[nodes]):
                lower[children], upper[children] = lower[nodes], upper[nodes]
            np.minimum.at(
                upper, (self.left[nodes], self.feature[nodes]), self.threshold[nodes]
            )
            np.maximum.at(
                lower, (self.right[nodes], self.feature[nodes]), self.threshold[nodes]
            )
        return lower, upper


def read_nodes(spark: SparkSession, model: MLWritable) -> TreeNodes:
    """Read the nodes of a model trained on continuous features.

    The model is saved first because PySpark only exposes its nodes in the saved data.
    """
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data")
    if "nodeData" in nodes_df.columns:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        nodes_df = nodes_df.withColumn("treeID", F.lit(0))
    table = (
        nodes_df.withColumn("feature", F.col("split.featureIndex"))
        .withColumn("threshold", F.get("split.leftCategoriesOrThreshold", 0))
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    node_ids, left, right, feature, threshold, class_weights = (
        table[name].to_numpy()
        for name in (
            "id",
            "leftChild",
            "rightChild",
            "feature",
            "threshold",
            "impurityStats",
        )
    )
    tree_offsets = np.arange(len(node_ids)) - node_ids
    return TreeNodes(
        roots=np.flatnonzero(node_ids == 0),
        is_leaf=left < 0,
        left=tree_offsets + left,
        right=tree_offsets + right,
        feature=feature,
        threshold=threshold,
        class_weights=np.stack(class_weights),
    )
