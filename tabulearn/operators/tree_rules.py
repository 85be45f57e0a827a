"""Extract decision rules from trees and forests, and count the rows each rule covers."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.operators.tree_nodes import read_nodes
from tabulearn.operators.trees import TreeClassifier


def leaves(spark: SparkSession, classifier: TreeClassifier) -> DataFrame:
    """Return one row per ``tree`` and ``leaf``, with exclusive ``lower_bounds`` and inclusive
    ``upper_bounds`` on its inputs. Leaf IDs match those from ``TreeClassifier.classify``.
    """
    nodes = read_nodes(spark, classifier.model)
    lower, upper = nodes.boxes(classifier.model.numFeatures)
    leaf_nodes = np.flatnonzero(nodes.is_leaf)
    tree_ids = np.searchsorted(nodes.roots, leaf_nodes, side="right") - 1
    leaf_ids = np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
    predicted_class = nodes.class_weights[leaf_nodes].argmax(axis=1)
    return spark.createDataFrame(
        pa.table(
            {
                "tree": tree_ids.astype(np.int32),
                "leaf": leaf_ids.astype(np.int32),
                "lower_bounds": list(lower[leaf_nodes]),
                "upper_bounds": list(upper[leaf_nodes]),
                "predicted_label": np.array(classifier.labels)[predicted_class],
            }
        )
    )


def compute_leaf_coverage(classifier: TreeClassifier, df: DataFrame) -> DataFrame:
    """Return each leaf with its ``covered_rows`` and ``correct_rows`` counts."""
    is_forest = isinstance(classifier.model, RandomForestClassificationModel)
    leaf_per_tree = vector_to_array(F.col("leaf")) if is_forest else F.array("leaf")
    label_counts_df = (
        classifier.classify(df)
        .select(
            "label",
            F.posexplode(leaf_per_tree.cast("array<int>")).alias("tree", "leaf"),
        )
        .groupBy("tree", "leaf", "label")
        .count()
        .groupBy("tree", "leaf")
        .agg(
            F.sum("count").alias("covered_rows"),
            F.collect_list(F.struct("label", "count")).alias("per_label"),
        )
    )
    correct_counts = F.filter(
        "per_label", lambda entry: entry["label"] == F.col("predicted_label")
    )
    return (
        leaves(df.sparkSession, classifier)
        .join(label_counts_df, ["tree", "leaf"], "left")
        .withColumn("correct_rows", F.get(correct_counts, 0)["count"])
        .drop("per_label")
        .fillna(0, ["covered_rows", "correct_rows"])
    )


def format_rule(feature_names: Sequence[str]) -> Column:
    """Format a leaf's bounds as a rule, e.g. ``Sepal Width > 0.1 and Petal Length <= -0.3``."""
    conditions = []
    for index, name in enumerate(feature_names):
        lower = F.col("lower_bounds")[index]
        upper = F.col("upper_bounds")[index]
        conditions += [
            F.when(
                lower > -math.inf, F.concat(F.lit(f"{name} > "), lower.cast("string"))
            ),
            F.when(
                upper < math.inf, F.concat(F.lit(f"{name} <= "), upper.cast("string"))
            ),
        ]
    return F.coalesce(
        F.nullif(F.concat_ws(" and ", *conditions), F.lit("")), F.lit("always")
    )
