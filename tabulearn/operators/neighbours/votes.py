"""Classification by the unweighted vote of the nearest neighbours."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.operators.neighbours.kdtree import nearest
from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)


def majority_vote(labels: Column) -> Column:
    """Return a struct with the most frequent ``label`` in an array and its ``votes``.

    Ties go to the smaller label. Returns null for an empty array.
    """
    vote_counts = F.transform(
        F.sort_array(F.array_distinct(labels), asc=False),
        lambda label, tie_breaker: F.struct(
            (F.size(labels) - F.size(F.array_remove(labels, label))).alias("votes"),
            tie_breaker.alias("smallness"),
            label.alias("label"),
        ),
    )
    return F.array_max(vote_counts)


def predict(df: DataFrame) -> DataFrame:
    """Replace ``neighbours`` with ``prediction`` and ``votes`` (null and 0 if it is empty)."""
    return (
        df.withColumn("winner", majority_vote(F.col("neighbours.label")))
        .withColumn("prediction", F.col("winner.label"))
        .withColumn("votes", F.coalesce("winner.votes", F.lit(0)))
        .drop("neighbours", "winner")
    )


def accuracy_by_k(
    df: DataFrame, label: str, k_values: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``correct``, ``total`` and ``accuracy`` per ``k`` from one search at the largest k.

    The k nearest neighbours are a prefix of any longer list. Queries are first grouped by true
    label and sequence of neighbour labels, so the vote is computed only once per distinct pattern.
    ``is_best`` marks the first k with the most correct predictions.
    """
    is_correct = F.transform(
        F.lit(list(k_values)),
        lambda k: majority_vote(F.slice("labels", 1, k))["label"] == F.col("truth"),
    )
    patterns_df = (
        df.groupBy(
            *by, F.col(label).alias("truth"), F.col("neighbours.label").alias("labels")
        )
        .count()
        .withColumn("is_right", is_correct)
    )
    total = F.zeroifnull(F.sum("count"))
    metrics = []
    for index, k in enumerate(k_values):
        correct = F.zeroifnull(F.sum(F.when(F.col("is_right")[index], F.col("count"))))
        metrics.append(
            F.struct(
                F.lit(k).alias("k"), correct.alias("correct"), total.alias("total")
            )
        )
    best_position = F.array_position(
        "lines.correct", F.array_max("lines.correct")
    ).cast("int")
    best_k = F.element_at("lines.k", best_position)
    return (
        patterns_df.groupBy(*by)
        .agg(F.array(*metrics).alias("lines"))
        .select(*by, F.inline("lines"), best_k.alias("best_k"))
        .withColumn("accuracy", F.try_divide("correct", "total"))
        .withColumn("is_best", F.col("k") == F.col("best_k"))
        .drop("best_k")
    )


class InMemoryNeighbours:
    """A single-machine k-NN classifier with the same voting, for ``cross_validate_by_shard``."""

    def __init__(self, k: int) -> None:
        self.k = k

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "InMemoryNeighbours":
        self._points = features.T.astype(float)
        self._classes, self._class_of_row = np.unique(labels, return_inverse=True)
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        matches = nearest(self._points, features.T.astype(float), self.k)
        votes = np.zeros((len(features), len(self._classes)), int)
        np.add.at(votes, (matches.queries, self._class_of_row[matches.candidates]), 1)
        return self._classes[votes.argmax(axis=1)]
