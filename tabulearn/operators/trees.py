"""Decision tree and random forest pipelines, including label indexing and feature stages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import PolynomialExpansion, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.operators.features import make_vector_assembler
from tabulearn.operators.labels import (
    LABEL_INDEX_COLUMN,
    order_labels_by_frequency,
    count_labels,
    with_label_index,
)
from tabulearn.operators.training import NoTrainingRows

type TreeModel = DecisionTreeClassificationModel | RandomForestClassificationModel

_SHARED_PARAMS = {
    "featuresCol": "inputs",
    "labelCol": LABEL_INDEX_COLUMN,
    "leafCol": "leaf",
    "impurity": "gini",
    # Cache each row's node ID to avoid sending the trees to executors and traversing them per level.
    "cacheNodeIds": True,
}


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted pipeline: a label indexer, feature stages, and a tree or forest.

    ``pipeline`` is a standard ``PipelineModel`` and can be saved with ``pipeline.save(path)``.
    """

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "TreeClassifier":
        return cls(PipelineModel.load(path))

    @property
    def labels(self) -> list[float]:
        """The training labels, ordered by class index."""
        return [float(label) for label in self.pipeline.stages[0].labels]

    @property
    def model(self) -> TreeModel:
        return self.pipeline.stages[-1]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the feature stages to add the ``inputs`` feature vector."""
        return PipelineModel(self.pipeline.stages[1:-1]).transform(df)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and one ``leaf`` ID per tree. No label column is required."""
        label = F.lit(self.labels)[F.col("prediction").cast("int")]
        return self.model.transform(self.prepare(df)).withColumn(
            "predicted_label", label
        )

    def shares_of(self, labels: Sequence[float]) -> Column:
        """Return the probabilities of ``labels`` for classified rows, with 0 for unseen labels."""
        probabilities = vector_to_array(F.col("probability"))
        known_labels = self.labels
        return F.array(
            *[
                (
                    probabilities[known_labels.index(label)]
                    if label in known_labels
                    else F.lit(0.0)
                )
                for label in labels
            ]
        )


@dataclass(frozen=True)
class TreeLearner:
    """Feature stages and a tree estimator, to be fitted on a DataFrame with a numeric ``label``."""

    features: Sequence[str]
    stages: Sequence[Transformer]
    estimator: DecisionTreeClassifier | RandomForestClassifier

    def with_depth(self, max_depth: int) -> "TreeLearner":
        return replace(
            self, estimator=self.estimator.copy({self.estimator.maxDepth: max_depth})
        )

    def fit(
        self, train: DataFrame, counts: Mapping[float, int] | None = None
    ) -> TreeClassifier:
        """Fit the label indexer and the trees.

        The fit is reproducible if ``train`` comes from ``repartition_deterministically``.
        Pass the label ``counts``, if known, to avoid an extra scan.
        """
        labels = order_labels_by_frequency(
            dict(count_labels(train)) if counts is None else counts
        )
        if not labels:
            raise NoTrainingRows
        # Copy the stages so that concurrent fits do not share the underlying JVM objects.
        stages = [stage.copy() for stage in self.stages]
        prepared_df = PipelineModel(stages).transform(with_label_index(train, labels))
        model = self.estimator.copy().fit(prepared_df)
        label_indexer = StringIndexerModel.from_labels(
            list(map(str, labels)), "label", LABEL_INDEX_COLUMN, "keep"
        )
        return TreeClassifier(PipelineModel([label_indexer, *stages, model]))


def decision_tree(
    features: Sequence[str], max_depth: int = 5, max_bins: int = 10, seed: int = 0
) -> TreeLearner:
    """Build a decision tree learner (Gini impurity) on the feature columns."""
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, seed=seed, **_SHARED_PARAMS
    )
    return TreeLearner(features, [make_vector_assembler(features, "inputs")], estimator)


def polynomial_forest(
    features: Sequence[str],
    trees: int = 20,
    max_depth: int = 2,
    max_bins: int = 10,
    seed: int = 0,
) -> TreeLearner:
    """Build a random forest learner (Gini impurity) on a degree-2 polynomial feature expansion."""
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        **_SHARED_PARAMS,
    )
    expansion = PolynomialExpansion(degree=2, inputCol="measures", outputCol="inputs")
    return TreeLearner(
        features, [make_vector_assembler(features, "measures"), expansion], estimator
    )
