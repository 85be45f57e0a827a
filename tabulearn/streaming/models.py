"""Streaming jobs for classifier inference and monitoring.

Each class stores its tables and checkpoints under ``output_dir`` and resumes from its checkpoint
when restarted with the same directory.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabulearn.functions.dates import month_start
from tabulearn.operators.evaluation import accuracy
from tabulearn.operators.examples import (
    FLOWER_FEATURES,
    select_ground_truth,
    with_flower_features,
)
from tabulearn.operators.joins import broadcast_if_small
from tabulearn.operators.trees import TreeClassifier
from tabulearn.runtime import create_local_table, materialize
from tabulearn.sources.tables import read_parquet_or_empty
from tabulearn.streaming.files import build_append_writer
from tabulearn.streaming.totals import TotalsTable


class MonthlyAccuracy:
    """Tracks accuracy per model and scoring month. Late rows update that month's totals.

    Each micro-batch is pre-aggregated per flower before the join with the ground truth, so a hot
    key, such as a repeatedly scored probe flower, is reduced to a few rows. Only flowers in the
    batch's ID range are read, and the aggregated counts are broadcast if small enough. The stored
    totals are the only state.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._checkpoint = f"{output_dir}/checkpoints/monthly_accuracy"
        key_schema = "model_name string, month_start date"
        self._table = TotalsTable(
            spark, f"{output_dir}/monthly_accuracy", key_schema, ["correct", "total"]
        )

    def writer(self, scores: DataFrame, flowers: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            prediction_counts = materialize(batch_df.groupBy(batch_df.columns).count())
            min_id, max_id = prediction_counts.agg(
                F.min("flower_id"), F.max("flower_id")
            ).first()
            labels = select_ground_truth(flowers).filter(
                F.col("flower_id").between(min_id, max_id)
            )
            joined_df = labels.join(broadcast_if_small(prediction_counts), "flower_id")
            metrics = accuracy(joined_df, ["model_name", "month_start"], weight="count")
            self._table.add(metrics.drop("accuracy"), batch_id)

        month = month_start(F.col("scored_at")).alias("month_start")
        predictions = scores.dropna(subset="scored_at").select(
            "flower_id", "model_name", month, "prediction"
        )
        writer = predictions.writeStream.foreachBatch(process_batch)
        return writer.option("checkpointLocation", self._checkpoint)

    def read(self) -> DataFrame:
        return self._table.read().withColumn(
            "accuracy", F.col("correct") / F.col("total")
        )


class FlowerScoring:
    """Classifies incoming flowers with a persisted model that is reused across restarts."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark, self._folder = spark, output_dir

    def stored_classifier(self, train: Callable[[], TreeClassifier]) -> TreeClassifier:
        """Load the registered model, training and saving one first if none exists.

        A model is added to the registry only after it is fully saved, so a failed run cannot
        cause the next run to load a partially written model.
        """
        registry_path = f"{self._folder}/model_register"
        schema = "name string"
        registry = read_parquet_or_empty(self._spark, registry_path, schema)
        entry = registry.orderBy("name").first()
        name = entry.name if entry else uuid.uuid4().hex
        if not entry:
            train().pipeline.save(f"{self._folder}/models/{name}")
            create_local_table(self._spark, [(name,)], schema).write.mode(
                "append"
            ).parquet(registry_path)
        return TreeClassifier.load(f"{self._folder}/models/{name}")

    def writer(
        self, flowers: DataFrame, classifier: TreeClassifier
    ) -> DataStreamWriter:
        is_scorable = F.col("is_measured")
        # The model rejects missing values, so zero-fill the features of unscorable rows.
        inputs = {
            name: F.when(is_scorable, F.col(name)).otherwise(0.0)
            for name in FLOWER_FEATURES
        }
        predictions = classifier.classify(
            with_flower_features(flowers).withColumns(inputs)
        ).select(
            "flower_id",
            "label",
            is_scorable.alias("scorable"),
            F.when(is_scorable, F.col("predicted_label")).alias("predicted_label"),
        )
        return build_append_writer(
            predictions,
            f"{self._folder}/predictions",
            f"{self._folder}/checkpoints/predictions",
        )

    def read(self) -> DataFrame:
        schema = (
            "flower_id bigint, label double, scorable boolean, predicted_label double"
        )
        return self._spark.read.schema(schema).parquet(f"{self._folder}/predictions")
