"""Unregularised logistic regression on bucketed features.

Rows with the same buckets and label contribute equally to the likelihood. The input is therefore
pre-aggregated in a single scan, and the solver iterates over a few count-weighted rows instead of
the full dataset. This produces the same model.

``bucketing_model`` is a fitted pipeline that takes raw rows and ends in a ``Bucketizer``.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.operators.features import make_vector_assembler, make_one_hot_encoder
from tabulearn.operators.training import NoTrainingRows
from tabulearn.runtime import materialize

MAX_ITERATIONS = 1000
TOLERANCE = 1e-7


def count_bucket_combinations(
    df: DataFrame, bucketing_model: PipelineModel, *group_cols: str
) -> DataFrame:
    """Return the row ``count`` per combination of buckets, 0/1 ``label`` and ``group_cols``."""
    bucket_cols = bucketing_model.stages[-1].getOutputCols()
    counts_df = (
        bucketing_model.transform(df)
        .groupBy(*group_cols, *bucket_cols, "label")
        .count()
    )
    # The aggregate has a few dozen rows regardless of input size. A single sorted partition makes
    # the solver's floating-point sums bitwise reproducible.
    return materialize(
        counts_df.repartition(1).sortWithinPartitions(
            *group_cols, *bucket_cols, "label"
        )
    )


def fit(
    counts_df: DataFrame,
    bucketing_model: PipelineModel,
    *,
    one_hot: bool = False,
    intercept: bool = True,
) -> PipelineModel:
    """Fit on bucket indices or their one-hot encoding; return a pipeline that scores raw rows."""
    if counts_df.isEmpty():
        raise NoTrainingRows
    feature_cols = bucket_cols = bucketing_model.stages[-1].getOutputCols()
    encoding_stages = []
    if one_hot:
        feature_cols = [f"{name}_indicators" for name in bucket_cols]
        encoding_stages = [make_one_hot_encoder(bucket_cols, feature_cols)]
    encoder = Pipeline(
        stages=[*encoding_stages, make_vector_assembler(feature_cols, "inputs")]
    ).fit(counts_df)
    encoded_df = encoder.transform(counts_df).select("inputs", "label", "count")
    model = LogisticRegression(
        featuresCol="inputs",
        weightCol="count",
        regParam=0.0,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        fitIntercept=intercept,
    ).fit(encoded_df if intercept else _add_zero_feature_rows(encoded_df))
    return PipelineModel([*bucketing_model.stages, *encoder.stages, model])


def score(pipeline_model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the buckets, the linear ``score``, the ``probability`` of class 1 and ``prediction``."""
    return pipeline_model.transform(df).withColumns(
        {
            "score": vector_to_array(F.col("rawPrediction"))[1],
            "probability": vector_to_array(F.col("probability"))[1],
        }
    )


def score_bucketed_rows(
    pipeline_model: PipelineModel, bucketed_df: DataFrame
) -> DataFrame:
    """Score rows that are already bucketed."""
    is_bucketizer = [isinstance(stage, Bucketizer) for stage in pipeline_model.stages]
    return score(
        PipelineModel(pipeline_model.stages[is_bucketizer.index(True) + 1 :]),
        bucketed_df,
    )


def coefficients(pipeline_model: PipelineModel) -> tuple[float, list[float]]:
    """Return the intercept and coefficients of a fitted pipeline."""
    model = pipeline_model.stages[-1]
    return model.intercept, model.coefficients.toArray().tolist()


def _add_zero_feature_rows(df: DataFrame) -> DataFrame:
    """Add a copy after each row with an all-zero feature vector.

    Spark gives constant features a zero coefficient, even though they can act as the intercept in
    a model without one. The added rows give every non-zero feature some variance. They do not
    change the optimum, because their score is 0 for any coefficients.
    """
    features = F.col("inputs")
    zero_vector = array_to_vector(
        F.array_repeat(F.lit(0.0), F.size(vector_to_array(features)))
    )
    return df.withColumn("inputs", F.explode(F.array(features, zero_vector)))
