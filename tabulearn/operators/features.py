"""Spark ML feature stages that work standalone or in a pipeline and support save and load."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.functions.vectors import get_sparse_element, is_finite

# Splits defining four buckets for values scaled to roughly [-1, 1]. Bucketizer orders -0.0 below
# 0.0, so the middle split is -0.0 to keep both zeros in the same bucket.
BUCKET_SPLITS = (-math.inf, -0.5, -0.0, 0.5, math.inf)
_SAFE_MAGNITUDE = 2.0**300


class SparseElementExtractor(
    Transformer,
    HasInputCol,
    HasOutputCols,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Extracts the leading elements of a sparse vector struct into separate named columns."""

    def __init__(
        self, *, inputCol: str = "features", outputCols: Sequence[str] = ()
    ) -> None:
        super().__init__()
        self._set(inputCol=inputCol, outputCols=list(outputCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = F.col(self.getInputCol())
        # Adding 0.0 normalises -0.0 to 0.0; tree models would otherwise treat them as distinct.
        return dataset.withColumns(
            {
                name: get_sparse_element(vector, pos) + 0.0
                for pos, name in enumerate(self.getOutputCols())
            }
        )


class StandardizerModel(
    Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Standardises columns by their fitted mean and stddev. Zero-variance columns map to 0."""

    means = Param(
        Params._dummy(), "means", "mean per column", TypeConverters.toListFloat
    )
    deviations = Param(
        Params._dummy(),
        "deviations",
        "sample deviation per column",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params: Sequence) -> None:
        super().__init__()
        self._set(**params)

    def getMeans(self) -> list[float]:
        return self.getOrDefault(self.means)

    def getDeviations(self) -> list[float]:
        return self.getOrDefault(self.deviations)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_stats = zip(
            self.getInputCols(), self.getMeans(), self.getDeviations(), strict=True
        )
        # Halving is exact and prevents overflow when subtracting two finite values.
        scaled_cols = [
            (
                (F.col(name) / 2 - mean / 2) / stddev * 2
                if stddev
                else F.when(F.isnotnull(name), 0.0)
            )
            for name, mean, stddev in column_stats
        ]
        return dataset.withColumns(
            dict(zip(self.getOutputCols(), scaled_cols, strict=True))
        )


class Standardizer(
    Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the mean and sample standard deviation of each column's finite values.

    Unlike ``StandardScaler``, it reads and writes scalar columns, which ``Bucketizer`` can use
    directly, and it can be fitted on an empty DataFrame.
    """

    withMean = Param(
        Params._dummy(), "withMean", "whether to centre", TypeConverters.toBoolean
    )

    def __init__(
        self,
        *,
        inputCols: Sequence[str] = (),
        outputCols: Sequence[str] = (),
        withMean: bool = True,
    ) -> None:
        super().__init__()
        self._set(
            inputCols=list(inputCols), outputCols=list(outputCols), withMean=withMean
        )

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        finite_cols = [
            F.when(is_finite(F.col(name)), F.col(name)) for name in self.getInputCols()
        ]
        column_stats = dataset.agg(*map(_mean_and_stddev, finite_cols)).first()
        with_mean = self.getOrDefault(self.withMean)
        return StandardizerModel(
            inputCols=self.getInputCols(),
            outputCols=self.getOutputCols(),
            means=[(mean or 0.0) if with_mean else 0.0 for mean, _ in column_stats],
            deviations=[stddev or 0.0 for _, stddev in column_stats],
        )


def _mean_and_stddev(value: Column) -> Column:
    """Compute [mean, stddev], rescaling values whose squares would overflow or underflow."""

    def compute_stats(scale: float) -> Column:
        # Floating-point error can give a constant column a tiny non-zero stddev.
        stddev = F.when(
            F.min(value) < F.max(value), F.stddev_samp(value / scale) * scale
        )
        return F.array(F.avg(value / scale) * scale, stddev)

    max_abs = F.max(F.abs(value))
    return (
        F.when(max_abs > _SAFE_MAGNITUDE, compute_stats(_SAFE_MAGNITUDE**2))
        .when(max_abs < 1 / _SAFE_MAGNITUDE, compute_stats(_SAFE_MAGNITUDE**-2))
        .otherwise(compute_stats(1.0))
    )


def make_bucketizer(
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    splits: Sequence[float] = BUCKET_SPLITS,
) -> Bucketizer:
    """Create a bucketizer with zero-based bucket indices and inclusive lower bounds."""
    return Bucketizer(
        inputCols=list(input_cols),
        outputCols=list(output_cols),
        splitsArray=[list(splits)] * len(input_cols),
    )


def make_one_hot_encoder(
    input_cols: Sequence[str], output_cols: Sequence[str]
) -> OneHotEncoder:
    """Create an encoder mapping n categories to n - 1 indicators, with the last as all zeros.

    After a bucketizer, n comes from the column metadata. Fitting then requires no data scan, and
    the vector size does not depend on which buckets are present.
    """
    return OneHotEncoder(
        inputCols=list(input_cols), outputCols=list(output_cols), dropLast=True
    )


def make_vector_assembler(
    input_cols: Sequence[str], output_col: str
) -> VectorAssembler:
    """Create an assembler that concatenates numeric and vector columns in the given order."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col)
