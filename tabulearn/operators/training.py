"""Shared utilities for model training."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulearn.runtime import materialize

ROWS_PER_PARTITION = 500_000
# Small tables still use up to this many partitions, provided each justifies the task overhead.
SMALL_TABLE_PARTITIONS = 8
MIN_ROWS_PER_PARTITION = 5000


class NoTrainingRows(ValueError):
    """Raised when fitting a model on an empty DataFrame."""

    def __init__(self) -> None:
        super().__init__("There are no rows to fit a model on.")


def with_null_predictions(df: DataFrame, schema: str) -> DataFrame:
    """Conform to ``schema``, filling missing columns with null, for when no model was fitted."""
    return df.select(
        *[
            (F.col(name) if name in df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in (
                (field.name, field.dataType) for field in StructType.fromDDL(schema)
            )
        ]
    )


def repartition_deterministically(
    df: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Materialize the DataFrame with partitioning and row order that depend only on its keys.

    Spark ML seeds its sampling per partition, so a seed alone does not make a fit reproducible: the
    same rows in a different file layout, or after a shuffle, produce a different model.
    Materializing also avoids recomputing the input on every training pass. Pass ``row_count``, if
    known, to skip the count scan.
    """
    row_count = df.count() if row_count is None else row_count
    if not row_count:
        raise NoTrainingRows
    min_partitions = min(
        SMALL_TABLE_PARTITIONS, math.ceil(row_count / MIN_ROWS_PER_PARTITION)
    )
    num_partitions = max(min_partitions, math.ceil(row_count / ROWS_PER_PARTITION))
    return materialize(df.repartition(num_partitions, key).sortWithinPartitions(key))
