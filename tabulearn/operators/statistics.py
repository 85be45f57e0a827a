"""Single-pass summary statistics for numeric and array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.functions.vectors import is_finite

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: count, mean, sample stddev, min and max of its finite values."""

    def summarize_column(name: str) -> Column:
        finite_value = F.when(is_finite(F.col(name)), F.col(name).cast("double"))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite_value).alias("value_count"),
            F.avg(finite_value).alias("mean"),
            F.stddev_samp(finite_value).alias("stddev"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )

    return df.agg(F.array(*map(summarize_column, columns)).alias("rows")).select(
        F.inline("rows")
    )


def elementwise_sum(df: DataFrame, column: str) -> DataFrame:
    """Sum the finite values of an array column element-wise. Array lengths may differ."""
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    return (
        df.select(F.posexplode(column).alias("pos", "value"))
        .groupBy("pos")
        .agg(
            F.count(finite_value).alias("value_count"),
            F.coalesce(F.sum(finite_value), F.lit(0)).alias("total"),
        )
    )


def quantile_cuts(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Compute approximate thresholds for equal-frequency binning of each column.

    Return one row per column (``pos``, 0-based) and ``cut`` (1-based), or no rows for empty input.
    """
    probabilities = [cut / num_bins for cut in range(1, num_bins)]
    quantiles = [
        F.percentile_approx(name, probabilities, QUANTILE_ACCURACY) for name in columns
    ]
    return (
        df.agg(F.array(*quantiles).alias("quantiles"))
        .select(F.posexplode("quantiles").alias("pos", "thresholds"))
        .select("pos", F.posexplode("thresholds").alias("cut", "threshold"))
        .withColumn("cut", F.col("cut") + 1)
    )
