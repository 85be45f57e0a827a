"""Classification metrics for many models at once.

Spark ML's evaluators return one number for one model. These operators group by any columns, so a
log of predictions from many models is evaluated in one job and the result is a table. An optional
``weight`` column gives the number of examples each row represents.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulearn.operators.ordering import add_running_totals
from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)

AUC_QUANTILES = 1000
AUC_QUANTILE_ACCURACY = 2000


def is_not_missing(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def match_flag(truth: Column, prediction: Column) -> Column:
    """Return 1 if the prediction is correct, 0 if not, and null if either input is null or NaN."""
    return F.when(
        is_not_missing(truth) & is_not_missing(prediction),
        (truth == prediction).cast("int"),
    )


def accuracy(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``correct``, ``total`` and ``accuracy`` from ``truth`` and ``prediction``."""
    row_weight = _row_weight(weight)
    correct = F.coalesce(
        F.sum(F.when(F.col("truth") == F.col("prediction"), row_weight)), F.lit(0)
    )
    total = F.coalesce(F.sum(row_weight), F.lit(0))
    return (
        _filter_valid_predictions(predictions)
        .groupBy(*by)
        .agg(
            correct.alias("correct"),
            total.alias("total"),
            F.try_divide(correct, total).alias("accuracy"),
        )
    )


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per ``truth`` and ``prediction``. Diagonal shares are recall and precision."""
    count = F.col("row_count")
    return _confusion_cells(predictions, by, weight).withColumns(
        {
            f"share_of_{axis}": count / F.sum(count).over(Window.partitionBy(*by, axis))
            for axis in ("truth", "prediction")
        }
    )


def weighted_f1(
    predictions: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the mean per-class F1 score, weighted by class support."""
    count = F.col("row_count")
    is_truth = F.col("side") == 0
    per_class = (
        _confusion_cells(predictions, by, weight)
        .select(
            "*", F.posexplode(F.array("truth", "prediction")).alias("side", "class")
        )
        .groupBy(*by, "class")
        .agg(
            F.sum(F.when(is_truth, count).otherwise(0)).alias("true_rows"),
            # Each diagonal cell appears twice after the explode, which gives the factor 2 in F1.
            (
                F.sum(F.when(F.col("truth") == F.col("prediction"), count).otherwise(0))
                / F.sum(count)
            ).alias("f1"),
        )
    )
    total = F.sum("true_rows")
    return per_class.groupBy(*by).agg(
        total.alias("total"),
        (F.sum(F.col("f1") * F.col("true_rows")) / total).alias("weighted_f1"),
    )


def roc_curve(
    scores: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one ROC point per distinct ``score``. Requires a boolean ``is_positive`` column."""
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    thresholds = _aggregate_by_threshold(_filter_valid_scores(scores), by, weight)
    return add_running_totals(
        thresholds, by, [F.desc("threshold")], ["positives", "negatives"]
    ).select(
        *by,
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "total_positives").alias("true_positive_rate"),
        F.try_divide(false_positives, "total_negatives").alias("false_positive_rate"),
    )


def roc_auc(
    scores: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute exact ROC AUC as the fraction of concordant (positive, negative) pairs.

    Ties count as half. Distinct scores are range-partitioned. Each task counts the concordant pairs
    within its partition, and cross-partition pairs are derived from per-partition subtotals.
    """
    sort_keys = [*by, F.desc("threshold")]
    sorted_counts = (
        _aggregate_by_threshold(_filter_valid_scores(scores), by, weight)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("range"), *by, "positives", "negatives")
    )
    schema = sorted_counts.schema.toNullable().add("right_pairs", "double")
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positives_above = F.zeroifnull(F.sum("positives").over(preceding_ranges)).cast(
        "double"
    )
    return (
        sorted_counts.mapInArrow(_range_subtotals, schema)
        .withColumn(
            "right_pairs", F.col("right_pairs") + positives_above * F.col("negatives")
        )
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _concordant_pair_fraction(F.col("right_pairs")).alias("auc"),
        )
    )


def roc_auc_low_cardinality(
    scores: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute exact ``auc`` with a window, for groups with a bounded number of distinct scores."""
    running_positives = F.sum("positives").over(
        Window.partitionBy(*by).orderBy(F.desc("threshold"))
    )
    return (
        _aggregate_by_threshold(_filter_valid_scores(scores), by, weight)
        .withColumn("outranking", running_positives - F.col("positives") / 2)
        .groupBy(*by)
        .agg(
            _concordant_pair_fraction(F.col("negatives") * F.col("outranking")).alias(
                "auc"
            )
        )
    )


def estimate_roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.002 in one pass, without sorting the input.

    Each class's scores are summarised by evenly spaced quantiles, and the AUC is computed on those
    quantiles. Per class, the spacing adds an error of at most ``0.5 / AUC_QUANTILES`` and the
    sketch adds at most ``1 / AUC_QUANTILE_ACCURACY``.
    """
    is_positive = F.col("is_positive")
    score = F.col("score")
    midpoints = ", ".join(
        f"{(step + 0.5) / AUC_QUANTILES}D" for step in range(AUC_QUANTILES)
    )

    def approx_quantiles(in_class: Column) -> Column:
        probabilities = F.expr(f"array({midpoints})")
        return F.percentile_approx(
            F.when(in_class, score), probabilities, AUC_QUANTILE_ACCURACY
        )

    sketches = (
        _filter_valid_scores(scores)
        .groupBy(*by)
        .agg(
            F.count_if(is_positive).alias("positive_rows"),
            F.count_if(~is_positive).alias("negative_rows"),
            F.array(
                approx_quantiles(~is_positive), approx_quantiles(is_positive)
            ).alias("quantiles"),
        )
    )
    group_cols = [*by, "positive_rows", "negative_rows"]
    quantile_scores = sketches.select(
        *group_cols, F.posexplode("quantiles").alias("class", "scores")
    ).select(
        *group_cols,
        (F.col("class") == 1).alias("is_positive"),
        F.explode("scores").alias("score"),
    )
    return roc_auc_low_cardinality(quantile_scores, group_cols).toDF(
        *by, "positives", "negatives", "auc"
    )


def _row_weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        is_not_missing(F.col("truth")) & is_not_missing(F.col("prediction"))
    )


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(
        is_not_missing(F.col("score")) & F.col("is_positive").isNotNull()
    )


def _confusion_cells(
    predictions: DataFrame, by: Sequence[str], weight: str | None
) -> DataFrame:
    cells = _filter_valid_predictions(predictions).groupBy(*by, "truth", "prediction")
    return cells.agg(F.sum(_row_weight(weight)).alias("row_count"))


def _aggregate_by_threshold(
    scores: DataFrame, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Count positives and negatives per distinct score. Grouping normalises -0.0 to 0."""
    is_positive = F.col("is_positive")
    row_weight = _row_weight(weight)
    return scores.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.sum(F.when(is_positive, row_weight).otherwise(0)).alias("positives"),
        F.sum(F.when(is_positive, 0).otherwise(row_weight)).alias("negatives"),
    )


def _range_subtotals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each group's positives, negatives and concordant pairs within a partition.

    Rows must be sorted by group, then by descending threshold.
    """
    totals = {}
    for batch in batches:
        group_cols, start = batch.column_names[:-2], 0
        positives = batch["positives"].to_numpy()
        negatives = batch["negatives"].to_numpy()
        indexed = pa.table(batch).append_column("row", [np.arange(batch.num_rows)])
        runs = (
            indexed.group_by(group_cols).aggregate([("row", "max")]).sort_by("row_max")
        )
        for run in runs.to_pylist():
            group, rows = tuple(run[name] for name in group_cols), slice(
                start, run["row_max"] + 1
            )
            n_positives, n_negatives, n_concordant = totals.get(group, (0, 0, 0.0))
            n_concordant += (
                n_positives + np.cumsum(positives[rows]) - positives[rows] / 2
            ) @ negatives[rows]
            totals[group] = (
                n_positives + positives[rows].sum(),
                n_negatives + negatives[rows].sum(),
                n_concordant,
            )
            start = rows.stop
    if totals:
        columns = zip(*[(*group, *sums) for group, sums in totals.items()], strict=True)
        schema = batch.schema.append(pa.field("right_pairs", pa.float64()))
        yield pa.record_batch(list(columns), schema)


def _concordant_pair_fraction(concordant_pairs: Column) -> Column:
    # Use doubles because the pair count overflows a bigint at a few billion rows.
    return F.try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )
