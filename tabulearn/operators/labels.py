"""Frequency-based indexing of numeric labels, as required by tree models.

Finite labels are indexed from 0 by descending frequency, with ties broken by their decimal string.
This matches ``StringIndexer.fit``, except that NaN and infinities are excluded, 0.0 and -0.0 share
a class, and the index is a DataFrame with no size limit.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.functions.vectors import is_finite
from tabulearn.operators.joins import split_broadcast_join
from tabulearn.operators.ordering import add_row_numbers
from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)

LABEL_INDEX_COLUMN = "label_index"
# The label list is stored in schema metadata, so it must stay small.
MAX_BROADCAST_LABELS = 100_000


def fit_label_index(df: DataFrame, label: str = "label") -> DataFrame:
    """Return every distinct finite ``label`` with its ``label_index``."""
    format_udf = F.arrow_udf(
        lambda batch: pa.array(list(map(_format_label, batch.to_numpy()))), "string"
    )
    counts_df = _aggregate_label_counts(df, label).withColumn(
        "text", format_udf("label")
    )
    index_df, _ = add_row_numbers(
        counts_df, [F.desc("count"), "text"], LABEL_INDEX_COLUMN
    )
    return index_df.select("label", F.col(LABEL_INDEX_COLUMN).cast("int"))


def apply_label_index(
    index_df: DataFrame,
    df: DataFrame,
    label: str = "label",
    broadcast_limit: int = MAX_BROADCAST_LABELS,
) -> DataFrame:
    """Add ``label_index``, which is null for labels missing from ``index_df``.

    The ``broadcast_limit`` most frequent labels are broadcast; only the remaining rows need a
    shuffle join. The column's Spark ML metadata holds the ordered labels, or just the label count
    if it exceeds the limit.
    """
    top_labels = (
        index_df.filter(F.col(LABEL_INDEX_COLUMN) <= broadcast_limit)
        .toArrow()
        .sort_by(LABEL_INDEX_COLUMN)["label"]
        .to_pylist()
    )
    if len(top_labels) <= broadcast_limit:
        return with_label_index(df, top_labels, label)
    # Null and non-finite labels can be common, so map them to a broadcast sentinel key to avoid skew.
    sentinel_df = index_df.limit(1).select(F.lit(math.nan), F.lit(None).cast("int"))
    lookup_df = (
        index_df.select("label", LABEL_INDEX_COLUMN)
        .union(sentinel_df)
        .toDF("_class", LABEL_INDEX_COLUMN)
    )
    keyed_df = df.withColumn(
        "_class", F.coalesce(_finite_label_or_null(label), F.lit(math.nan))
    )
    joined_df = split_broadcast_join(
        keyed_df,
        lookup_df,
        "_class",
        F.zeroifnull(LABEL_INDEX_COLUMN) < broadcast_limit,
        "left",
    )
    return joined_df.drop("_class").withMetadata(
        LABEL_INDEX_COLUMN, _build_nominal_metadata(num_vals=index_df.count())
    )


def count_labels(df: DataFrame, group_cols: Sequence[str] = ()) -> list:
    """Collect (``group_cols``, ``label``, ``count``) rows for a classifier with few classes."""
    label_counts = _aggregate_label_counts(df, "label", group_cols).take(
        MAX_BROADCAST_LABELS + 1
    )
    if len(label_counts) > MAX_BROADCAST_LABELS:
        raise ValueError(
            "The label has too many distinct values to be learnt as classes."
        )
    return label_counts


def order_labels_by_frequency(counts: Mapping[float, int]) -> list[float]:
    """Sort labels into index order: by descending frequency, then by decimal string."""
    return sorted(counts, key=lambda label: (-counts[label], _format_label(label)))


def with_label_index(
    df: DataFrame, labels: list[float], label: str = "label"
) -> DataFrame:
    """Add each label's index in ``labels``, attaching the list as Spark ML column metadata."""
    label_strings = list(map(_format_label, labels))
    # One string literal, constant-folded into an array, is far cheaper to send than many literals.
    label_array = F.from_json(F.lit(f"[{','.join(label_strings)}]"), "array<double>")
    index = F.nullif(
        F.array_position(label_array, _finite_label_or_null(label)).cast("int") - 1,
        F.lit(-1),
    )
    return df.select(
        "*",
        index.alias(
            LABEL_INDEX_COLUMN, metadata=_build_nominal_metadata(vals=label_strings)
        ),
    )


def _finite_label_or_null(label: str) -> Column:
    value = F.col(label).cast("double") + 0
    return F.when(is_finite(value), value)


def _aggregate_label_counts(
    df: DataFrame, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    valid_df = df.select(
        *group_cols, _finite_label_or_null(label).alias("label")
    ).dropna(subset="label")
    return valid_df.groupBy(*group_cols, "label").count()


def _format_label(label: float) -> str:
    return np.format_float_positional(label, trim="0")


def _build_nominal_metadata(**attributes: object) -> dict:
    return {"ml_attr": {"type": "nominal", "name": LABEL_INDEX_COLUMN, **attributes}}
